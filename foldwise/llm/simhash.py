"""Near-duplicate detection with SimHash fingerprints and BK-trees.

Fingerprints are deduplicated, then sharded so that any two within the Hamming radius share a shard:
when split into radius + 2 blocks, they must match on at least two. Oversized shards are split again
on their unmasked bits, which bounds the tree size without losing any edges. Each shard's tree is
joined to its probes by shard key, using a broadcast join if the trees' measured total size is small
and a sort-merge join otherwise.
"""

from functools import partial, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import array_literal
from foldwise.llm.components import LINK_SCHEMA, connected_components
from foldwise.llm.corpus import (
    join_by_row_key,
    deduplicate_by_key,
    restore_columns,
    row_key,
)
from foldwise.llm.kernels import hamming
from foldwise.llm.kernels.batches import map_texts
from foldwise.operators.partitioning import join_lookup_table
from foldwise.sources.workspace import MeasuredTable, materialize, measure

_TREE_SCHEMA = "array<struct<fingerprint: long, parent: int, edge: int>>"
_SHARD_KEY = ["mask", "bits"]


def simhash(text: Column, shingle: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    The text is split on ASCII whitespace, with A-Z lowercased. Each sequence of ``shingle`` words
    is hashed with XXH64 (seed 42), and each output bit is set by majority vote, with ties giving 0.
    A shorter text forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    if shingle < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(partial(hamming.simhash, shingle=shingle), "long", text)


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``component_id`` is
    the smallest id in the connected component, and is null only if all its ids are null. Texts
    without words are matched like any other. Rows with duplicate ids are matched by text only.
    Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle)
    return join_lookup_table(
        fingerprints, _select_canonical_keys(fingerprints, radius), ["fingerprint"]
    ).select(
        F.col("key.id").alias("doc_id"),
        "fingerprint",
        F.coalesce("keeper.id", "key.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, with ties broken by row hash.
    """
    fingerprints = _compute_fingerprints(docs, shingle)
    duplicate_keys = measure(
        join_lookup_table(
            fingerprints, _select_canonical_keys(fingerprints, radius), ["fingerprint"]
        )
        .dropna(subset="keeper")
        .groupBy("key", (F.col("key") == F.col("keeper")).alias("stays"))
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1)),
        keeper_repeats=F.bool_or("stays"),
    )
    flagged_docs = join_by_row_key(docs, row_key(), duplicate_keys)
    unique_docs = restore_columns(flagged_docs.filter(F.col("stays").isNull()))
    if not duplicate_keys.figures["keeper_repeats"]:
        return unique_docs
    return unique_docs.union(
        restore_columns(deduplicate_by_key(flagged_docs.filter("stays")))
    )


def hamming_links(
    fingerprints: DataFrame, radius: int, max_tree_nodes: int = 1024
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values.

    The edges yield the same connected components as all pairs within Hamming distance ``radius``.
    """
    if radius < 0 or max_tree_nodes < 2 ** (radius + 1):
        raise ValueError(
            "a tree must hold 2^(radius + 1) nodes, and radius must not be negative"
        )
    shards = materialize(_build_shards(fingerprints, radius, max_tree_nodes))
    tree_col = F.arrow_udf(hamming.build_trees, _TREE_SCHEMA)("probes").alias("tree")
    trees = measure(shards.select(*_SHARD_KEY, tree_col))
    hinted_trees = (
        F.broadcast(trees.rows) if trees.is_small else trees.rows.hint("merge")
    )
    search = partial(hamming.search_trees, radius=radius)
    return (
        shards.join(hinted_trees, _SHARD_KEY)
        .select("probes", "tree")
        .mapInArrow(search, LINK_SCHEMA)
    )


def _compute_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    return materialize(
        docs.select(row_key(), simhash(F.col("text"), shingle).alias("fingerprint"))
    )


def _select_canonical_keys(fingerprints: DataFrame, radius: int) -> MeasuredTable:
    """Map each fingerprint in a multi-row group to the key of that group's canonical row."""
    sort_key = F.struct(F.col("key.id").isNull(), "key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        )
    )
    components = connected_components(hamming_links(distinct_fingerprints, radius))
    node_roots = components.union(
        components.select("root", F.col("root").alias("itself")).distinct()
    )
    group_members = materialize(
        join_lookup_table(
            distinct_fingerprints,
            measure(node_roots.toDF("fingerprint", "root")),
            ["fingerprint"],
        )
        .filter(F.col("root").isNotNull() | (F.col("n") > 1))
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    )
    canonical_keys = measure(
        group_members.groupBy("root").agg(F.min("first")["key"].alias("keeper"))
    )
    return measure(
        join_lookup_table(group_members, canonical_keys, ["root"]).select(
            "fingerprint", "keeper"
        )
    )


def _build_shards(fingerprints: DataFrame, radius: int, max_nodes: int) -> DataFrame:
    """Group fingerprints by ``mask`` and ``bits`` into shards of 2 to ``max_nodes`` ``probes``."""
    pending = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    masks, levels = [0], []
    while masks:
        refined_masks = array_literal(
            [_refine_mask(mask, radius) for mask in masks], "array<long>"
        )
        refined_masks = F.map_from_arrays(array_literal(masks, "long"), refined_masks)
        members = pending.select(
            "fingerprint", F.explode(refined_masks[F.col("mask")]).alias("mask")
        )
        members = members.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        sizes = members.groupBy(*_SHARD_KEY).count()
        oversized = measure(
            sizes.filter(F.col("count") > max_nodes), masks=F.collect_set("mask")
        )
        members = join_lookup_table(members, oversized, _SHARD_KEY)
        levels.append(members.filter(F.col("count").isNull()))
        if masks := oversized.figures["masks"]:
            pending = materialize(members.dropna(subset="count"))
    return (
        reduce(DataFrame.union, levels)
        .groupBy(*_SHARD_KEY)
        .agg(F.sort_array(F.collect_set("fingerprint")).alias("probes"))
        .filter(F.size("probes") > 1)
    )


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Split the unmasked bits into radius + 2 blocks and extend ``mask`` with each block pair."""
    bit_values = [*(1 << position for position in range(63)), -(1 << 63)]
    unmasked_bits = [bit for bit in bit_values if not mask & bit]
    blocks = [sum(unmasked_bits[start :: radius + 2]) for start in range(radius + 2)]
    return [mask | first | second for first, second in combinations(blocks, 2)]

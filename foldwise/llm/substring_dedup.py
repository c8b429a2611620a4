"""Substring deduplication with Rabin-Karp hashes of every fixed-length word window.

Spark shuffles the hashes into bounded-size shards, packed at about ten bytes per window. Before
each shuffle and after the last, equal hashes are reduced to the smallest document id, so even a
passage that occurs in a third of all documents is shuffled only once per block of texts. Duplicate
windows are joined back to their documents as bitmasks and merged into maximal intervals.

A second, independent hash selects the shard. A false match requires a collision in both hashes,
which affects about one window in 10^13 regardless of corpus size.
"""

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.corpus import join_by_row_key, restore_columns
from foldwise.llm.kernels.batches import map_texts, encode_utf8
from foldwise.llm.kernels.window_hashes import (
    cut_repeats,
    split_shard,
    find_repeats,
    hash_windows,
)
from foldwise.sources.workspace import measure

# Above this shard count, packed rows would hold too few windows, so sharding uses multiple passes.
MAX_FAN_OUT = 8192

_PACKED_SCHEMA = "shard long, windows binary, repeats binary"
_DEDUP_RESULT_SCHEMA = (
    "struct<n_words: long, spans: array<struct<start: int, stop: int>>, text: binary>"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_bytes: int = 6 << 20
) -> DataFrame:
    """Remove duplicate passages from each row's ``text``, adding ``n_words`` and ``removed_spans``.

    The text is split on ASCII whitespace. A word is removed if it is part of a sequence of
    ``window`` words that also occurs in a document with a smaller integer ``doc_id``. Spans give
    the ``start`` and ``stop`` of each maximal removed interval as zero-based word offsets. The
    remaining text keeps its whitespace. Each task processes the windows of about ``shard_bytes``
    of text at a time.

    Null, empty and short texts are unchanged. Passages repeated only within a document, or among
    rows with the same id, are kept. Rows with a null id are excluded from matching: their text is
    unchanged and causes no removals elsewhere. Output columns replace inputs of the same name.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    doc_id = F.col("doc_id").cast("long").alias("id")
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    n_bytes, has_duplicate_ids = docs_with_id.agg(
        F.sum(F.octet_length("text")), F.count("*") > F.count_distinct("doc_id")
    ).first()
    # The digest is stored with every window, so use zero to save space when ids are unique.
    digest = (F.xxhash64("text") if has_duplicate_ids else F.lit(0).cast("long")).alias(
        "digest"
    )
    texts = docs_with_id.select(
        doc_id, digest, encode_utf8(F.col("text")).alias("text")
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    duplicate_masks = measure(
        _find_duplicate_windows(
            texts, window, max((n_bytes or 0) // shard_bytes + 1, n_partitions)
        )
        .groupBy("id", "digest", "chunk")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(F.struct("id", "digest").alias("key"))
        .agg(F.collect_list(F.struct("chunk", "bits")).alias("repeats"))
    )
    dedup_result = map_texts(
        partial(cut_repeats, window=window),
        _DEDUP_RESULT_SCHEMA,
        F.col("row.text"),
        F.col("repeats"),
    )
    return restore_columns(
        join_by_row_key(
            docs, F.struct(doc_id, digest).alias("key"), duplicate_masks
        ).withColumn("cut", dedup_result),
        {
            "text": F.coalesce(F.col("cut.text").cast("string"), "row.text"),
            "n_words": F.col("cut.n_words"),
            "removed_spans": F.col("cut.spans"),
        },
    )


def _find_duplicate_windows(texts: DataFrame, window: int, n_shards: int) -> DataFrame:
    """Return bitmasks of the windows that also occur in a document with a smaller id.

    The output columns are ``id``, ``digest``, ``chunk`` and ``bits``.
    """
    n_passes = max(math.ceil(math.log(n_shards, MAX_FAN_OUT)), 1)
    fan_out = math.ceil(n_shards ** (1 / n_passes))

    def reshard(table: pa.Table) -> pa.Table:
        return split_shard(table, fan_out)

    hash_partition = partial(
        hash_windows, window=window, fan_out=fan_out, n_shards=fan_out**n_passes
    )
    # Map-side deduplication depends on row order, so sort to make task retries deterministic.
    packed = texts.sortWithinPartitions("id", "digest").mapInArrow(
        hash_partition, _PACKED_SCHEMA
    )
    for passes_left in range(n_passes - 1, 0, -1):
        salt = F.pmod(F.xxhash64("windows", "repeats"), F.lit(fan_out**passes_left))
        salted_groups = packed.withColumn("part", salt).groupBy("shard", "part")
        packed = salted_groups.applyInArrow(reshard, _PACKED_SCHEMA)
    schema = "id long, digest long, chunk long, bits long"
    return packed.groupBy("shard").applyInArrow(find_repeats, schema)

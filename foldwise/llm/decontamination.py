"""Benchmark decontamination as a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles. A document that contains the window
contains all of its shingles, so the prefix filter needs only the rarest one, which is joined to
the corpus. Length and positional filters then prune pairs in which the window cannot fit. The
remaining candidates are verified word for word, so hash collisions cannot cause false matches.

The corpus is scanned twice: once for shingle frequencies and once for the join. A Bloom filter of
bounded size discards nearly all corpus shingles during each scan.
"""

from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.corpus import join_by_row_key, restore_columns, row_key
from foldwise.llm.kernels.batches import map_texts
from foldwise.llm.kernels.shingle_scan import (
    FILTER_SHIFTS,
    ShingleScanner,
    item_windows,
)
from foldwise.operators.partitioning import join_lookup_table
from foldwise.sources.workspace import MeasuredTable, materialize, measure

_SHINGLE_WORDS = 3
_MOST_FILTER_WORDS = 1 << 21

_WINDOWS_SCHEMA = "array<struct<words: binary, length: int, shingles: array<long>>>"
_PROBES_SCHEMA = """struct<n_words: long,
    probes: array<struct<shingle: long, position: int, context_start: int, context: binary>>>"""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for each row of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased. A
    window is ``window`` consecutive words of a benchmark item, or the whole item if it is shorter.
    ``hit_words`` lists the zero-based word positions covered by any matching window, and
    ``item_ids`` lists the items whose windows match. Both are sorted.

    Null or empty text in either input has no words, and an empty benchmark matches nothing.
    Duplicate item ids are listed once; an item with a null id contributes only to ``hit_words``.
    Documents with null or duplicate ids are each matched on their own text. Other columns are
    ignored.
    """
    scanned, hits = _match_benchmark(docs, benchmark, window)
    return join_lookup_table(scanned.select("key", "n_words"), hits, ["key"]).select(
        F.col("key.id").alias("doc_id"),
        "n_words",
        F.coalesce("hit_words", F.array()).alias("hit_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match, keeping all columns."""
    _, hits = _match_benchmark(docs, benchmark, window)
    return restore_columns(
        join_by_row_key(docs, row_key(), measure(hits.rows.select("key")), "left_anti")
    )


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, MeasuredTable]:
    """Return every document's key and word count, and the hits of the matching documents."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    width = min(_SHINGLE_WORDS, window)
    window_array = map_texts(
        partial(item_windows, window=window, shingle=width),
        _WINDOWS_SCHEMA,
        F.col("text"),
    )
    windows_by_item = materialize(benchmark.select("item_id", F.inline(window_array)))
    windows = measure(
        windows_by_item.drop("item_id").distinct(), lengths=F.collect_set("length")
    )
    context_sizes = {
        min(n, width): max(n - width, 0) for n in sorted(windows.figures["lengths"])
    }

    prefixes = _rarest_shingles(docs, windows, context_sizes)
    scanner = ShingleScanner(
        _build_bloom_filter(prefixes.rows, prefixes.n_rows), context_sizes
    )
    scan_result = map_texts(scanner.probes, _PROBES_SCHEMA, F.col("text")).alias(
        "found"
    )
    scanned = materialize(docs.select(row_key(), scan_result).select("key", "found.*"))
    probes = scanned.select("key", "n_words", F.inline("probes"))
    matches = _verify_candidates(join_lookup_table(probes, prefixes, ["shingle"]))
    return scanned, _aggregate_hits(
        matches, measure(windows_by_item.select("words", "item_id").distinct())
    )


def _rarest_shingles(
    docs: DataFrame, windows: MeasuredTable, context_sizes: dict[int, int]
) -> MeasuredTable:
    """Return each window with its least frequent shingle across the corpus and benchmark."""
    shingles = windows.rows.select(
        "words", "length", F.posexplode("shingles").alias("offset", "shingle")
    )
    scanner = ShingleScanner(
        _build_bloom_filter(shingles, windows.n_rows), context_sizes
    )
    doc_shingle = F.explode(
        map_texts(scanner.shingles, "array<long>", F.col("text"))
    ).alias("shingle")
    counts = (
        docs.select(doc_shingle)
        .union(shingles.select("shingle"))
        .groupBy("shingle")
        .count()
    )
    counts = measure(
        counts.join(shingles.select("shingle").distinct(), "shingle", "left_semi")
    )
    return measure(
        join_lookup_table(shingles, counts, ["shingle"])
        .groupBy("words", "length")
        .agg(F.min(F.struct("count", "shingle", "offset")).alias("rarest"))
        .select("rarest.shingle", "rarest.offset", "words", "length")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose window, aligned on the shingle, is in bounds and matches exactly."""
    start, length = F.col("start"), F.col("length")
    context = F.split(F.decode("context", "ISO-8859-1"), " ")
    doc_span = F.array_join(
        F.slice(context, start - F.col("context_start") + 1, length), " "
    )
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    in_context = start >= F.col("context_start")
    return (
        candidates.filter(length <= F.col("n_words"))
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter(
            F.when(in_bounds & in_context, doc_span == F.decode("words", "ISO-8859-1"))
        )
        .select(
            "key", "words", F.sequence(start, start + length - 1).alias("positions")
        )
    )


def _aggregate_hits(matches: DataFrame, items: MeasuredTable) -> MeasuredTable:
    positions = F.array_distinct(F.flatten(F.collect_set("positions")))
    return measure(
        join_lookup_table(matches, items, ["words"])
        .groupBy("key")
        .agg(
            F.sort_array(positions).alias("hit_words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )


def _build_bloom_filter(shingles: DataFrame, n_windows: int) -> Broadcast:
    """Build and broadcast a Bloom filter of up to 16 MiB. Saturation only adds false positives."""
    n_words = min(16 << n_windows.bit_length(), _MOST_FILTER_WORDS)
    bits = [
        F.shiftright("shingle", shift).bitwiseAND(64 * n_words - 1)
        for shift in FILTER_SHIFTS
    ]
    nonzero_words = (
        shingles.select(F.explode(F.array(*bits)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(n_words, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(bloom)

"""Line deduplication by site-relative frequency.

A line is boilerplate on a host if it appears on too large a fraction of that host's pages. The same
line is kept on hosts where it is rare. Lines are counted as 64-bit hashes with partial aggregation
before every shuffle, so even a host or line covering a third of all pages causes no skew.

A host has fewer boilerplate lines than its mean lines per page divided by the ratio, so the
boilerplate table scales with hosts rather than pages. If it is small enough to broadcast, lines are
removed during the scan. Otherwise, texts are shuffled once.
"""

from dataclasses import replace
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.corpus import join_by_row_key, restore_columns, row_key
from foldwise.llm.kernels.batches import find_sorted_indices
from foldwise.operators.partitioning import join_lookup_table
from foldwise.sources.workspace import MeasuredTable, materialize, measure

_TRIM_CHARS = " \t\x0b\x0c\r"


def remove_boilerplate_lines(
    docs: DataFrame, host: str = "source", max_ratio: float = 0.01, min_pages: int = 3
) -> DataFrame:
    """Remove boilerplate from ``text`` and add ``n_lines`` and ``n_dropped``, keeping every row.

    All occurrences of a line are removed if it appears on more than ``max_ratio`` of the host's
    pages and on at least ``min_pages`` pages. The minimum keeps small hosts from losing every line.
    Lines are split on ``\\n`` and compared with whitespace trimmed. Blank lines are kept.

    Identical texts on a host count as one page, so a page fetched many times keeps its lines. Rows
    with a null host are grouped as one host. Null and empty texts do not count as pages, have no
    lines and are left unchanged; a text that is all boilerplate becomes empty. Ids may be null or
    duplicated. Input columns with the same name as an output column are overwritten.
    """
    if not 0 <= max_ratio <= 1:
        raise ValueError("max_ratio must lie between 0 and 1")
    key = F.struct(row_key(), F.xxhash64(host).alias("host")).alias("key")
    hashes = F.transform(
        _split_lines(F.col("text")), lambda line: _line_hash(host, line)
    ).alias("lines")
    pages = materialize(docs.filter(F.col("text") != "").select(key, hashes))

    boilerplate = _find_boilerplate_lines(pages, max_ratio, min_pages)
    if boilerplate.is_small:
        flagged_docs = docs.select(
            F.struct("*").alias("row"), _dropped_lines_by_broadcast(hashes, boilerplate)
        )
    else:
        flagged_docs = join_by_row_key(
            docs, key, _dropped_lines_by_join(pages, boilerplate)
        )
    text = F.col("row.text")
    positions = F.col("dropped")
    n_dropped = F.coalesce(F.array_size(positions), F.lit(0))
    return restore_columns(
        flagged_docs,
        {
            "text": F.when(n_dropped == 0, text).otherwise(
                _remove_lines(text, positions)
            ),
            "n_lines": F.when(text != "", F.size(_split_lines(text)))
            .otherwise(0)
            .cast("long"),
            "n_dropped": n_dropped.cast("long"),
        },
    )


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> MeasuredTable:
    """Return the hashes of each host's boilerplate lines in a ``line`` column."""
    distinct_pages = pages.select("key.host", "key.key.digest", "lines").distinct()
    page_counts = pages.groupBy("key.host").agg(
        F.count_distinct("key.key.digest").alias("total")
    )
    frequent_lines = (
        distinct_pages.select(
            "host", F.explode(F.array_distinct("lines")).alias("line")
        )
        .dropna()
        .groupBy("host", "line")
        .count()
        .filter(F.col("count") >= min_pages)
    )
    return measure(
        join_lookup_table(frequent_lines, measure(page_counts), ["host"])
        .filter(F.col("count") / F.col("total") > max_ratio)
        .select("line")
    )


def _dropped_lines_by_broadcast(hashes: Column, boilerplate: MeasuredTable) -> Column:
    """Return the ``dropped`` line positions using a broadcast lookup of boilerplate hashes."""
    sorted_hashes = np.sort(boilerplate.rows.toArrow()["line"].to_numpy())
    broadcast_hashes = boilerplate.rows.sparkSession.sparkContext.broadcast(
        sorted_hashes
    )

    def find_positions(lines: pa.Array) -> pa.Array:
        return find_sorted_indices(lines, broadcast_hashes.value)

    return F.arrow_udf(find_positions, "array<int>")(hashes).alias("dropped")


def _dropped_lines_by_join(
    pages: DataFrame, boilerplate: MeasuredTable
) -> MeasuredTable:
    """Return the ``dropped`` line positions per page ``key``, omitting pages with none."""
    lines = pages.select(
        "key", F.posexplode("lines").alias("position", "line")
    ).dropna()
    lookup_table = replace(
        boilerplate, rows=boilerplate.rows.withColumn("is_boilerplate", F.lit(True))
    )
    return measure(
        join_lookup_table(lines, lookup_table, ["line"])
        .filter("is_boilerplate")
        .groupBy("key")
        .agg(F.collect_set("position").alias("dropped"))
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_hash(host: str, line: Column) -> Column:
    """Hash the trimmed line together with its host. Return null for a blank line."""
    left_trimmed = F.ltrim(line, F.lit(_TRIM_CHARS))
    # rtrim indexes every character first, so apply it only to the few lines that need it.
    needs_rtrim = reduce(or_, map(line.endswith, _TRIM_CHARS))
    trimmed = F.when(needs_rtrim, F.rtrim(left_trimmed, F.lit(_TRIM_CHARS))).otherwise(
        left_trimmed
    )
    return F.when(left_trimmed != "", F.xxhash64(host, trimmed))


def _remove_lines(text: Column, positions: Column) -> Column:
    """Remove the lines at ``positions``, in time linear in the text length."""

    def join_remaining_lines(lines: Column) -> Column:
        keep_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(keep_positions, lambda position: lines[position]), "\n"
        )

    return F.transform(F.array(_split_lines(text)), join_remaining_lines)[0]

"""Helpers for keying documents and joining operator results back to them.

Results are computed on hashes rather than full texts. Ids may be null or duplicated, so the join
key combines the id *and* the text; rows that match on both get the same result.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.sources.workspace import MeasuredTable

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Build the ``key`` column from the id and a text hash. The struct makes joins null-safe."""
    digest = F.xxhash64(text_column).alias("digest")
    return F.struct(F.col(id_column).alias("id"), digest).alias("key")


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def is_held_out(modulus: int, remainder: int) -> Column:
    """Return whether ``crc32(string(doc_id)) % modulus == remainder``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % modulus).eqNullSafe(remainder)


def join_by_row_key(
    rows: DataFrame,
    key: Column,
    results: MeasuredTable,
    how: str = "left",
    distinct: bool = False,
) -> DataFrame:
    """Join ``results`` on ``key``, nesting the input columns in the ``row`` struct.

    Nesting avoids column name collisions. Texts are shuffled only if the results are too large to
    broadcast. In that case only rows with the same id and text can cause a hot key, which Spark's
    skew join splits. With ``distinct``, :func:`deduplicate_by_key` is applied first and shares a
    single shuffle with the join.
    """
    keyed = rows.select(F.struct("*").alias("row"), key)
    lookup = (
        F.broadcast(results.rows) if results.is_small else results.rows.hint("merge")
    )
    return (deduplicate_by_key(keyed) if distinct else keyed).join(lookup, "key", how)


def restore_columns(
    joined: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct and append ``results``, replacing columns of the same name."""
    names = joined.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    columns.update({name: value.alias(name) for name, value in (results or {}).items()})
    return joined.select(*columns.values())


def deduplicate_by_key(keyed: DataFrame) -> DataFrame:
    """Deterministically keep one ``row`` per ``key``, combining duplicates before the shuffle."""
    return keyed.groupBy("key").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )

"""Dictionary encoding for categorical columns.

Strings are matched exactly and assigned codes from 0 by descending frequency, with ties broken by
code point order. A column's cardinality can approach its row count, so dictionaries are stored as
DataFrames and stay distributed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.functions.arrays import array_literal, name_at_index
from foldwise.functions.columns import (
    array_from_sql,
    to_numeric_array,
    cast_to_string,
    to_string_array,
    column,
    number_sql,
)
from foldwise.operators.dataset import explode_non_null
from foldwise.operators.partitioning import join_lookup_table
from foldwise.operators.ranking import with_preceding_total
from foldwise.operators.resampling import RepeatedKFold, training_counts_agg
from foldwise.sources.files import (
    creating,
    join_path,
    read_json,
    read_table,
    write_json,
)
from foldwise.sources.workspace import (
    MeasuredTable,
    measure,
    row_bytes,
    get_small_table_threshold,
)

# Numeric columns with at most this many distinct values are treated as categorical.
MAX_CATEGORIES = 15

_ENTRY_SCHEMA = "feature string, value string, code int, n bigint"
_MAX_INLINED_BYTES = 1024 * 1024
_MAX_LINEAR_SEARCH_VALUES = 64


def frequency_codes(
    df: DataFrame, columns: Sequence[str], splits: RepeatedKFold | None = None
) -> DataFrame:
    """Return ``split, feature, value, code, n`` for the strings in each split's training set."""
    counts = measure(
        explode_non_null(df, to_string_array(columns))
        .groupBy("_feature", "_value")
        .agg(training_counts_agg(splits).alias("tally"))
        .select(
            name_at_index(F.col("_feature"), columns).alias("feature"),
            F.col("_value").alias("value"),
            F.posexplode("tally").alias("split", "n"),
        )
        .filter(F.col("n") > 0)
    )
    ranked_df = with_preceding_total(
        counts.rows,
        "code",
        F.lit(1),
        by=["split", "feature"],
        order=[F.desc("n"), F.asc("value")],
        group_bytes=counts.n_bytes,
    )
    return ranked_df.select("split", "feature", "value", F.col("code").cast("int"), "n")


@dataclass(frozen=True)
class Dictionary:
    """A ``feature, value, code`` lookup table, with each feature's entry count and byte size."""

    entries: DataFrame
    n_values: dict[str, int]
    n_bytes: dict[str, int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Dictionary:
        """Assign codes to non-null values of any type, cast to string; ``n`` is their frequency."""
        return cls.of(frequency_codes(df, columns).drop("split"), columns)

    @classmethod
    def of(cls, entries_df: DataFrame, columns: Sequence[str]) -> Dictionary:
        """Materialize the entries and measure their size per feature.

        Per-feature sizes keep one high-cardinality feature from slowing down the other lookups.
        """
        feature_filters = [F.col("feature") == name for name in columns]
        row_size = row_bytes(entries_df)
        measured = measure(
            entries_df,
            counts=F.array(*map(F.count_if, feature_filters)),
            sizes=F.array(
                *[F.sum(F.when(condition, row_size)) for condition in feature_filters]
            ),
        )
        sizes = [n_bytes or 0 for n_bytes in measured.figures["sizes"]]
        return cls(
            measured.rows,
            dict(zip(columns, measured.figures["counts"])),
            dict(zip(columns, sizes)),
        )

    def count_rows(self, feature: str) -> int:
        """Count the rows seen during fitting in which the feature was non-null."""
        return (
            self.entries.filter(F.col("feature") == feature).agg(F.sum("n")).first()[0]
            or 0
        )

    def values_of(self, feature: str) -> list[str]:
        """Return a feature's values in code order; raise ``ValueError`` if too large to collect."""
        if self.n_bytes[feature] > _MAX_INLINED_BYTES:
            raise ValueError(
                f"{feature} has {self.n_values[feature]} values, too many to list"
            )
        return self._short_lists.get(feature) or self._list_values([feature])[feature]

    def with_codes(
        self, df: DataFrame, columns: Sequence[str]
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Return ``df`` with any helper columns, and a code expression for each of ``columns``.

        Null and unseen values get a null code. Small dictionaries are inlined as array literals
        and searched in descending frequency order, which is cheaper than a join.
        """
        inlined = self._short_lists
        df, codes = self.join_codes(
            df, [name for name in columns if name not in inlined]
        )
        for name in inlined.keys() & columns:
            position = F.array_position(
                array_literal(inlined[name], "string"), cast_to_string(name)
            )
            codes[name] = F.nullifzero(position.cast("int")) - 1
        return df, codes

    def join_codes(
        self, df: DataFrame, columns: Sequence[str]
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Like :meth:`with_codes`, but always use joins, so ``code`` can be of any type."""
        codes = {}
        for name in columns:
            join_key = f"_text_{len(df.columns)}"
            code_col = f"_code_{len(df.columns)}"
            entries_df = self.entries.filter(F.col("feature") == name)
            lookup_df = entries_df.selectExpr(
                f"value AS {join_key}", f"code AS {code_col}"
            )
            table = MeasuredTable(lookup_df, self.n_values[name], self.n_bytes[name])
            df = join_lookup_table(
                df.withColumn(join_key, cast_to_string(name)), table, [join_key]
            )
            codes[name] = F.col(code_col)
        return df, codes

    def replace_with_codes(self, df: DataFrame) -> DataFrame:
        """Replace the values of every column covered by the dictionary with their codes."""
        encoded_df, codes = self.with_codes(df, list(self.n_values))
        return encoded_df.select(
            *[codes.get(name, column(name)).alias(name) for name in df.columns]
        )

    def save(self, path: str) -> None:
        """Write the dictionary to a new directory."""
        spark = self.entries.sparkSession
        with creating(spark, path):
            self.entries.write.parquet(join_path(path, "entries"))
            sizes = {"n_values": self.n_values, "n_bytes": self.n_bytes}
            write_json(spark, join_path(path, "sizes.json"), sizes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Dictionary:
        """Read a dictionary written by :meth:`save`."""
        entries_df = read_table(spark, join_path(path, "entries"), _ENTRY_SCHEMA)
        return cls(entries_df, **read_json(spark, join_path(path, "sizes.json")))

    @cached_property
    def _short_lists(self) -> dict[str, list[str]]:
        max_bytes = min(
            _MAX_INLINED_BYTES, get_small_table_threshold(self.entries.sparkSession)
        )
        inlined_features = [
            name
            for name, n_values in self.n_values.items()
            if n_values <= _MAX_LINEAR_SEARCH_VALUES and self.n_bytes[name] <= max_bytes
        ]
        return self._list_values(inlined_features)

    def _list_values(self, features: list[str]) -> dict[str, list[str]]:
        values_by_feature = {name: [] for name in features}
        entries_df = self.entries.filter(F.col("feature").isin(features))
        for _, feature, value in sorted(
            entries_df.select("code", "feature", "value").collect()
        ):
            values_by_feature[feature].append(value)
        return values_by_feature


def numeric_categories(
    df: DataFrame, columns: Sequence[str], max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """Return ``feature, code, value, n`` for low-cardinality numeric columns.

    A column qualifies if it has at most ``max_categories`` distinct values. The value 0 gets the
    first code, and the others follow in ascending order.
    """
    candidates = _find_low_cardinality_candidates(df, columns, max_categories)
    if not candidates:
        # Avoid a second scan.
        df = df.filter(F.lit(False))
    feature_window = Window.partitionBy("_feature")
    zero_first_window = feature_window.orderBy(F.col("_value") != 0, "_value")
    return (
        explode_non_null(df, to_numeric_array(candidates))
        .groupBy("_feature", "_value")
        .agg(F.count("*").alias("n"))
        .withColumn("n_values", F.count("*").over(feature_window))
        .filter(F.col("n_values") <= max_categories)
        .select(
            name_at_index(F.col("_feature"), candidates).alias("feature"),
            (F.row_number().over(zero_first_window) - 1).alias("code"),
            F.col("_value").alias("value"),
            "n",
        )
    )


def _find_low_cardinality_candidates(
    df: DataFrame, columns: Sequence[str], limit: int
) -> list[str]:
    """Filter out high-cardinality columns without shuffling their values.

    Each value is hashed to one bit of a 64-bit bitmap. More than ``limit`` set bits imply more than
    ``limit`` distinct values, and a high-cardinality column is almost certain to set that many.
    """
    if not 0 <= limit < 64:
        raise ValueError("max_categories must lie between 0 and 63")
    if not columns or not limit:
        return []
    bits = [
        f"nvl2({value}, shiftleft(1L, hash({value})), 0)"
        for value in map(number_sql, columns)
    ]
    (bit_counts,) = df.agg(
        array_from_sql(f"bit_count(bit_or({bit}))" for bit in bits)
    ).first()
    return [name for name, n in zip(columns, bit_counts) if n and n <= limit]

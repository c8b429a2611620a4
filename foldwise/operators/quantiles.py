"""Equal-frequency binning of numeric columns, computed per column and ignoring null and NaN."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.arrays import array_literal, name_at_index
from foldwise.functions.columns import (
    CODE_TERMS,
    to_numeric_array,
    bin_sql,
    quote_identifier,
    codegen_safe_array,
)
from foldwise.functions.numeric import round_to_significant_bits
from foldwise.operators.dataset import explode_non_null
from foldwise.operators.ranking import with_preceding_total
from foldwise.operators.resampling import RepeatedKFold, training_counts_agg
from foldwise.sources.workspace import MeasuredTable, measure, get_small_table_threshold

# 64 buckets per power of two: a few hundred for a typical column, 2**18 for the full double range.
_BUCKET_BITS = 7
# A skewed bucket is subdivided into 4,096 finer buckets, up to three times.
_FINER_BITS = (19, 31, 43)
_MIN_SKEWED_BUCKET_ROWS = 10_000
_CANDIDATE_BYTES = 96


class Bins(NamedTuple):
    """A column's distinct cut points. Bins contain their lower cut, so only bin 0 can be empty."""

    cuts: list[float]
    first_occupied: int

    @property
    def n_occupied(self) -> int:
        return len(self.cuts) + 1 - self.first_occupied


def exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    n_bins: int = 4,
    splits: RepeatedKFold | None = None,
) -> DataFrame:
    """Find the values at ranks ``ceil(n * quantile / n_bins)`` in each training set of ``splits``.

    Returns ``split, feature, quantile, cut, n_below, n``. The table is scanned twice and never
    sorted: a coarse histogram locates the bucket containing each rank, then only the distinct
    values in those buckets are sorted. A large column with a narrow range needs an extra scan to
    refine the buckets.
    """
    if n_bins < 2:
        raise ValueError("n_bins must be at least 2")
    counts_agg = training_counts_agg(splits).alias("tally")
    values, rank_buckets = _find_rank_buckets(rows, columns, n_bins, counts_agg)
    # Safe to broadcast: one row per split, column and quantile, regardless of the input size.
    targets = F.broadcast(rank_buckets.rows)

    matched = values.join(targets, ["_feature", "_bucket"], "left_semi")
    candidates = _explode_by_split(
        matched.groupBy("_feature", "_bucket", "_value").agg(counts_agg)
    )
    ranked = with_preceding_total(
        candidates.join(targets, ["split", "_feature", "_bucket"]),
        "n_earlier",
        F.col("weight"),
        by=["split", "_feature", "quantile"],
        order=[F.col("_value")],
        group_bytes=(rank_buckets.figures["fullest"] or 0) * _CANDIDATE_BYTES,
    )
    n_below = F.col("n_before_bucket") + F.col("n_earlier")
    return ranked.filter(_contains_rank(n_below)).select(
        "split",
        name_at_index(F.col("_feature"), columns).alias("feature"),
        "quantile",
        F.col("_value").alias("cut"),
        n_below.alias("n_below"),
        "n",
    )


def approximate_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    n_bins: int = 4,
    relative_error: float = 0.001,
) -> DataFrame:
    """Return ``feature, quantile, cut, n`` in one scan, with rank error <= ``relative_error * n``."""
    probabilities = [quantile / n_bins for quantile in range(1, n_bins)]
    # Spark's sketch can exceed its nominal error when partial sketches are merged.
    accuracy = int(2 / relative_error)
    percentiles = (
        explode_non_null(rows, to_numeric_array(columns))
        .groupBy("_feature")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("_value", probabilities, accuracy).alias("cuts"),
        )
    )
    return percentiles.select(
        "*", F.posexplode("cuts").alias("position", "cut")
    ).select(
        name_at_index(F.col("_feature"), columns).alias("feature"),
        (F.col("position") + 1).alias("quantile"),
        "cut",
        "n",
    )


def fit_bins(
    rows: DataFrame,
    columns: Sequence[str],
    n_bins: int = 4,
    splits: RepeatedKFold | None = None,
) -> list[dict[str, Bins]]:
    """Fit exact equal-frequency bins per column, on each training set of ``splits`` or all rows."""
    n_splits = splits.n_splits if splits else 1
    if not columns:
        return [{}] * n_splits
    return collect_bins(
        exact_quantiles(rows, columns, n_bins, splits), columns, n_splits
    )


def collect_bins(
    quantiles: DataFrame, columns: Sequence[str], n_splits: int = 1
) -> list[dict[str, Bins]]:
    """Collect the output of :func:`exact_quantiles` (a few rows per split and column) as bins."""
    n_below = defaultdict(dict)
    for row in quantiles.collect():
        n_below[row.split, row.feature][row.cut] = row.n_below

    def to_bins(cut_counts: dict[float, int]) -> Bins:
        return Bins(
            sorted(cut_counts),
            first_occupied=0 if min(cut_counts.values(), default=0) else 1,
        )

    return [
        {name: to_bins(n_below[split, name]) for name in columns}
        for split in range(n_splits)
    ]


def describe_bins(quantiles: DataFrame) -> DataFrame:
    """Return ``split, feature, bin, lower_cut, upper_cut, n`` per bin, without another scan."""
    group_keys = ["split", "feature"]
    # Each cut is a bin's upper bound; the last bin is unbounded, so its cumulative count is n.
    upper_bounds = F.array(
        F.struct(F.col("cut").alias("upper_cut"), "n_below"),
        F.struct(
            F.lit(None).cast("double").alias("upper_cut"), F.col("n").alias("n_below")
        ),
    )
    window = Window.partitionBy(*group_keys).orderBy(F.asc_nulls_last("upper_cut"))
    return (
        quantiles.select(*group_keys, F.inline(upper_bounds))
        .distinct()
        .select(
            *group_keys,
            (F.row_number().over(window) - 1).alias("bin"),
            F.lag("upper_cut").over(window).alias("lower_cut"),
            "upper_cut",
            (F.col("n_below") - F.lag("n_below", 1, 0).over(window)).alias("n"),
        )
    )


def replace_with_bins(
    rows: DataFrame, cuts: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Replace the columns named in ``cuts`` with bin indices. Missing values become null."""
    bins = codegen_safe_array(
        (bin_sql(name, edges) for name, edges in cuts.items()), CODE_TERMS
    )
    bin_exprs = {
        name: f"_bins[{index}] AS {quote_identifier(name)}"
        for index, name in enumerate(cuts)
    }
    return rows.withColumn("_bins", bins).selectExpr(
        *[bin_exprs.get(name, quote_identifier(name)) for name in rows.columns]
    )


def _find_rank_buckets(
    rows: DataFrame, columns: Sequence[str], n_bins: int, counts_agg: Column
) -> tuple[DataFrame, MeasuredTable]:
    """Return all values with their ``_bucket``, and the bucket containing each target rank."""
    value, bucket = F.col("_value"), F.col("_bucket")
    values = explode_non_null(rows, to_numeric_array(columns))
    values = values.withColumn(
        "_bucket", round_to_significant_bits(value, _BUCKET_BITS)
    )
    max_rows = max(
        get_small_table_threshold(rows.sparkSession) // _CANDIDATE_BYTES,
        _MIN_SKEWED_BUCKET_ROWS,
    )
    skewed_key = F.when(
        F.col("varied") & (F.col("n_in_bucket") > max_rows),
        F.struct("_feature", bucket),
    )
    for finer_bits in (*_FINER_BITS, None):
        non_constant = (F.min(value) < F.max(value)).alias("varied")
        histogram = _explode_by_split(
            values.groupBy("_feature", "_bucket").agg(counts_agg, non_constant)
        )
        metrics = {
            "fullest": F.max("n_in_bucket"),
            "crowded": F.collect_set(skewed_key),
        }
        rank_buckets = measure(_locate_ranks(histogram, n_bins), **metrics)
        if not (skewed_keys := rank_buckets.figures["crowded"]) or finer_bits is None:
            return values, rank_buckets
        skewed_by_feature = [
            [b for feature, b in skewed_keys if feature == i]
            for i in range(len(columns))
        ]
        skewed_buckets = array_literal(skewed_by_feature, "array<double>")[
            F.col("_feature")
        ]
        refined = F.when(
            F.array_contains(skewed_buckets, bucket),
            round_to_significant_bits(value, finer_bits),
        )
        values = values.withColumn("_bucket", refined.otherwise(bucket))


def _explode_by_split(counts: DataFrame) -> DataFrame:
    exploded = counts.select("*", F.posexplode("tally").alias("split", "weight"))
    return exploded.filter(F.col("weight") > 0).drop("tally")


def _locate_ranks(histogram: DataFrame, n_bins: int) -> DataFrame:
    feature_window = Window.partitionBy("split", "_feature")
    running_window = feature_window.orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        histogram.withColumns(
            {
                "n": F.sum("weight").over(feature_window),
                "n_before_bucket": F.sum("weight").over(running_window)
                - F.col("weight"),
            }
        )
        .withColumn("quantile", F.explode(F.sequence(F.lit(1), F.lit(n_bins - 1))))
        .withColumn("rank", F.expr(f"(n * quantile + {n_bins - 1}) div {n_bins}"))
        .filter(_contains_rank(F.col("n_before_bucket")))
        .withColumnRenamed("weight", "n_in_bucket")
    )


def _contains_rank(n_before: Column) -> Column:
    return (F.col("rank") - n_before).between(1, F.col("weight"))

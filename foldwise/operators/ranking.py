"""Ranks and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.sources.workspace import materialize, get_small_table_threshold


def with_preceding_total(
    rows: DataFrame,
    name: str,
    weight: Column,
    *,
    by: Sequence[str],
    order: Sequence[Column],
    group_bytes: int | None = None,
) -> DataFrame:
    """Add an exclusive running sum of ``weight`` within each group. ``order`` must have no ties.

    ``group_bytes`` is an upper bound on the group size. Groups that may be too large for one task
    are range-partitioned; each range is summed separately and offset by the preceding ranges.
    """
    if group_bytes is not None and group_bytes <= get_small_table_threshold(
        rows.sparkSession
    ):
        return rows.withColumn(name, _exclusive_running_sum(weight, by, order))

    partitioned = materialize(
        rows.repartitionByRange(*by, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*by, "_range"]
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum(weight).alias("_total"))
        .select(
            *range_keys,
            _exclusive_running_sum(F.col("_total"), by, [F.col("_range")]).alias(
                "_offset"
            ),
        )
    )
    return (
        partitioned.join(offsets, range_keys)
        .withColumn(
            name, F.col("_offset") + _exclusive_running_sum(weight, range_keys, order)
        )
        .drop("_range", "_offset")
    )


def with_tolerant_rank(
    rows: DataFrame,
    name: str,
    score: str,
    *,
    by: Sequence[str],
    tie_break: str,
    tolerance: float,
) -> DataFrame:
    """Rank each group's rows from 1 by descending score. Intended for groups of bounded size.

    Adjacent scores within ``tolerance`` are treated as ties and ordered by ``tie_break``.
    Truncating the scores instead would separate nearly equal ones across a rounding boundary.
    """
    score_window = Window.partitionBy(*by).orderBy(F.desc(score), tie_break)
    exceeds_tolerance = F.lag(score).over(score_window) - F.col(score) > tolerance
    return (
        rows.withColumn("_steps_down", exceeds_tolerance)
        .withColumn("_level", F.count_if("_steps_down").over(score_window))
        .withColumn(
            name,
            F.row_number().over(Window.partitionBy(*by).orderBy("_level", tie_break)),
        )
        .drop("_steps_down", "_level")
    )


def _exclusive_running_sum(
    weight: Column, by: Sequence[str], order: Sequence[Column]
) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window) - weight

"""Partitioning and concurrency helpers that use all cores and avoid skew."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import column
from foldwise.sources.workspace import MeasuredTable, materialize

Result = TypeVar("Result")

# Approximate limit on groups per task, for aggregations whose cardinality grows with the input.
GROUPS_PER_TASK_SETTING = "spark.foldwise.groupsPerTask"
DEFAULT_GROUPS_PER_TASK = 500_000

_SALT_COLUMN = "_salt"


def join_lookup_table(
    df: DataFrame, lookup: MeasuredTable, keys: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table to a DataFrame whose join keys may be heavily skewed.

    A small table is broadcast. For a large one, the distinct keys of each partition of ``df`` are
    looked up once and joined back with the partition ID as a salt. No key group in either join is
    then larger than one input partition, or than the number of partitions.
    """
    keys = list(keys)
    if lookup.is_small:
        return df.join(F.broadcast(lookup.rows), keys, "left")
    salted = materialize(df.withColumn(_SALT_COLUMN, F.spark_partition_id()))
    matched = (
        salted.select(*keys, _SALT_COLUMN)
        .distinct()
        .join(lookup.rows.hint("merge"), keys)
    )
    return salted.join(matched.hint("merge"), [*keys, _SALT_COLUMN], "left").drop(
        _SALT_COLUMN
    )


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    Spark divides a small input into one split per core, but only splits containing a row group
    have data. Hash partitioning by a unique ``key`` avoids the sort that round-robin partitioning
    needs to be safe on retry. A scan with more partitions than cores is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > cores:
        return df
    return df.repartition(cores, column(key)) if key else df.repartition(cores)


def partition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by its unique key before a fan-out, so that regrouping needs no shuffle.

    The partition count is explicit because Spark, unaware of the fan-out, would reduce it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(df.rdd.getNumPartitions(), cores), column(key))


def partition_for_grouping(
    df: DataFrame, keys: Sequence[str], n_groups: int
) -> DataFrame:
    """Repartition by ``keys`` so that each task aggregates a bounded number of the ``n_groups``.

    Aggregations that include the keys then need no further shuffle. By default, Spark sizes tasks
    by compressed bytes, which is a poor estimate of the size of their hash tables.
    """
    spark = df.sparkSession
    max_groups = int(
        spark.conf.get(GROUPS_PER_TASK_SETTING, str(DEFAULT_GROUPS_PER_TASK))
    )
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(max(cores, ceil(n_groups / max_groups)), *map(column, keys))


def slice_by_time(df: DataFrame, time_column: str, n_slices: int) -> list[DataFrame]:
    """Split rows into ``n_slices`` equal date or timestamp ranges. Nulls go to the first slice."""
    seconds = F.unix_seconds(column(time_column).cast("timestamp"))
    start, end = df.agg(F.min(seconds), F.max(seconds) + 1).first()
    bucket = F.coalesce(
        F.width_bucket(seconds, F.lit(start), F.lit(end), n_slices), F.lit(1)
    )
    return [df.filter(bucket == index + 1) for index in range(n_slices)]


def run_concurrently(
    spark: SparkSession,
    jobs: Sequence[Callable[[], Result]],
    parallelism: int | None = None,
) -> list[Result]:
    """Run independent Spark jobs, all or ``parallelism`` at a time; return results in job order."""
    with ThreadPoolExecutor(parallelism or len(jobs)) as pool:
        wrapped_jobs = [inheritable_thread_target(spark)(job) for job in jobs]
        return list(pool.map(lambda job: job(), wrapped_jobs))

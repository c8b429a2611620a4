"""Classifier comparisons: ensembles against their members, and algorithms across datasets.

``runs`` holds the run metadata of a prediction log: ``run_id, algorithm, file_name, submitted_at``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.arrays import SCORE_TOLERANCE
from foldwise.operators.decomposition import ENSEMBLE, METRIC_COLUMNS, decompose
from foldwise.operators.partitioning import join_lookup_table
from foldwise.sources.workspace import measure


def exclude_ensemble_members(df: DataFrame) -> DataFrame:
    """Filter out ensemble members, keeping only the rows for model -1."""
    return df.filter(F.col("model") == ENSEMBLE)


def compare_with_members(summary: DataFrame) -> DataFrame:
    """Return the ensemble metrics, mean member metrics and best member for each ensemble run."""
    is_ensemble = F.col("model") == ENSEMBLE
    is_member = F.col("model") >= 0
    min_member_error = F.min(F.when(is_member, F.col("error"))).over(
        Window.partitionBy("run_id")
    )
    is_best = is_member & (F.col("error") <= F.col("lowest") + SCORE_TOLERANCE)
    return (
        summary.withColumn("lowest", min_member_error)
        .groupBy("run_id")
        .agg(
            F.count_if(is_member).cast("int").alias("n_members"),
            *[
                F.max(F.when(is_ensemble, F.col(name))).alias(name)
                for name in METRIC_COLUMNS
            ],
            *[
                F.avg(F.when(is_member, F.col(name))).alias(f"member_{name}")
                for name in METRIC_COLUMNS
            ],
            F.min(F.when(is_best, F.col("model"))).alias("best_model"),
            F.min_by("error", F.when(is_best, F.col("model"))).alias("best_error"),
        )
        .filter((F.col("n_members") > 0) & F.col("error").isNotNull())
    )


def get_latest_runs(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return all rows of the latest submitted run per group; ties go to the highest ``run_id``."""
    newest_first = Window.partitionBy(*group_cols).orderBy(
        F.desc("submitted_at"), F.desc("run_id")
    )
    return (
        df.withColumn("_age", F.rank().over(newest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def rank_algorithms(summary: DataFrame, runs: DataFrame) -> DataFrame:
    """Rank algorithms by the error of their latest run on each file, then average across files.

    Returns ``algorithm, n_datasets, n_wins, mean_rank, error, bias, variance``.
    """
    run_metrics = exclude_ensemble_members(summary).join(runs, "run_id")
    latest_runs = get_latest_runs(run_metrics, ["file_name", "algorithm"])
    n_better = F.expr(
        "count(*) OVER (PARTITION BY file_name ORDER BY error "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {SCORE_TOLERANCE} PRECEDING)"
    )
    return (
        latest_runs.withColumn("rank", n_better + 1)
        .groupBy("algorithm")
        .agg(
            F.count("*").cast("int").alias("n_datasets"),
            F.count_if(F.col("rank") == 1).cast("int").alias("n_wins"),
            F.avg("rank").alias("mean_rank"),
            *[F.avg(name).alias(name) for name in METRIC_COLUMNS],
        )
    )


def find_always_biased_instances(
    histories: DataFrame, runs: DataFrame, min_runs: int = 2
) -> DataFrame:
    """Return ``file_name, instance_id, n_runs, error`` for instances on which every run is biased.

    These instances may be mislabelled or may depend on a feature missing from the dataset.
    """
    decomposed = decompose(exclude_ensemble_members(histories))
    return (
        join_lookup_table(
            decomposed, measure(runs.select("run_id", "file_name")), ["run_id"]
        )
        .filter(F.col("file_name").isNotNull())
        .groupBy("file_name", "instance_id")
        .agg(
            F.count("*").cast("int").alias("n_runs"),
            F.avg("error").alias("error"),
            F.every(F.col("central") != F.col("label")).alias("always"),
        )
        .filter(F.col("always") & (F.col("n_runs") >= min_runs))
        .drop("always")
    )

"""Bias-variance decomposition of 0/1 error.

A *history* holds one instance's ``label`` and one model's ``predictions`` for it across repeats.
Its error is the fraction of incorrect predictions. If its central (most frequent) prediction is
also incorrect, the error is systematic and counts entirely as bias; otherwise it is variance.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.numeric import stable_sum

# The ``model`` value for a whole ensemble or a single classifier. Members are indexed from 0.
ENSEMBLE = -1

METRIC_COLUMNS = ("error", "bias", "variance")
COUNT_COLUMNS = ("n_instances", "n_biased", "n_wrong", "n_wrong_biased")


def decompose(histories_df: DataFrame) -> DataFrame:
    """Add ``central, error, bias, variance`` to each history. Ties resolve to the lowest class."""
    error = F.col("n_wrong") / F.col("n_predictions")
    metrics = {
        "central": _central_prediction(),
        "error": error,
        "bias": F.when(F.col("biased"), error).otherwise(0.0),
        "variance": F.when(F.col("biased"), 0.0).otherwise(error),
    }
    return (
        _with_error_stats(histories_df)
        .withColumns(metrics)
        .select(*histories_df.columns, *metrics)
    )


def summarize(
    histories_df: DataFrame, by: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Compute ``n_instances, n_biased`` and the mean ``error, bias, variance`` for each group.

    Instances are weighted equally regardless of their number of predictions. Each row represents
    one instance, or the number of instances in ``weight_col`` if given.
    """
    return summarize_counts(histories_to_counts(histories_df, by, weight_col), by)


def histories_to_counts(
    histories_df: DataFrame, by: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Convert each history to ``by, n_predictions`` and additive integer :data:`COUNT_COLUMNS`.

    A history with -1 in ``weight_col`` retracts previously added counts.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1)
    biased = F.col("biased").cast("int")
    return _with_error_stats(histories_df).select(
        *by,
        "n_predictions",
        weight.alias("n_instances"),
        (weight * biased).alias("n_biased"),
        (weight * F.col("n_wrong")).alias("n_wrong"),
        (weight * F.col("n_wrong") * biased).alias("n_wrong_biased"),
    )


def summarize_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate the output of :func:`histories_to_counts` into the metrics of :func:`summarize`."""
    error_counts = {
        "error": F.col("n_wrong"),
        "bias": F.col("n_wrong_biased"),
        "variance": F.col("n_wrong") - F.col("n_wrong_biased"),
    }
    n_instances = F.sum("n_instances")
    return counts_df.groupBy(*by).agg(
        n_instances.alias("n_instances"),
        F.sum("n_biased").alias("n_biased"),
        *[
            (stable_sum(count / F.col("n_predictions")) / n_instances).alias(name)
            for name, count in error_counts.items()
        ],
    )


def _with_error_stats(histories_df: DataFrame) -> DataFrame:
    """Add ``n_predictions, n_wrong, biased``. Most histories do not require computing the mode."""
    n = F.size("predictions")
    n_wrong = F.col("n_wrong")
    wrong_predictions = F.array_remove("predictions", F.col("label").try_cast("int"))
    is_biased = (
        F.when(2 * n_wrong < n, False)
        .when(n_wrong == n, True)
        .otherwise(_central_prediction() != F.col("label"))
    )
    counts = {
        "n_predictions": n,
        "n_wrong": F.coalesce(F.array_size(wrong_predictions), n),
    }
    return histories_df.withColumns(counts).withColumn("biased", is_biased)


def _central_prediction() -> Column:
    def sort_key(prediction: Column) -> Column:
        n_others = F.size(F.array_remove("predictions", prediction))
        return F.struct(n_others.alias("n_others"), prediction.alias("guess"))

    return F.array_min(F.transform(F.array_distinct("predictions"), sort_key))["guess"]

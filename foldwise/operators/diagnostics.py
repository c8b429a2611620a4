"""Diagnostics for the sources of bias and variance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.operators.decomposition import decompose
from foldwise.operators.partitioning import partition_for_grouping


def confusion_counts(histories_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the confusion matrix of central predictions as ``by, label, central, n_instances``."""
    instances_df = decompose(histories_df).withColumn(
        "label", F.col("label").cast("int")
    )
    return instances_df.groupBy(*by, "label", "central").agg(
        F.count("*").alias("n_instances")
    )


def kohavi_wolpert(histories_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``by, n_instances, error, squared_bias, variance`` per Kohavi and Wolpert (1996).

    This decomposition is widely reported in the literature. Variance is half the probability that
    two of an instance's predictions differ, correct or not; the remaining error is bias.
    """
    n = F.size("predictions")

    def count_mismatches(value: Column) -> Column:
        return F.size(F.array_remove("predictions", value))

    n_unequal_pairs = F.aggregate(
        "predictions", F.lit(0), lambda acc, x: acc + count_mismatches(x)
    )
    metrics = {
        "error": count_mismatches(F.col("label").cast("int")) / n,
        "variance": n_unequal_pairs / (2 * n * n),
    }
    return (
        histories_df.withColumns(metrics)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_instances"),
            F.avg("error").alias("error"),
            F.avg(F.col("error") - F.col("variance")).alias("squared_bias"),
            F.avg("variance").alias("variance"),
        )
    )


def member_diversity(log_df: DataFrame) -> DataFrame:
    """Compute ``run_id, n_pairs, disagreement, double_fault`` per ensemble in a prediction log.

    Over all pairs of members that predicted the same instance in the same repeat, the metrics are
    the fractions that disagree and that are both incorrect. Ensembling reduces variance only
    where members disagree. Pairs are counted from per-class vote counts without being
    materialized. The votes are shuffled once, into partitions of bounded size.
    """

    def count_pairs(n: Column) -> Column:
        return F.shiftright(n * (n - 1), 1)

    group_keys = ["run_id", "instance_id", "repeat_no"]
    is_wrong = F.col("prediction") != F.col("label")
    n_pairs = F.sum("n_pairs")
    members_df = log_df.filter(F.col("model") >= 0)
    votes_df = members_df.select(
        *group_keys, "model", "prediction", is_wrong.alias("is_wrong")
    )
    return (
        partition_for_grouping(votes_df, group_keys, votes_df.count())
        .distinct()
        .groupBy(*group_keys, "prediction")
        .agg(F.count("*").alias("n"), F.count_if("is_wrong").alias("n_wrong"))
        .groupBy(*group_keys)
        .agg(
            count_pairs(F.sum("n")).alias("n_pairs"),
            F.sum(count_pairs(F.col("n"))).alias("n_agreeing"),
            count_pairs(F.sum("n_wrong")).alias("n_both_wrong"),
        )
        .filter(F.col("n_pairs") > 0)
        .groupBy("run_id")
        .agg(
            n_pairs.alias("n_pairs"),
            (1 - F.sum("n_agreeing") / n_pairs).alias("disagreement"),
            (F.sum("n_both_wrong") / n_pairs).alias("double_fault"),
        )
    )

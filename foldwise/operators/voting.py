"""Combine and evaluate the class scores of externally trained ensemble members.

The input has one row per instance: ``n_classes`` and ``members``, an array of ``(scores, model)``
structs in any order. ``scores`` is indexed by class. A member is *usable* if it has a model number
and exactly ``n_classes`` finite, non-negative scores, not all 0; other members are skipped. Ties
resolve to the lowest class. Votes are computed within each row, so they need no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import (
    SCORE_TOLERANCE,
    argmax,
    array_sum,
    posexplode_non_empty,
)
from foldwise.operators.decomposition import ENSEMBLE


def soft_vote(df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Predict the class with the highest sum of raw scores.

    Returns ``keep_columns`` followed by ``n_members, prediction, score``.
    """
    voted = _with_soft_vote(_with_usable_members(df))
    return voted.select(
        *keep_columns,
        F.size("members").alias("n_members"),
        F.col("_soft").alias("prediction"),
        F.get("_sums", F.col("_soft")).alias("score"),
    )


def hard_vote(df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Predict the class that the most members score highest.

    Returns ``keep_columns`` followed by ``n_members, prediction, n_votes``.
    """
    voted = _with_hard_vote(_with_usable_members(df))
    return voted.select(
        *keep_columns,
        F.size("members").alias("n_members"),
        F.col("_hard").alias("prediction"),
        F.coalesce(F.array_max("_votes"), F.lit(0)).alias("n_votes"),
    )


def member_scores(df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode to one row per usable member, plus an ensemble row with their summed scores.

    Returns ``keep_columns`` followed by ``model, scores``.
    """
    ensemble = F.struct(
        F.lit(ENSEMBLE).alias("model"), _summed_scores().alias("scores")
    )
    all_models = F.when(_has_members(), F.array_append("members", ensemble))
    return _with_usable_members(df).select(*keep_columns, F.inline(all_models))


def member_predictions(df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Compute each usable member's predicted class and the ensemble's soft vote.

    Returns ``keep_columns`` followed by ``model, prediction``.
    """
    prediction = argmax(F.col("scores"), SCORE_TOLERANCE)
    return member_scores(df, keep_columns).select(
        *keep_columns, "model", prediction.alias("prediction")
    )


def compare_vote_rules(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count per group how often the soft and hard votes differ from ``label`` and each other."""
    voted = _with_hard_vote(
        _with_soft_vote(_with_usable_members(_filter_valid_labels(df)))
    )
    soft_wrong = F.col("_soft") != F.col("label")
    hard_wrong = F.col("_hard") != F.col("label")
    counts = voted.groupBy(*by).agg(
        F.count("_soft").alias("n"),
        F.count_if(soft_wrong).alias("n_soft_wrong"),
        F.count_if(hard_wrong).alias("n_hard_wrong"),
        F.count_if(soft_wrong & hard_wrong).alias("n_both_wrong"),
        F.count_if(F.col("_soft") != F.col("_hard")).alias("n_disagree"),
    )
    return counts.filter(F.col("n") > 0)


def compute_calibration(
    df: DataFrame, by: Sequence[str], n_bands: int = 10
) -> DataFrame:
    """Compute the soft vote's calibration curve as ``by, band, n, confidence, accuracy``.

    A row's confidence is the predicted class's fraction of the summed scores. Bands are equal-width
    confidence bins, numbered from 0, that include their lower bound.
    """
    voted = _with_soft_vote(_with_usable_members(_filter_valid_labels(df)))
    confidence = F.array_max("_sums") / array_sum(F.col("_sums"))
    raw_band = F.floor((F.col("confidence") + SCORE_TOLERANCE) * n_bands).cast("int")
    band = F.when(raw_band == n_bands, n_bands - 1).otherwise(raw_band)
    return (
        voted.withColumn("confidence", confidence)
        .groupBy(*by, band.alias("band"))
        .agg(
            F.count("confidence").alias("n"),
            F.avg("confidence").alias("confidence"),
            F.avg((F.col("_soft") == F.col("label")).cast("int")).alias("accuracy"),
        )
        .filter(F.col("n") > 0)
    )


def member_brier_scores(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``by, model, n, brier`` for each member and the ensemble.

    Class scores are normalized to sum to 1.
    """
    scored = member_scores(_filter_valid_labels(df), [*by, "label"])
    return brier_score(scored, [*by, "model"], "scores", array_sum(F.col("scores")))


def brier_score(
    df: DataFrame, by: Sequence[str], scores: str, total: Column | float = 1.0
) -> DataFrame:
    """Compute the mean squared distance between ``scores / total`` and the one-hot ``label``.

    Returns ``by, n, brier``.
    """
    by_class = df.withColumn("_total", F.lit(total)).select(
        *by, "label", "_total", posexplode_non_empty(scores).alias("_class", "_score")
    )
    error = F.col("_score") / F.col("_total") - (
        F.col("_class") == F.col("label")
    ).cast("double")
    n = F.count_if(F.col("_class") == 0)
    return by_class.groupBy(*by).agg(
        n.alias("n"), (F.sum(error * error) / n).alias("brier")
    )


def _filter_valid_labels(df: DataFrame) -> DataFrame:
    return df.filter((F.col("label") >= 0) & (F.col("label") < F.col("n_classes")))


def _with_usable_members(df: DataFrame) -> DataFrame:
    """Keep the usable ``members``, sorted by model so that score sums are deterministic."""

    def is_usable(member: Column) -> Column:
        scores = member["scores"]
        return (
            member["model"].isNotNull()
            & (F.size(scores) == F.col("n_classes"))
            # Spark orders NaN above infinity, so this also rejects NaN.
            & F.forall(scores, lambda score: (score >= 0) & (score < float("inf")))
            & (F.array_max(scores) > 0)
        )

    usable = F.transform(
        F.filter("members", is_usable),
        lambda member: F.struct(
            member["model"].alias("model"), member["scores"].alias("scores")
        ),
    )
    return df.withColumn("members", F.coalesce(F.sort_array(usable), F.array()))


def _has_members() -> Column:
    return F.size("members") > 0


def _summed_scores() -> Column:
    return F.aggregate(
        "members",
        F.array_repeat(F.lit(0.0), F.col("n_classes")),
        lambda acc, member: F.zip_with(acc, member["scores"], lambda a, b: a + b),
    )


def _with_soft_vote(df: DataFrame) -> DataFrame:
    summed = df.withColumn("_sums", F.when(_has_members(), _summed_scores()))
    return summed.withColumn("_soft", argmax(F.col("_sums"), SCORE_TOLERANCE))


def _with_hard_vote(df: DataFrame) -> DataFrame:
    predictions = F.transform(
        "members", lambda member: argmax(member["scores"], SCORE_TOLERANCE)
    )
    votes = F.aggregate(
        predictions,
        F.array_repeat(F.lit(0), F.col("n_classes")),
        lambda acc, prediction: F.transform(
            acc, lambda n, i: n + (i == prediction).cast("int")
        ),
    )
    counted = df.withColumn("_votes", F.when(_has_members(), votes))
    return counted.withColumn("_hard", argmax(F.col("_votes")))

"""Voting and Brier score queries for externally trained ensembles."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators import voting
from foldwise.operators.partitioning import spread
from foldwise.queries import tables


def ensemble_soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the class with the highest sum of member posteriors for each instance."""
    return voting.soft_vote(_load_ensemble_scores(spark, data_dir), ["score_id"])


def ensemble_hard_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each instance's class by majority vote of the ensemble members."""
    return voting.hard_vote(_load_ensemble_scores(spark, data_dir), ["score_id"])


def member_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one prediction row per instance for each member and for the ensemble."""
    predictions_df = voting.member_predictions(
        _load_ensemble_scores(spark, data_dir), ["score_id", "label"]
    )
    return predictions_df.select("score_id", "model", "label", "prediction")


def vote_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the error counts of soft and hard voting for each ensemble."""
    return voting.compare_vote_rules(
        _load_ensemble_scores(spark, data_dir), ["ensemble"]
    )


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score of each ensemble and each of its members."""
    return voting.member_brier_scores(
        _load_ensemble_scores(spark, data_dir), ["ensemble"]
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ensemble's soft-vote accuracy in ten equal-width confidence bins."""
    return voting.compute_calibration(
        _load_ensemble_scores(spark, data_dir), ["ensemble"]
    )


def _load_ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(tables.ensemble_scores(spark, data_dir), "score_id")

"""Prediction log jobs: bias-variance decomposition, run comparison and result publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import comparison, diagnostics, prediction_log
from foldwise.operators.decomposition import decompose, summarize
from foldwise.operators.partitioning import slice_by_time
from foldwise.operators.resampling import STANDARD_SEEDS
from foldwise.plans.predictions import EvaluationTable, delivery_report
from foldwise.plans.results import LatestResults, summarize_runs
from foldwise.queries import tables
from foldwise.sources.results import read_results, write_results
from foldwise.sources.workspace import materialize, new_scratch_path

N_REPEATS = len(STANDARD_SEEDS)


def union_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all repeats into one deduplicated table and report row counts per run and repeat."""
    log = tables.prediction_log(spark, data_dir)
    evaluation_table = EvaluationTable(
        spark, output_dir or new_scratch_path(spark, "evaluations")
    )
    evaluation_table.load([log])
    return delivery_report(log, evaluation_table.read())


def audit_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run for ten predictions per instance and model, and one label per instance."""
    log = tables.prediction_log(spark, data_dir)
    runs = tables.runs(spark, data_dir)
    return prediction_log.audit_predictions(log, runs, N_REPEATS)


def prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's predictions for each instance, ordered by repeat."""
    histories = prediction_log.build_histories(tables.prediction_log(spark, data_dir))
    return histories.withColumn("n_predictions", F.size("predictions"))


def instance_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the central (modal) prediction, error, bias and variance per instance and model."""
    histories = prediction_log.build_histories(tables.prediction_log(spark, data_dir))
    return decompose(histories).drop("predictions")


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean error, bias and variance per run and model."""
    return prediction_log.summarize_models(tables.prediction_log(spark, data_dir))


def sampled_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate :func:`model_summary` from a 10% sample of each run's instances."""
    return prediction_log.summarize_sample(
        tables.prediction_log(spark, data_dir), share=0.1
    )


def class_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bias-variance decomposition per run and class."""
    histories = prediction_log.build_histories(_load_classifier_log(spark, data_dir))
    return summarize(histories, ["run_id", "label"]).withColumn(
        "label", F.col("label").cast("int")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's instances by true class and most frequently predicted class."""
    histories = prediction_log.build_histories(_load_classifier_log(spark, data_dir))
    return diagnostics.confusion_counts(histories, ["run_id"])


def kohavi_wolpert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's Kohavi-Wolpert decomposition, for comparison with published results."""
    histories = prediction_log.build_histories(tables.prediction_log(spark, data_dir))
    return diagnostics.kohavi_wolpert(histories, prediction_log.MODEL_KEY)


def member_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise disagreement and double-fault rates of each ensemble's members."""
    return diagnostics.member_diversity(tables.prediction_log(spark, data_dir))


def repeat_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's metrics by number of repeats, to show how they converge."""
    log = _load_classifier_log(spark, data_dir)
    return prediction_log.summarize_by_repeats(log, N_REPEATS).drop("model")


def ensemble_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ensemble's metrics with its member average and its best member."""
    return comparison.compare_with_members(model_summary(spark, data_dir))


def algorithm_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each algorithm's mean rank and error metrics across all datasets."""
    summary = prediction_log.summarize_models(_load_classifier_log(spark, data_dir))
    return comparison.rank_algorithms(summary, tables.runs(spark, data_dir))


def always_biased_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instances systematically misclassified by every classifier run on their dataset."""
    histories = prediction_log.build_histories(_load_classifier_log(spark, data_dir))
    return comparison.find_always_biased_instances(
        histories, tables.runs(spark, data_dir)
    )


def write_results_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tagged results of all runs to one CSV directory and read them back."""
    folder = output_dir or new_scratch_path(spark, "results")
    write_results(_load_tagged_results(spark, data_dir), folder)
    return read_results(spark, folder)


def merge_latest_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 2,
) -> DataFrame:
    """Upsert runs into the latest-results table, batched by submission time."""
    latest_results = LatestResults(
        spark, output_dir or new_scratch_path(spark, "latest")
    )
    results = materialize(_load_tagged_results(spark, data_dir))
    for batch in slice_by_time(results, "submitted_at", n_batches):
        latest_results.merge(batch)
    return latest_results.read().drop("submitted_at")


def _load_classifier_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.exclude_ensemble_members(tables.prediction_log(spark, data_dir))


def _load_tagged_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_runs(
        tables.prediction_log(spark, data_dir), tables.runs(spark, data_dir)
    )

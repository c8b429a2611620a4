"""End-to-end experiments that read Parquet and write per-model error, bias and variance to CSV."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.plans.experiment import run_batch, run_experiment
from foldwise.sources.results import read_results
from foldwise.sources.workspace import new_scratch_path

# Each MLlib fit runs many short jobs, so run fits concurrently to keep the cluster from idling.
PARALLEL_FITS = 8


def experiment_naive_bayes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate naive Bayes on the inspections."""
    return _run_and_read_results(
        spark, data_dir, output_dir, "inspections.parquet", "naivebayes"
    )


def experiment_kdb(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the 2-dependence classifier, learning its structure separately for each split."""
    return _run_and_read_results(
        spark, data_dir, output_dir, "inspections.parquet", "kdb-k.2"
    )


def experiment_aode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate an averaged one-dependence estimators (AODE) ensemble and each member."""
    return _run_and_read_results(
        spark, data_dir, output_dir, "inspections.parquet", "aode"
    )


def experiment_aode_voting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate one-dependence estimators combined by majority vote."""
    return _run_and_read_results(
        spark, data_dir, output_dir, "inspections.parquet", "aodeVoting"
    )


def experiment_a2de(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate an averaged two-dependence estimators ensemble and each feature-pair member."""
    return _run_and_read_results(
        spark, data_dir, output_dir, "inspections.parquet", "a2de"
    )


def experiment_selective_a2de(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate A2DE on each split's top feature pairs by mutual information with the outcome."""
    return _run_and_read_results(
        spark, data_dir, output_dir, "inspections.parquet", "sa2de"
    )


def experiment_random_kdb(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate ten randomised 2-dependence classifiers and their ensemble."""
    return _run_and_read_results(
        spark, data_dir, output_dir, "inspections.parquet", "rkdb-numModels.10-k.2"
    )


def experiment_decision_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate a decision tree with max depth 5 on unbinned features."""
    return _run_and_read_results(
        spark, data_dir, output_dir, "inspections.parquet", "decisiontree-depth.5"
    )


def experiment_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate a ten-tree random forest that votes by raw leaf counts, and each of its trees."""
    return _run_and_read_results(
        spark,
        data_dir,
        output_dir,
        "inspections.parquet",
        "randomforest-trees.10-depth.5",
    )


def experiment_keyless_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate naive Bayes on survey forms, which have duplicates, a numeric label and no key."""
    return _run_and_read_results(
        spark, data_dir, output_dir, "survey_forms.parquet", "naivebayes"
    )


def experiment_wide_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the 1-dependence classifier on spectra (10 classes, 24 partly redundant bands)."""
    return _run_and_read_results(
        spark, data_dir, output_dir, "spectra.parquet", "kdb-k.1"
    )


def experiment_batch_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run two algorithms on two datasets, stopping after one experiment and then resuming."""
    folder = output_dir or new_scratch_path(spark, "experiments")
    file_names = ["inspections.parquet", "specimens.parquet"]
    algorithms = ["naivebayes", "aode"]
    run_batch(spark, data_dir, folder, file_names, algorithms, max_experiments=1)
    return run_batch(spark, data_dir, folder, file_names, algorithms, at_a_time=3)


def _run_and_read_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    file_name: str,
    algorithm: str,
) -> DataFrame:
    folder = output_dir or new_scratch_path(spark, "experiments")
    report = run_experiment(
        spark, data_dir, folder, file_name, algorithm, PARALLEL_FITS
    )
    return read_results(spark, report.result_folder)

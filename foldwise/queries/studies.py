"""Experiment variants: parameter sweeps and alternative encodings, losses and classifiers."""

from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.learners.base import Learner
from foldwise.learners.bayes import A2de, Aode, Kdb, KdbSweep, NaiveBayes
from foldwise.learners.mllib import SparkClassifier
from foldwise.learners.trees import TreeDepthSweep
from foldwise.operators.dataset import GENERATED_KEY, Dataset, infer_discrete_columns
from foldwise.operators.decomposition import ENSEMBLE, METRIC_COLUMNS
from foldwise.operators.partitioning import run_concurrently
from foldwise.operators.resampling import RepeatedKFold
from foldwise.operators.voting import brier_score
from foldwise.plans import experiment
from foldwise.queries import tables
from foldwise.queries.experiments import PARALLEL_FITS
from foldwise.sources.datasets import with_file_positions


def bias_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate A2DE on the specimens; its members show the variance a long-tailed feature adds."""
    return experiment.bias_variance(tables.specimens(spark, data_dir), A2de())


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate KDB (k=2) fitted on 1/16, 1/4 and all of the inspection training rows."""
    dataset = tables.inspections(spark, data_dir)
    return experiment.learning_curve(dataset, Kdb(k=2), [0.0625, 0.25, 1.0]).select(
        "share", *METRIC_COLUMNS
    )


def kdb_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias-variance trade-off on the inspections with 0 to 3 parents per feature."""
    summary_df = experiment.bias_variance(
        tables.inspections(spark, data_dir), KdbSweep(max_k=3)
    )
    return summary_df.filter(F.col("model") != ENSEMBLE).select(
        F.col("model").alias("k"), *METRIC_COLUMNS
    )


def tree_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias-variance trade-off on the spectra at maximum tree depths 2, 4 and 8."""
    dataset = tables.spectra(spark, data_dir)
    sweep = TreeDepthSweep(max_depth=8, depths=(2, 4))
    summary_df = experiment.bias_variance(dataset, sweep, parallelism=PARALLEL_FITS)
    return summary_df.select(F.col("model").alias("max_depth"), *METRIC_COLUMNS)


def bias_variance_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare naive Bayes with encoders fitted on the whole table versus per training set."""
    dataset = tables.inspections(spark, data_dir)
    return _compare_encodings(
        spark,
        whole_table=(dataset, NaiveBayes()),
        per_split=(dataset, NaiveBayes(encode_per_split=True)),
    )


def bias_variance_discrete_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare naive Bayes on binned versus discrete questionnaire features, on the same folds."""
    forms_df = tables.questionnaires(spark, data_dir)
    keyed_df = with_file_positions(forms_df, GENERATED_KEY)
    discrete = Dataset.of(
        keyed_df, GENERATED_KEY, discrete=infer_discrete_columns(forms_df.schema)
    ).usable()
    return _compare_encodings(
        spark,
        binned=(Dataset.of(discrete.rows, GENERATED_KEY), NaiveBayes()),
        discrete=(discrete, NaiveBayes()),
    )


def cross_val_brier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold Brier scores for AODE and each of its members on the inspections."""
    dataset = tables.inspections(spark, data_dir)
    posteriors_df = Aode().cross_validate_probabilities(dataset, RepeatedKFold())
    return brier_score(posteriors_df, ["model"], "probabilities")


def bias_variance_custom_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias and variance on the spectra for an MLlib logistic regression classifier."""
    dataset = tables.spectra(spark, data_dir)
    is_finite = " AND ".join(
        f"abs({band}) < double('inf')" for band in dataset.roles.continuous
    )
    finite_dataset = dataset.with_rows(dataset.rows.filter(is_finite))
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-3, maxIter=15, tol=1e-3
    )
    return experiment.bias_variance(
        finite_dataset, SparkClassifier(estimator), parallelism=PARALLEL_FITS
    )


def bias_variance_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive Bayes on 64 features unpacked from a single vector column."""
    return experiment.bias_variance(tables.embeddings(spark, data_dir), NaiveBayes())


def _compare_encodings(
    spark: SparkSession, **encodings: tuple[Dataset, Learner]
) -> DataFrame:
    jobs = [partial(experiment.bias_variance, *args) for args in encodings.values()]
    summaries = zip(encodings, run_concurrently(spark, jobs))
    metric_dfs = [
        df.select(F.lit(name).alias("encoding"), *METRIC_COLUMNS)
        for name, df in summaries
    ]
    return reduce(DataFrame.unionByName, metric_dfs)

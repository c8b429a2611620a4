"""Loaders for the project's tables, with their keys and column roles."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.learners.forest import NODE_SCHEMA, Forest
from foldwise.operators.dataset import Dataset, unpack_vector
from foldwise.sources.datasets import read_dataset, read_prediction_log
from foldwise.sources.files import join_path, read_table

# Inspection outcome labels, ordered to match the saved forest's class counts.
OUTCOMES = ("sound", "worn", "misaligned", "cracked")

EMBEDDING_LENGTH = 64


def inspections(spark: SparkSession, data_dir: str) -> Dataset:
    """Load machine inspections: four numeric and three string features, labelled by outcome."""
    return Dataset.of(
        read_dataset(spark, data_dir, "inspections.parquet"), "inspection_id"
    )


def inspection_feed(spark: SparkSession, data_dir: str) -> Dataset:
    """Load the raw feed of new inspections, including duplicate and unlabelled rows."""
    return Dataset.of(
        read_dataset(spark, data_dir, "inspection_feed.parquet"), "inspection_id"
    )


def new_inspections(spark: SparkSession, data_dir: str) -> Dataset:
    """Load the inspection feed, drop ignored columns and deduplicate the rows."""
    feed = inspection_feed(spark, data_dir).without_ignored()
    return feed.with_rows(feed.rows.distinct())


def specimens(spark: SparkSession, data_dir: str) -> Dataset:
    """Load snail shell specimens: six string features (one long-tailed), labelled by species."""
    return Dataset.of(read_dataset(spark, data_dir, "specimens.parquet"), "specimen_id")


def spectra(spark: SparkSession, data_dir: str) -> Dataset:
    """Load light spectra of rock samples: 24 numeric bands, labelled by mineral."""
    return Dataset.of(read_dataset(spark, data_dir, "spectra.parquet"), "spectrum_id")


def embeddings(spark: SparkSession, data_dir: str) -> Dataset:
    """Load labelled embeddings of the expected length, with one feature per dimension."""
    df = read_dataset(spark, data_dir, "embeddings.parquet")
    return Dataset.of(
        unpack_vector(df, "embedding", EMBEDDING_LENGTH), "vec_id", "label"
    )


def questionnaires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load anonymous survey forms labelled by rating. Rows have no key and many are identical."""
    return read_dataset(spark, data_dir, "survey_forms.parquet")


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the submitted cross-validation runs, with their algorithm and file."""
    return read_dataset(spark, data_dir, "eval_runs.parquet")


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the out-of-fold predictions of the submitted cross-validation runs."""
    return read_prediction_log(spark, data_dir, "eval_predictions.parquet")


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the per-member class posteriors of externally trained ensembles."""
    return read_dataset(spark, data_dir, "ensemble_scores.parquet")


def saved_forest(spark: SparkSession, data_dir: str) -> Forest:
    """Load a forest pretrained on older inspection data."""
    nodes_df = read_table(
        spark, join_path(data_dir, "forest_nodes.parquet"), NODE_SCHEMA
    )
    return Forest(nodes_df, OUTCOMES)

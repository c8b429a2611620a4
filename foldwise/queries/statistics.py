"""Counts, probabilities and information measures used by the Bayesian learners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.arrays import name_at_index
from foldwise.learners.bayes import RandomKdb
from foldwise.operators import probabilities
from foldwise.operators.counting import (
    TextTrainingSet,
    TrainingSets,
    contingency_table,
    estimate_cells,
)
from foldwise.operators.information import (
    choose_parents,
    class_mutual_information,
    feature_dependence,
)
from foldwise.operators.instances import encode_once, encode_whole_table
from foldwise.operators.resampling import RepeatedKFold
from foldwise.queries import tables
from foldwise.sources.files import write_table
from foldwise.sources.workspace import new_scratch_path


def contingency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count specimens per species for every pair of feature values."""
    counts_df = contingency_table(_load_categorical_specimens(spark, data_dir), 2)
    return counts_df.withColumnRenamed("label", "species")


def contingency_triple_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write specimen counts per species for every triple of feature values."""
    counts_df = contingency_table(_load_categorical_specimens(spark, data_dir), 3)
    output_path = output_dir or new_scratch_path(spark, "counts")
    return write_table(counts_df.withColumnRenamed("label", "species"), output_path)


def model_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the contingency table sizes of naive Bayes, AODE and A2DE on the specimens."""
    return estimate_cells(
        _load_categorical_specimens(spark, data_dir), [1, 2, 3]
    ).select(
        name_at_index(F.col("size") - 1, ["naivebayes", "aode", "a2de"]).alias(
            "algorithm"
        ),
        F.col("n_sets").alias("n_families"),
        "n_cells",
    )


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed prior probability of each species."""
    priors_df = probabilities.class_priors(tables.specimens(spark, data_dir))
    return priors_df.withColumnRenamed("label", "species")


def conditional_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each specimen feature's smoothed distribution, given habitat and species."""
    probabilities_df = probabilities.conditional_probabilities(
        tables.specimens(spark, data_dir), "habitat"
    )
    return probabilities_df.withColumnRenamed("label", "species")


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the bands by mutual information with the mineral label."""
    training = _load_binned_spectra(spark, data_dir)
    feature_name = name_at_index(F.col("members")[0], training.features)
    return class_mutual_information(training, 1).select(
        feature_name.alias("feature"), "mi", "mi_rank"
    )


def pair_class_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank specimen feature pairs by joint mutual information with the species label."""
    training = _load_categorical_specimens(spark, data_dir)
    return class_mutual_information(training, 2).select(
        name_at_index(F.col("members")[0], training.features).alias("feature_a"),
        name_at_index(F.col("members")[1], training.features).alias("feature_b"),
        "mi",
        "mi_rank",
    )


def conditional_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conditional mutual information of each pair of bands, given the mineral."""
    training = _load_binned_spectra(spark, data_dir)
    pairs_df = feature_dependence(training).select("feature_a", "feature_b", "cmi")
    return _with_feature_names(pairs_df, training, "feature_a", "feature_b")


def kdb_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to two parents for each band in a k-dependence classifier."""
    training = _load_binned_spectra(spark, data_dir)
    links_df = _select_parent_links(training).select(
        "feature", "feature_rank", "parent_rank", "parent", "cmi"
    )
    return _with_feature_names(links_df, training, "feature", "parent")


def kdb_structure_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the 30 inspection splits select each link, and how many rank it first."""
    training = encode_once(
        tables.inspections(spark, data_dir), RepeatedKFold()
    ).training
    counts_df = (
        _select_parent_links(training)
        .groupBy("feature", "parent")
        .agg(
            F.count("*").cast("int").alias("n_splits"),
            F.count_if(F.col("parent_rank") == 1).cast("int").alias("n_first"),
        )
    )
    return _with_feature_names(counts_df, training, "feature", "parent")


def random_kdb_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which candidate parents are allowed and selected in ten randomised KDB members."""
    training = _load_categorical_specimens(spark, data_dir)
    links_df = (
        RandomKdb(n_models=10, k=2)
        .candidate_links(training)
        .drop("split", "feature_rank")
    )
    return _with_feature_names(links_df, training, "feature", "candidate")


def _load_categorical_specimens(spark: SparkSession, data_dir: str) -> TrainingSets:
    return TextTrainingSet.of(tables.specimens(spark, data_dir).usable())


def _load_binned_spectra(spark: SparkSession, data_dir: str) -> TrainingSets:
    _, training = encode_whole_table(tables.spectra(spark, data_dir).usable())
    return training


def _select_parent_links(training: TrainingSets) -> DataFrame:
    links_df = choose_parents(training, k=2).filter(F.col("parent_rank").isNotNull())
    return links_df.withColumnRenamed("candidate", "parent")


def _with_feature_names(
    df: DataFrame, training: TrainingSets, *columns: str
) -> DataFrame:
    return df.withColumns(
        {name: name_at_index(F.col(name), training.features) for name in columns}
    )

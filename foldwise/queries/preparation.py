"""Validation and encoding queries for labelled tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.arrays import count_non_null
from foldwise.operators import dictionaries, quantiles, validation
from foldwise.operators.dataset import assign_row_ids, infer_discrete_columns
from foldwise.operators.encoding import BinnedEncoder, PerSplitEncoder, RawEncoder
from foldwise.operators.partitioning import run_concurrently
from foldwise.operators.resampling import RepeatedKFold
from foldwise.queries import tables
from foldwise.sources.files import join_path, write_json, write_table
from foldwise.sources.workspace import materialize, new_scratch_path


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the role, feature index and missing-value count of each inspections column."""
    return validation.profile_columns(tables.inspections(spark, data_dir))


def validate_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Split the inspections into ``usable`` and ``quarantine`` tables; return rejection reasons.

    With ``strict``, any invalid row fails the job before the usable rows are written.
    """
    output_path = output_dir or new_scratch_path(spark, "validated")
    dataset = tables.inspections(spark, data_dir)
    rejected_df, _ = validation.quarantine_unusable_rows(
        dataset, join_path(output_path, "quarantine"), strict
    )
    write_table(dataset.usable().rows, join_path(output_path, "usable"))
    return rejected_df.select("row.inspection_id", "bad_columns", "n_null", "n_nan")


def index_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the mineral labels from 0 to C-1 by descending frequency."""
    dataset = tables.spectra(spark, data_dir)
    codes_df = dictionaries.frequency_codes(dataset.rows, [dataset.roles.label])
    return codes_df.select(F.col("value").alias("label"), "code", "n")


def index_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a frequency-ordered dictionary for each string feature of the specimens."""
    dataset = tables.specimens(spark, data_dir)
    return dictionaries.frequency_codes(dataset.rows, dataset.roles.categorical).drop(
        "split"
    )


def index_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dense category codes for the low-cardinality bands."""
    dataset = tables.spectra(spark, data_dir)
    return dictionaries.numeric_categories(dataset.rows, dataset.roles.continuous)


def quantile_discretize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the spectra with each band binned by quartile, and return a summary of the bins."""
    dataset = tables.spectra(spark, data_dir)
    bands = dataset.roles.continuous
    quartiles_df = materialize(quantiles.exact_quantiles(dataset.rows, bands))
    (bins,) = quantiles.collect_bins(quartiles_df, bands)
    binned_df = quantiles.replace_with_bins(
        dataset.rows, {band: bins[band].cuts for band in bands}
    )
    write_table(binned_df, output_dir or new_scratch_path(spark, "binned"))
    return quantiles.describe_bins(quartiles_df).drop("split")


def quantile_cuts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each band's quartiles in a single scan, with at most 0.1% rank error."""
    dataset = tables.spectra(spark, data_dir)
    cuts_df = quantiles.approximate_quantiles(dataset.rows, dataset.roles.continuous)
    return cuts_df.select("feature", F.col("quantile").alias("quartile"), "n", "cut")


def assign_row_id(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the questionnaires with generated row IDs, and return the written table."""
    output_path = output_dir or new_scratch_path(spark, "identified")
    return assign_row_ids(tables.questionnaires(spark, data_dir), "row_id", output_path)


def discrete_passthrough(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the questionnaires with discrete columns indexed, not binned; return the dictionary."""
    df = tables.questionnaires(spark, data_dir)
    dictionary = dictionaries.Dictionary.fit(df, infer_discrete_columns(df.schema))
    write_table(
        dictionary.replace_with_codes(df),
        output_dir or new_scratch_path(spark, "coded"),
    )
    return dictionary.entries


def preprocess_binned(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Discretize the inspections and write ``instances``, ``encoder`` and ``quarantine``.

    ``report.json`` records the number of rejected rows.
    """
    output_path = output_dir or new_scratch_path(spark, "binned")
    dataset = tables.inspections(spark, data_dir).without_ignored()
    usable_dataset = dataset.usable()
    encoder = BinnedEncoder.fit(usable_dataset)
    encoded_df = encoder.transform(usable_dataset.rows, [dataset.roles.key])
    instances_df, _, (_, n_rejected) = run_concurrently(
        spark,
        [
            lambda: write_table(encoded_df, join_path(output_path, "instances")),
            lambda: encoder.save(join_path(output_path, "encoder")),
            lambda: validation.quarantine_unusable_rows(
                dataset, join_path(output_path, "quarantine")
            ),
        ],
    )
    write_json(spark, join_path(output_path, "report.json"), {"n_rejected": n_rejected})
    return instances_df


def preprocess_raw(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Vectorize the inspections for tree models. The saved encoder marks categorical features."""
    dataset = tables.inspections(spark, data_dir).usable()
    encoder = RawEncoder.fit(dataset)
    encoder.save(output_dir or new_scratch_path(spark, "encoder"))
    return encoder.transform(dataset.rows, [dataset.roles.key])


def preprocess_per_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each inspection once per repeat, fitting only on its split's training rows."""
    splits = RepeatedKFold()
    dataset = splits.with_stored_folds(tables.inspections(spark, data_dir).usable())
    encoder = PerSplitEncoder.fit(dataset, splits)
    return encoder.transform(
        dataset.rows, splits.validating_splits(), ["inspection_id"]
    ).select(
        "inspection_id",
        splits.repeat_of(F.col("split")).alias("repeat_no"),
        splits.fold_of(F.col("split")).alias("fold_no"),
        "label",
        "features",
    )


def encode_new_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the feed with a saved encoder fitted on historical data; count unencoded features."""
    encoder_path = output_dir or new_scratch_path(spark, "encoder")
    BinnedEncoder.fit(tables.inspections(spark, data_dir).usable()).save(encoder_path)
    encoder = BinnedEncoder.load(spark, encoder_path)
    encoded_df = encoder.transform(
        tables.new_inspections(spark, data_dir).rows, ["inspection_id"]
    )
    return encoded_df.withColumn(
        "n_uncoded", F.size("features") - count_non_null(F.col("features"))
    )

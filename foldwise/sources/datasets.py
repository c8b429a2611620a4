"""Readers for labelled datasets and prediction logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.sources.files import join_path, literal_path, read_table

# Prediction log schema: each row is a prediction for one run, model, instance and repeat.
EVALUATION_SCHEMA = (
    "run_id bigint, instance_id bigint, model int, repeat_no int, fold_no int, "
    "label double, prediction int, scored_at timestamp"
)


def read_dataset(spark: SparkSession, folder: str, file_name: str) -> DataFrame:
    """Read a Parquet file or folder using its embedded schema."""
    return spark.read.parquet(literal_path(join_path(folder, file_name)))


def with_file_positions(df: DataFrame, id_col: str) -> DataFrame:
    """Prepend a row ID built from the file name and row index to a :func:`read_dataset` result.

    The ID requires no copy of the data, and is stable regardless of how the files are split into
    tasks or where the dataset is moved. Partition folders are treated as part of the file name.
    """
    relative_path = F.regexp_extract(
        "_metadata.file_path", r"(/[^/]+=[^/]*)*/[^/]+$", 0
    )
    row_id = F.concat_ws("#", F.xxhash64(relative_path), "_metadata.row_index")
    return df.select(row_id.alias(id_col), "*")


def read_prediction_log(spark: SparkSession, folder: str, file_name: str) -> DataFrame:
    """Read a Parquet prediction log using the fixed evaluation schema."""
    return read_table(spark, join_path(folder, file_name), EVALUATION_SCHEMA)

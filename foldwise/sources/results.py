"""Experiment results as headerless CSV: model, error, bias, variance, algorithm, database."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.sources.files import creating, join_path, literal_path

RESULT_COLUMNS = ("model", "error", "bias", "variance", "algorithm", "database")
RESULT_SCHEMA = "model int, error double, bias double, variance double, algorithm string, database string"

# Use RFC 4180 quoting and disable trimming so that tags round-trip unchanged.
_CSV_OPTIONS = {
    "header": False,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def result_folder(output_folder: str, algorithm: str, file_name: str) -> str:
    """Return an experiment's output path, ending in ``<algorithm>-<database>.csv``."""
    return join_path(output_folder, f"{algorithm}-{file_name.partition('.')[0]}.csv")


def tag_results(
    summary_df: DataFrame, algorithm: Column, file_name: Column
) -> DataFrame:
    """Add the columns ``algorithm`` and ``database`` (the file name up to its first dot)."""
    return summary_df.withColumns(
        {"algorithm": algorithm, "database": F.substring_index(file_name, ".", 1)}
    )


def write_results(results_df: DataFrame, folder: str) -> None:
    """Write tagged results to a new folder. Raise ``FileExistsError`` if it already exists."""
    with creating(results_df.sparkSession, folder):
        results_df.select(*RESULT_COLUMNS).write.csv(folder, **_CSV_OPTIONS)


def read_results(spark: SparkSession, *folders: str) -> DataFrame:
    """Read results from one or more folders."""
    paths = [literal_path(folder) for folder in folders]
    results_df = spark.read.csv(
        paths, schema=RESULT_SCHEMA, multiLine=True, **_CSV_OPTIONS
    )
    # CSV does not distinguish empty strings from nulls, and tags are never null.
    return results_df.fillna("", ["algorithm", "database"])

"""Run one bias-variance experiment on a Parquet dataset and write the results to CSV."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from foldwise.learners.names import algorithm_patterns, learner_named
from foldwise.plans.experiment import run_experiment
from foldwise.sources.files import join_path
from foldwise.sources.workspace import CLEANER_SETTING, release_checkpoints


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments, then start Spark and run the experiment."""
    parser = argparse.ArgumentParser(prog="foldwise", description=__doc__)
    parser.add_argument("input_folder", help="folder or URI that holds the data set")
    parser.add_argument(
        "output_folder", help="folder or URI for <algorithm>-<database>.csv"
    )
    parser.add_argument(
        "file_name", help="Parquet file or folder; its last column is the label"
    )
    parser.add_argument("algorithm", help=f"one of: {', '.join(algorithm_patterns())}")
    parser.add_argument(
        "parallelism", type=int, help="how many trees or forests to fit at a time"
    )
    parser.add_argument(
        "--key", help='column that identifies a row, or "" if there is none'
    )
    args = parser.parse_args(argv)
    try:
        learner_named(args.algorithm)
    except ValueError as error:
        parser.error(str(error))
    if args.parallelism < 1:
        parser.error("parallelism must be at least 1")

    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("foldwise").setLevel(logging.INFO)
    app_name = f"foldwise {args.algorithm} {args.file_name}"
    spark = (
        SparkSession.builder.appName(app_name)
        .config(CLEANER_SETTING, "true")
        .getOrCreate()
    )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(join_path(args.output_folder, "_work"))
    run_experiment(spark, **vars(args))
    release_checkpoints(spark)

"""The bias-variance experiment, which computes one row of metrics per model from labelled data."""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.learners.base import Learner
from foldwise.learners.bayes import BayesLearner
from foldwise.learners.names import learner_named
from foldwise.operators.dataset import GENERATED_KEY, Dataset, infer_key_column
from foldwise.operators.decomposition import summarize
from foldwise.operators.partitioning import run_concurrently
from foldwise.operators.resampling import RepeatedKFold
from foldwise.operators.validation import quarantine_unusable_rows
from foldwise.sources.datasets import read_dataset, with_file_positions
from foldwise.sources.files import (
    describe_input,
    is_committed,
    join_path,
    require_absent,
    write_once,
)
from foldwise.sources.results import (
    read_results,
    result_folder,
    tag_results,
    write_results,
)
from foldwise.sources.workspace import materialize, new_scratch_path

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExperimentReport:
    """An experiment's result folder, and the count and location of its rejected rows."""

    result_folder: str
    n_rejected: int
    rejected_folder: str


def bias_variance(
    data: Dataset,
    learner: Learner,
    splits: RepeatedKFold | None = None,
    parallelism: int = 1,
    work_folder: str | None = None,
) -> DataFrame:
    """Cross-validate a learner, by default with 10 repeats of 3 folds, and decompose its error.

    Returns ``model, n_instances, error, bias, variance``: one row per ensemble member, and model -1
    for the whole classifier. Rows with a missing feature or label are excluded. A null or duplicate
    key raises ``ValueError`` before fitting starts. A learner that is fitted per split resumes from
    ``work_folder`` after an interruption.
    """
    data.require_sound_key()
    histories = learner.cross_validate(
        data, splits or RepeatedKFold(), parallelism, work_folder
    )
    return _summarize_by_model(histories)


def learning_curve(
    data: Dataset,
    learner: BayesLearner,
    fractions: Sequence[float],
    splits: RepeatedKFold | None = None,
) -> DataFrame:
    """Compute :func:`bias_variance` per training fraction (``share``), validating on all rows.

    If the error is still decreasing at the full training size, more data would help. The table is
    encoded once, and each smaller training set is a subset of the larger ones.
    """
    data.require_sound_key()
    encoded = learner.encode(data, splits or RepeatedKFold())
    histories = [
        learner.predict_out_of_fold(encoded.trained_on(fraction)).withColumn(
            "share", F.lit(fraction)
        )
        for fraction in fractions
    ]
    return summarize(reduce(DataFrame.unionByName, histories), ["share", "model"]).drop(
        "n_biased"
    )


def run_experiment(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    file_name: str,
    algorithm: str,
    parallelism: int = 1,
    key: str | None = None,
) -> ExperimentReport:
    """Run :func:`bias_variance` on a Parquet dataset and write the tagged result as CSV.

    The label is the last column. An explicit ``key`` must be unique and non-null. If it is omitted,
    a first integer column named ``id`` or ``<something>_id`` is used as the key if it meets both
    conditions, and as a feature otherwise. If there is no key, or ``key`` is empty, rows are
    identified by their position in the source file.

    Raises ``FileExistsError`` up front if ``<output_folder>/<algorithm>-<database>.csv`` exists.
    Fitted trees are saved under ``<output_folder>/_fits``, so a restart does not retrain them.
    """
    if parallelism < 1:
        raise ValueError("parallelism must be at least 1")
    learner = learner_named(algorithm)
    folder = result_folder(output_folder, algorithm, file_name)
    require_absent(spark, folder)
    data = _load_dataset(spark, input_folder, file_name, key)

    def compute_summary() -> DataFrame:
        digest = hashlib.sha256(
            repr((data.roles, describe_input(data.rows))).encode()
        ).hexdigest()
        work_folder = join_path(output_folder, "_fits", f"{algorithm}-{digest[:16]}")
        histories = learner.cross_validate(
            data, RepeatedKFold(), parallelism, work_folder
        )
        # Materialize before writing, so that a failure leaves no result folder behind.
        return materialize(_summarize_by_model(histories))

    rejected_folder = new_scratch_path(spark, "rejected")
    jobs = [lambda: quarantine_unusable_rows(data, rejected_folder), compute_summary]
    (_, n_rejected), summary = run_concurrently(spark, jobs)
    write_results(tag_results(summary, F.lit(algorithm), F.lit(file_name)), folder)
    _log.info(
        "wrote %s; set %d unusable rows aside in %s",
        folder,
        n_rejected,
        rejected_folder,
    )
    return ExperimentReport(folder, n_rejected, rejected_folder)


def run_batch(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    file_names: Sequence[str],
    algorithms: Sequence[str],
    parallelism: int = 1,
    *,
    at_a_time: int = 1,
    max_experiments: int | None = None,
) -> DataFrame:
    """Run every algorithm on every dataset and return the results of all completed experiments.

    Algorithm names and input files are validated up front. Restarting an interrupted batch skips
    completed experiments and reruns incomplete ones. ``max_experiments`` limits the number of new
    experiments, so that a batch can be split across several time slots. ``at_a_time`` sets how many
    experiments run concurrently, which speeds up datasets too small to saturate the cluster.
    """
    for algorithm in algorithms:
        learner_named(algorithm)
    for file_name in file_names:
        Dataset.of(read_dataset(spark, input_folder, file_name))
    experiments = {
        result_folder(output_folder, algorithm, file_name): (file_name, algorithm)
        for file_name, algorithm in product(file_names, algorithms)
    }
    if len(experiments) < len(file_names) * len(algorithms):
        raise ValueError("two experiments of the batch would share a result folder")

    pending = [folder for folder in experiments if not is_committed(spark, folder)]

    def run(folder: str) -> None:
        run_experiment(
            spark, input_folder, output_folder, *experiments[folder], parallelism
        )

    jobs = [
        partial(write_once, spark, folder, run) for folder in pending[:max_experiments]
    ]
    run_concurrently(spark, jobs, at_a_time)
    return read_results(
        spark, *[folder for folder in experiments if is_committed(spark, folder)]
    )


def _summarize_by_model(histories: DataFrame) -> DataFrame:
    return summarize(histories, ["model"]).drop("n_biased")


def _load_dataset(
    spark: SparkSession, folder: str, file_name: str, key: str | None
) -> Dataset:
    df = read_dataset(spark, folder, file_name)
    if key:
        keyed_data = Dataset.of(df, key)
        keyed_data.require_sound_key()
        return keyed_data.without_ignored()
    if key is None and (inferred_key := infer_key_column(df.schema)):
        candidate_data = Dataset.of(df, inferred_key)
        if candidate_data.has_sound_key():
            return candidate_data.without_ignored()
        _log.warning(
            "%s repeats or is null in some rows, so it is taken for a feature",
            inferred_key,
        )
    return Dataset.of(
        with_file_positions(df, GENERATED_KEY), GENERATED_KEY
    ).without_ignored()

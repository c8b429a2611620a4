"""The learner interface used by experiments, and shared helpers."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import collect_by_position
from foldwise.operators.dataset import Dataset
from foldwise.operators.resampling import RepeatedKFold
from foldwise.sources.files import claim_folder, describe_input
from foldwise.sources.workspace import new_scratch_path


class Learner(Protocol):
    """A training algorithm for a single classifier or an ensemble."""

    def cross_validate(
        self,
        data: Dataset,
        splits: RepeatedKFold,
        parallelism: int = 1,
        work_folder: str | None = None,
    ) -> DataFrame:
        """Return out-of-fold histories of valid rows: ``id, model, label, folds, predictions``.

        There is one row per instance and model. Members are numbered from 0, and the overall
        classifier is -1. Both arrays have one element per repeat. Classes are encoded in
        descending order of frequency.

        A learner that fits each split separately runs ``parallelism`` fits concurrently, and may
        save them in ``work_folder`` so that an interrupted run can resume.
        """


def resolve_work_dir(folder: str | None, data: Dataset, *settings: object) -> str:
    """Claim and return ``folder``, or return a new scratch path if it is ``None``.

    The folder must not contain results for different input or settings.
    """
    spark = data.rows.sparkSession
    if folder is None:
        return new_scratch_path(spark, "fits")
    claim_folder(
        spark, folder, repr((*settings, data.roles, describe_input(data.rows)))
    )
    return folder


def aggregate_histories(predictions: DataFrame, splits: RepeatedKFold) -> DataFrame:
    """Aggregate ``id, model, label, split, prediction`` into histories. Fails on duplicate ids."""
    split = F.col("split")
    repeats = range(splits.n_repeats)
    predictions_by_repeat = F.when(
        F.count("*") > splits.n_repeats,
        F.raise_error(F.lit("two rows have the same key")),
    ).otherwise(collect_by_position("repeat_no", "prediction", repeats))
    return (
        predictions.withColumns(
            {"repeat_no": splits.repeat_of(split), "fold_no": splits.fold_of(split)}
        )
        .groupBy("id", "model", "label")
        .agg(
            collect_by_position("repeat_no", "fold_no", repeats).alias("folds"),
            predictions_by_repeat.alias("predictions"),
        )
    )


def require_classes(n_classes: int) -> None:
    """Raise ``ValueError`` if there are no classes, meaning the dataset has no valid rows."""
    if not n_classes:
        raise ValueError("the data set has no row with all features and a label")

"""Cross-validation for ``pyspark.ml`` classifiers, which must be fitted separately per split."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Params
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.learners.base import resolve_work_dir, aggregate_histories
from foldwise.learners.vectors import VectorEncoding, VectorInstances
from foldwise.operators.dataset import Dataset
from foldwise.operators.decomposition import ENSEMBLE
from foldwise.operators.resampling import RepeatedKFold
from foldwise.sources.files import join_path, literal_path, write_once

MemberScorer = Callable[[Model, DataFrame], DataFrame]


@dataclass(frozen=True)
class SparkClassifier:
    """A learner that wraps any estimator with ``features`` and ``label`` input columns.

    Attributes:
        estimator: A classifier or pipeline. Its ``prediction`` is reported as model -1.
        score_members: Replaces ``model.transform`` for an ensemble. Takes the fitted model and
            the validation rows, and returns each row once per member with ``model`` and
            ``prediction`` columns. The ensemble itself is model -1.
        encoding: Numeric features are unchanged by default. ``VectorEncoding(n_bins=4)`` gives
            the estimator the same features as the Bayesian learners.
    """

    estimator: Estimator
    score_members: MemberScorer | None = None
    encoding: VectorEncoding = VectorEncoding()

    def __repr__(self) -> str:
        """Omit random UIDs and memory addresses so a restarted job can reuse its work directory."""
        parts = [
            _describe_estimator(self.estimator),
            _describe_estimator(self.score_members),
            repr(self.encoding),
        ]
        return f"SparkClassifier({', '.join(parts)})"

    def cross_validate(
        self,
        data: Dataset,
        splits: RepeatedKFold,
        parallelism: int = 1,
        work_folder: str | None = None,
    ) -> DataFrame:
        """See :class:`~foldwise.learners.base.Learner`. Scores each split right after fitting."""
        spark = data.rows.sparkSession
        score_fn = self.score_members or _score_ensemble
        instances = VectorInstances.of(data, splits, self.encoding)
        work_dir = resolve_work_dir(
            work_folder, data, self, splits, instances.training_sizes
        )
        paths = [
            join_path(work_dir, f"split-{split}") for split in range(splits.n_splits)
        ]

        def write_predictions(
            split: int, training: DataFrame, validation: DataFrame
        ) -> None:
            def fit_and_score(path: str) -> None:
                score_fn(self.estimator.copy().fit(training), validation).select(
                    "id",
                    *[
                        F.col(name).cast("int")
                        for name in ("model", "label", "prediction")
                    ],
                    F.lit(split).alias("split"),
                ).write.parquet(path)

            write_once(spark, paths[split], fit_and_score)

        instances.for_each_split(splits, write_predictions, parallelism)
        return aggregate_histories(
            spark.read.parquet(*map(literal_path, paths)), splits
        )


def _score_ensemble(model: Model, validation: DataFrame) -> DataFrame:
    return model.transform(validation).withColumn("model", F.lit(ENSEMBLE))


def _describe_estimator(setting: Any) -> str:
    """Format an estimator and its explicitly set params, recursing into pipeline stages."""
    if isinstance(setting, Params):
        param_map = {
            param: setting.getOrDefault(param)
            for param in setting.params
            if setting.isSet(param)
        }
        return type(setting).__name__ + _describe_estimator(param_map)
    if isinstance(setting, dict):
        return _describe_estimator(
            sorted(
                f"{param.name}={_describe_estimator(value)}"
                for param, value in setting.items()
            )
        )
    if isinstance(setting, (list, tuple)):
        return f"({', '.join(map(_describe_estimator, setting))})"
    return getattr(setting, "__qualname__", None) or str(setting)

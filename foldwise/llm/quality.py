"""Document quality classifier using regularised quadratic discriminant analysis (QDA).

Spark aggregates per-class moments of the text statistics over all labelled documents. Each class
covariance is shrunk towards the pooled covariance and a diagonal target (Friedman, 1989) and
factorised once. Scoring requires no shuffle.

The regularisation parameters are selected by cross-validation. A fold's training moments are the
total minus its own, so one extra pass over the materialised features evaluates every candidate and
the texts are read only once.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.kernels.batches import map_texts
from foldwise.llm.kernels.discriminant import (
    STATISTICS,
    ClassDensity,
    to_feature_matrix,
    fit_class_densities,
    posterior,
    text_statistics,
)
from foldwise.operators.partitioning import join_lookup_table
from foldwise.sources.workspace import materialize, measure

# Hyperparameter grid, ordered from most to least regularised.
POOLINGS = (0.9, 0.75, 0.5, 0.25, 0.1, 0.0)
SHRINKAGES = (0.3, 0.1, 0.03, 0.01, 0.001)
N_FOLDS = 10

_N_STATISTICS = len(STATISTICS)
# Sum losses as integer millionths so that row order cannot affect tie-breaking.
_LOSS_UNITS = 10**6


@dataclass(frozen=True)
class QualityModel:
    """Fitted class densities for labels 1 (good) and 0 (bad), with regularisation parameters."""

    good: ClassDensity
    bad: ClassDensity
    pooling: float
    shrinkage: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        pooling: float | None = None,
        shrinkage: float | None = None,
    ) -> "QualityModel":
        """Fit the model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

        ``pooling`` is the weight of the pooled covariance in each class covariance, and
        ``shrinkage`` is the weight of a diagonal matrix of the overall variances. An omitted
        parameter is tuned to minimise the cross-validated Brier score on these labels, with ties
        going to the most regularised candidate. Features are derived from the text only, and
        duplicate texts are assigned to the same fold.

        Null labels, labels without an id and conflicting labels are ignored; duplicate labels count
        once. Every row of ``docs`` with a labelled id is a training example. A class without
        examples uses the other class's density, so scores equal the smoothed prior (0.5 if there
        are no labels).
        """
        candidates = list(
            product(
                _resolve_param_grid(pooling, POOLINGS),
                _resolve_param_grid(shrinkage, SHRINKAGES),
            )
        )
        fold = F.pmod(F.xxhash64("point"), F.lit(N_FOLDS)).alias("fold")
        examples = materialize(
            _build_training_examples(docs, labels).select(
                fold, F.col("label").cast("int"), "point"
            )
        )
        moments = _class_moments(examples)
        best_params = candidates[
            np.argmin(_validation_losses(examples, moments, candidates))
        ]
        return cls(
            *fit_class_densities(moments.sum(axis=0), *best_params), *best_params
        )

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for the untruncated text. Null is treated as empty."""
        good, bad = self.good, self.bad

        def predict_probability(statistics: pa.Array) -> pa.Array:
            return pa.array(posterior(good, bad, to_feature_matrix(statistics)))

        return F.arrow_udf(predict_probability, "double")(_compute_statistics(text))

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return docs.filter(self.score(F.col("text")) >= threshold)


def _resolve_param_grid(
    value: float | None, candidates: tuple[float, ...]
) -> tuple[float, ...]:
    if value is None:
        return candidates
    if not 0 <= value <= 1:
        raise ValueError("pooling and shrinkage must lie between 0 and 1")
    return (value,)


def _compute_statistics(text: Column) -> Column:
    return map_texts(text_statistics, "array<double>", text)


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join labels to text statistics without shuffling the texts.

    A small label table is broadcast first, so statistics are computed only for labelled documents.
    """
    valid_labels = measure(
        labels.select("doc_id", F.col("quality").cast("double"))
        .filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    features = _compute_statistics(F.col("text")).alias("point")
    texts = docs.select("doc_id", "text")
    if valid_labels.is_small:
        return texts.join(F.broadcast(valid_labels.rows), "doc_id").select(
            "label", features
        )
    return join_lookup_table(
        texts.select("doc_id", features), valid_labels, ["doc_id"]
    ).dropna(subset="label")


def _class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, statistics) for each fold and label."""
    terms = [F.lit(1.0), *(F.col("point")[index] for index in range(_N_STATISTICS))]
    products = [
        F.sum(left * right) for left, right in combinations_with_replacement(terms, 2)
    ]
    upper = np.triu_indices(_N_STATISTICS + 1)
    moments = np.zeros((N_FOLDS, 2, _N_STATISTICS + 1, _N_STATISTICS + 1))
    for fold, label, *sums in (
        examples.groupBy("fold", "label").agg(*products).collect()
    ):
        moments[fold, label][upper] = moments[fold, label].T[upper] = sums
    return moments


def _validation_losses(
    examples: DataFrame, moments: np.ndarray, candidates: list[tuple[float, float]]
) -> list[int]:
    """Return the sum of squared out-of-fold prediction errors for each candidate."""
    train_moments = [
        np.delete(moments, fold, axis=0).sum(axis=0) for fold in range(N_FOLDS)
    ]
    models = [
        [fit_class_densities(sums, *params) for params in candidates]
        for sums in train_moments
    ]

    def compute_losses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        losses = np.zeros(len(candidates), np.int64)
        for batch in batches:
            for fold, fold_models in enumerate(models):
                held_out = batch.filter(batch["fold"].to_numpy() == fold)
                features, labels = (
                    to_feature_matrix(held_out["point"]),
                    held_out["label"].to_numpy(),
                )
                errors = np.stack(
                    [posterior(*model, features) - labels for model in fold_models]
                )
                losses += np.rint(errors**2 * _LOSS_UNITS).sum(axis=1, dtype=np.int64)
        yield pa.record_batch({"candidate": np.arange(len(losses)), "loss": losses})

    partition_losses = examples.mapInArrow(compute_losses, "candidate long, loss long")
    totals = dict(partition_losses.groupBy("candidate").sum("loss").collect())
    return [totals.get(index, 0) for index in range(len(candidates))]

"""Decision trees and random forests.

Models are trained with MLlib and read back as a node table, because MLlib can neither vote by raw
leaf counts nor score the trees of many models in one pass. For typical tree sizes, a depth sweep
trains the trees of all splits at once instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import (
    argmax,
    collect_by_position,
    posexplode_non_empty,
    sum_by_class,
)
from foldwise.learners.base import resolve_work_dir, aggregate_histories
from foldwise.learners.forest import Forest
from foldwise.learners.tree_export import decode_nodes, get_model_path, read_nodes
from foldwise.learners.tree_growth import MultiTreeTrainer
from foldwise.learners.vectors import VectorEncoding, VectorInstances
from foldwise.operators.dataset import Dataset
from foldwise.operators.decomposition import ENSEMBLE
from foldwise.operators.dictionaries import MAX_CATEGORIES
from foldwise.operators.resampling import RepeatedKFold
from foldwise.sources.files import write_once
from foldwise.sources.workspace import new_scratch_path

_MAX_DEPTH = 30

# Prevents floating-point rounding errors from counting as information gain.
_MIN_GAIN = 1e-12


@dataclass(frozen=True, kw_only=True)
class DecisionTree:
    """A binary tree grown greedily by Gini gain. Each leaf predicts its majority class.

    Each distinct string is a separate category. Categories unseen in training go to the right child.

    Attributes:
        max_depth: Maximum number of splits between the root and a leaf.
        max_bins: Number of equal-frequency bins whose boundaries are the candidate thresholds of
            a continuous feature, regardless of the cardinality of other features.
        max_categories: Numeric columns with at most this many distinct values are treated as
            unordered categories.
        seed: Random seed for forest sampling. Each cross-validation split samples independently,
            so the learner's own randomness contributes to its variance.
    """

    max_depth: int = 5
    max_bins: int = 32
    max_categories: int = MAX_CATEGORIES
    seed: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.max_depth <= _MAX_DEPTH:
            raise ValueError(f"max_depth must lie between 0 and {_MAX_DEPTH}")

    @property
    def encoding(self) -> VectorEncoding:
        """The feature encoding used for MLlib input."""
        return VectorEncoding(
            max_categories=self.max_categories, n_ranks=self.max_bins, per_split=True
        )

    def fit(self, data: Dataset) -> Forest:
        """Train on all usable rows."""
        instances = VectorInstances.of(data, None, self.encoding)
        folder = new_scratch_path(data.rows.sparkSession, "trees")
        self._estimator_for(instances).fit(instances.vectors()).save(
            get_model_path(folder, 0)
        )
        nodes = self._read_nodes(instances, folder)
        encoder = instances.encoder
        decoded = decode_nodes(nodes, encoder, instances.cuts, data.rows.schema)
        return Forest(decoded, encoder.classes())

    def cross_validate(
        self,
        data: Dataset,
        splits: RepeatedKFold,
        parallelism: int = 1,
        work_folder: str | None = None,
    ) -> DataFrame:
        """See :class:`~foldwise.learners.base.Learner`. Completed fits are reused."""
        instances = VectorInstances.of(data, splits, self.encoding)
        folder = resolve_work_dir(
            work_folder, data, self, splits, instances.training_sizes
        )
        nodes = self._grow(instances, splits, parallelism, folder)
        forest = Forest(nodes, instances.encoder.classes())
        feature_columns = [
            F.col("features")[i].alias(str(i)) for i in range(len(instances.cuts))
        ]
        # Each instance creates one group per repeat (votes) and one per model (prediction history).
        rows = (
            instances.rows_for_grouping(splits.n_repeats + self._n_models)
            .withColumn("split", F.explode_outer(splits.validating_splits()))
            .withColumn("features", instances.features_in(F.col("split")))
            .select("id", "label", "split", *feature_columns)
        )
        return aggregate_histories(self._predict_out_of_fold(forest, rows), splits)

    @property
    def _trees_per_model(self) -> int:
        return 1

    @property
    def _n_models(self) -> int:
        return 1

    def _estimator(self, **params) -> Estimator:
        return DecisionTreeClassifier(**params)

    def _grow(
        self,
        instances: VectorInstances,
        splits: RepeatedKFold,
        parallelism: int,
        folder: str,
    ) -> DataFrame:
        """Train a model for each split and return the combined node table."""

        def fit_split(split: int, train_df: DataFrame, _: DataFrame) -> None:
            def fit_and_save(path: str) -> None:
                self._estimator_for(instances, split).fit(train_df).save(path)

            write_once(
                train_df.sparkSession, get_model_path(folder, split), fit_and_save
            )

        instances.for_each_split(splits, fit_split, parallelism)
        return self._read_nodes(instances, folder)

    def _predict_out_of_fold(self, forest: Forest, rows: DataFrame) -> DataFrame:
        """Return ``id, label, split, model, prediction`` rows from the trees of all splits."""
        return self._validate(forest, rows).withColumn("model", F.lit(ENSEMBLE))

    def _validate(
        self, forest: Forest, rows: DataFrame, depths: Sequence[int] = ()
    ) -> DataFrame:
        """Score each row with the trees of its ``split``, traversing each tree once."""
        n_trees = self._trees_per_model
        first_tree = F.col("split") * n_trees
        trees = F.sequence(first_tree, first_tree + n_trees - 1)
        return forest.leaves(rows, ["id", "label", "split"], trees, depths).withColumns(
            {
                "model": F.col("tree_no") % n_trees,
                "prediction": argmax(F.col("class_counts")),
            }
        )

    def _estimator_for(self, instances: VectorInstances, split: int = 0) -> Estimator:
        # MLlib requires one bin per category. Numeric features are already rank-encoded, so
        # raising maxBins does not give them more thresholds.
        n_categories = max(n_codes or 0 for n_codes in instances.cardinalities(split))
        return self._estimator(
            maxDepth=self.max_depth,
            maxBins=max(self.max_bins, n_categories),
            minInfoGain=_MIN_GAIN,
            seed=self.seed + split,
        )

    def _read_nodes(self, instances: VectorInstances, folder: str) -> DataFrame:
        return read_nodes(
            instances.rows.sparkSession,
            folder,
            n_models=len(instances.training_sizes),
            n_trees=self._trees_per_model,
            max_depth=self.max_depth,
            n_classes=instances.encoder.n_classes,
        )


@dataclass(frozen=True, kw_only=True)
class RandomForest(DecisionTree):
    """An ensemble of trees fit on bootstrap samples, with sqrt(n_features) candidates per node.

    The forest predicts the class with the highest sum of raw leaf counts.
    """

    n_trees: int = 10

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.n_trees < 1:
            raise ValueError("n_trees must be at least 1")

    @property
    def _trees_per_model(self) -> int:
        return self.n_trees

    @property
    def _n_models(self) -> int:
        return self.n_trees + 1

    def _estimator(self, **params) -> Estimator:
        return RandomForestClassifier(numTrees=self.n_trees, **params)

    def _predict_out_of_fold(self, forest: Forest, rows: DataFrame) -> DataFrame:
        tree_predictions = collect_by_position(
            "model", "prediction", range(self.n_trees)
        )
        ensemble_prediction = argmax(
            sum_by_class(F.col("class_counts"), len(forest.classes))
        )
        return (
            self._validate(forest, rows)
            .groupBy("id", "label", "split")
            .agg(
                F.concat(F.array(ensemble_prediction), tree_predictions).alias(
                    "predictions"
                )
            )
            .select(
                "*", posexplode_non_empty("predictions").alias("model", "prediction")
            )
            .withColumn("model", F.col("model") + ENSEMBLE)
        )


@dataclass(frozen=True, kw_only=True)
class TreeDepthSweep(DecisionTree):
    """Cross-validates trees of ``max_depth`` and of each of ``depths``; ``model`` is the depth.

    Greedy training never revises a node's rule, so one tree per split can be truncated to any depth.
    """

    depths: tuple[int, ...]

    def __post_init__(self) -> None:
        super().__post_init__()
        if not all(0 <= depth <= self.max_depth for depth in self.depths):
            raise ValueError("depths must lie between 0 and max_depth")

    @property
    def _n_models(self) -> int:
        return len({*self.depths, self.max_depth})

    def _grow(
        self,
        instances: VectorInstances,
        splits: RepeatedKFold,
        parallelism: int,
        folder: str,
    ) -> DataFrame:
        trainer = MultiTreeTrainer(
            instances, splits, self.max_depth, self.max_bins, _MIN_GAIN
        )
        if trainer.is_feasible:
            return trainer.grow(folder)
        return super()._grow(instances, splits, parallelism, folder)

    def _predict_out_of_fold(self, forest: Forest, rows: DataFrame) -> DataFrame:
        depths = sorted({*self.depths, self.max_depth})
        return self._validate(forest, rows, depths).withColumn("model", F.col("depth"))

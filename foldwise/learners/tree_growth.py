"""Train the trees of all cross-validation splits together, with one data pass per tree level.

Fitting each split separately would convert and cache a copy of its training rows and scan it once
per level. Here tasks build histograms for all splits at once, and Spark aggregates them by node.
Candidate split rules and tie-breaking order match MLlib's decision tree.
"""

from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from foldwise.kernels.tree_levels import (
    LEAF,
    NODE_ARROW_SCHEMA,
    SplitCandidates,
    count_nodes,
    decide_node,
)
from foldwise.learners.tree_export import NODES_PER_TREE
from foldwise.learners.vectors import VectorInstances
from foldwise.operators.resampling import FOLDS_COLUMN, RepeatedKFold
from foldwise.sources.files import join_path, literal_path, read_table, write_once

# Bound task memory: a task holds the rules of all trees and the histograms of one tree level.
_MAX_DEPTH = 10
_MAX_CELLS = 2**22

_NODE_SCHEMA = from_arrow_schema(NODE_ARROW_SCHEMA)


@dataclass(frozen=True)
class MultiTreeTrainer:
    """Trains one Gini decision tree per split on instances with rank-encoded numeric features."""

    instances: VectorInstances
    splits: RepeatedKFold
    max_depth: int
    max_bins: int
    min_gain: float

    @property
    def is_feasible(self) -> bool:
        """Whether the histograms of a full level fit in one task, regardless of the row count."""
        n_cells = (
            sum(self._sizes)
            * self.instances.encoder.n_classes
            * 2 ** (self.max_depth - 1)
        )
        return 0 < self.max_depth <= _MAX_DEPTH and n_cells <= _MAX_CELLS

    def grow(self, folder: str) -> DataFrame:
        """Build the node table with the split as ``tree_no``, reusing levels saved in ``folder``."""
        spark = self.instances.rows.sparkSession
        candidates = self._candidates()
        rows = self.instances.rows.selectExpr(
            "cast(features AS array<int>) AS features",
            "int(label) AS label",
            f"{FOLDS_COLUMN} AS folds",
        ).persist()
        paths, rules = [], []
        try:
            for level in range(self.max_depth):
                paths.append(join_path(folder, f"level-{level}"))
                write_once(
                    spark, paths[-1], self._level(rows, rules, candidates).write.parquet
                )
                nodes = read_table(spark, paths[-1], _NODE_SCHEMA).filter(
                    "feature IS NOT NULL"
                )
                internal_nodes = nodes.select(
                    "tree_no", "number", "feature", "goes_right", "seen"
                ).collect()
                if not internal_nodes:
                    break
                rules.append(self._rules_of(internal_nodes, level))
                for root in (node for node in internal_nodes if node.seen):
                    candidates[root.tree_no] = replace(
                        candidates[root.tree_no], seen=root.seen
                    )
        finally:
            rows.unpersist()
        return _to_node_table(
            spark.read.schema(_NODE_SCHEMA).parquet(*map(literal_path, paths))
        )

    @cached_property
    def _sizes(self) -> list[int]:
        """The number of categories or ranks of each feature in the full table."""
        features = zip(self.instances.encoder.cardinalities, self.instances.cuts)
        return [n_codes or len(cuts) + 1 for n_codes, cuts in features]

    def _candidates(self) -> list[SplitCandidates]:
        codes = {
            i: np.array(table) for i, table in self.instances.codes_by_split().items()
        }
        candidates = []
        n_classes = self.instances.encoder.n_classes
        for split, n_rows in enumerate(self.instances.training_sizes):
            arities = self.instances.cardinalities(split)
            # Try all category subsets if they roughly fit in a numeric feature's threshold count.
            n_bins = min(max(self.max_bins, *(arity or 0 for arity in arities)), n_rows)
            max_unordered_arity = (n_bins // 2 + 1).bit_length() if n_classes > 2 else 0
            split_codes = {i: table[:, split] for i, table in codes.items()}
            candidates.append(
                SplitCandidates(arities, split_codes, max_unordered_arity)
            )
        return candidates

    def _level(
        self, rows: DataFrame, rules: list, candidates: list[SplitCandidates]
    ) -> DataFrame:
        """Compute the nodes of the next level, given the ``rules`` of all previous levels."""
        shape_args = {
            "sizes": self._sizes,
            "n_classes": self.instances.encoder.n_classes,
        }
        count = partial(
            count_nodes, rules=rules, n_folds=self.splits.n_folds, **shape_args
        )
        stop_criteria = {
            "min_gain": self.min_gain,
            "ends_here": len(rules) + 1 == self.max_depth,
        }
        decide = partial(
            decide_node, candidates=candidates, **shape_args, **stop_criteria
        )
        return (
            rows.mapInArrow(count, "tree_no int, number bigint, histogram binary")
            .groupBy("tree_no", "number")
            .applyInArrow(lambda _, histograms: decide(histograms), _NODE_SCHEMA)
        )

    def _rules_of(
        self, internal_nodes: list[Row], level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        feature_indices = np.full((self.splits.n_splits, 2**level), LEAF)
        goes_right = np.zeros((*feature_indices.shape, max(self._sizes)), bool)
        for node in internal_nodes:
            index = node.tree_no, node.number - 2**level
            feature_indices[index] = node.feature
            goes_right[index][: len(node.goes_right)] = np.frombuffer(
                node.goes_right, bool
            )
        return feature_indices, goes_right


def _to_node_table(nodes: DataFrame) -> DataFrame:
    id_offset = F.col("tree_no").cast("long") * NODES_PER_TREE
    node_number = F.col("number")
    left_id = F.when(F.col("feature").isNotNull(), id_offset + 2 * node_number)
    return nodes.select(
        (id_offset + node_number).alias("node_id"),
        "tree_no",
        (F.length(F.bin(node_number)) - 1).alias("node_depth"),
        F.col("feature").cast("string"),
        "threshold",
        "left_values",
        left_id.alias("left_id"),
        (left_id + 1).alias("right_id"),
        "class_counts",
    )

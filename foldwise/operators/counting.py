"""Contingency counts, the sufficient statistics for the Bayesian learners.

A *feature set* is a sorted tuple of feature indices. A *cell* is a feature set with one value for
each of its features and a class label. Only observed cells are stored.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import array_literal, name_at_index
from foldwise.functions.columns import array_from_sql, cast_to_string, to_string_array
from foldwise.kernels.partial_counts import count_partition
from foldwise.operators.dataset import Dataset

FeatureSet = tuple[int, ...]

CELL_SCHEMA = "set_no int, values array<int>, label int, n array<bigint>"

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


@dataclass(frozen=True)
class TrainingSets(ABC):
    """One or more training sets of discrete instances with ``label`` and ``features`` columns."""

    instances: DataFrame
    features: list[str]
    n_splits: int = 1

    def feature_sets(self, *sizes: int) -> list[FeatureSet]:
        """Return all feature sets of the given sizes, in lexicographic order within each size."""
        indices = range(len(self.features))
        return [
            feature_set for size in sizes for feature_set in combinations(indices, size)
        ]

    @abstractmethod
    def count_cells(self, sets: Sequence[FeatureSet]) -> DataFrame:
        """Return ``set_no, values, label, n``, where ``n`` holds one count per training set.

        All feature sets and splits are counted in one scan, and only partial counts are shuffled.
        """


class TextTrainingSet(TrainingSets):
    """A single training set that treats each distinct string as a category, without encoding."""

    @classmethod
    def of(cls, data: Dataset) -> TextTrainingSet:
        """Build a training set from all rows of a dataset. The rows must already be valid."""
        features = data.roles.features
        instances = data.spread().rows.select(
            cast_to_string(data.roles.label).alias("label"),
            to_string_array(features).alias("features"),
        )
        return cls(instances, features)

    def count_cells(self, sets: Sequence[FeatureSet]) -> DataFrame:
        exploded, value_cols = explode_feature_sets(self.instances, sets)
        return (
            exploded.groupBy("set_no", *value_cols, "label")
            .agg(F.array(F.count("*")).alias("n"))
            .select("set_no", pack_values(value_cols, sets), "label", "n")
        )


@dataclass(frozen=True)
class CodedTrainingSets(TrainingSets):
    """Training sets of integer-encoded instances with a ``splits`` array column.

    An instance belongs to the training sets in ``splits`` or, if ``held_out``, to all the others.
    """

    held_out: bool = False

    def count_cells(self, sets: Sequence[FeatureSet]) -> DataFrame:
        count = partial(
            count_partition, sets=sets, n_splits=self.n_splits, held_out=self.held_out
        )
        totals = array_from_sql(f"sum(n[{split}])" for split in range(self.n_splits))
        return (
            self.instances.select("features", "label", "splits")
            .mapInArrow(count, CELL_SCHEMA)
            .groupBy("set_no", "values", "label")
            .agg(totals.alias("n"))
        )


def explode_feature_sets(
    instances: DataFrame, sets: Sequence[FeatureSet]
) -> tuple[DataFrame, list[str]]:
    """Explode each instance into one row per feature set, adding ``set_no`` and value columns.

    Returns the DataFrame and the value column names. The sets are passed as data rather than
    expressions, so the query plan is as small for 2,000 sets as for two. Shorter sets are padded
    with nulls.
    """
    width = max(1, *map(len, sets))
    value_cols = {
        f"value_{index}": F.get("features", F.get("members", index))
        for index in range(width)
    }
    members = F.posexplode(array_literal(sets, "array<int>")).alias("set_no", "members")
    return instances.select("*", members).withColumns(value_cols), list(value_cols)


def pack_values(value_cols: Sequence[str], sets: Sequence[FeatureSet]) -> Column:
    """Pack the :func:`explode_feature_sets` value columns into an array sized to the row's set."""
    return F.slice(
        F.array(*value_cols), 1, F.size(feature_set_members(F.col("set_no"), sets))
    ).alias("values")


def feature_set_members(set_no: Column, sets: Sequence[FeatureSet]) -> Column:
    """Return the feature indices of the set at index ``set_no``."""
    return array_literal(sets, "array<int>")[set_no]


def contingency_table(training: TrainingSets, size: int) -> DataFrame:
    """Build the contingency table for all feature sets of the given size.

    Returns ``feature_a, feature_b, ..., value_a, ..., label, n``.
    """
    sets = training.feature_sets(size)
    if not sets:
        raise ValueError(f"the data set has fewer than {size} features")
    members = feature_set_members(F.col("set_no"), sets)
    suffixes = list(enumerate(ascii_lowercase[:size]))
    return training.count_cells(sets).select(
        *[
            name_at_index(members[i], training.features).alias(f"feature_{suffix}")
            for i, suffix in suffixes
        ],
        *[F.col("values")[i].alias(f"value_{suffix}") for i, suffix in suffixes],
        "label",
        F.col("n")[0].alias("n"),
    )


def estimate_cells(training: TrainingSets, sizes: Sequence[int]) -> DataFrame:
    """Estimate the distinct cell count per feature set size, returning ``size, n_sets, n_cells``.

    Only fixed-size HyperLogLog sketches are shuffled, so this is cheap even when exact counting
    is not.
    """
    sets = training.feature_sets(*sizes)
    exploded, value_cols = explode_feature_sets(training.instances, sets)
    sketch = F.hll_sketch_agg(F.xxhash64("set_no", *value_cols, "label"), _SKETCH_BITS)
    set_estimates = exploded.groupBy("set_no").agg(
        F.hll_sketch_estimate(sketch).alias("n_cells")
    )
    set_size = F.size(feature_set_members(F.col("set_no"), sets))
    totals = [
        F.struct(
            F.lit(size).alias("size"),
            F.lit(comb(len(training.features), size)).alias("n_sets"),
            F.sum(F.when(set_size == size, F.col("n_cells"))).alias("n_cells"),
        )
        for size in sizes
    ]
    return (
        set_estimates.agg(F.array(*totals).alias("totals"))
        .select(F.inline("totals"))
        .fillna(0)
    )

"""Bayesian network structures and distributed scoring against their count tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.functions.arrays import SCORE_TOLERANCE, array_literal
from foldwise.kernels.posteriors import Factor, Scorer
from foldwise.kernels.scoring_task import ScoringTask
from foldwise.operators.counting import FeatureSet, explode_feature_sets, pack_values
from foldwise.operators.decomposition import ENSEMBLE
from foldwise.operators.partitioning import join_lookup_table
from foldwise.sources.workspace import (
    MeasuredTable,
    materialize,
    measure,
    get_small_table_threshold,
)

Network = list[Factor]

_OUTPUT_COLUMNS = {
    "predictions": "predictions array<array<int>>",
    "posteriors": "posteriors array<array<array<double>>>",
}
_MIN_BLOCK_ROWS = 256
_PIECES_PER_BLOCK = 2
_DOUBLE_BYTES = 8

# Bytes per value combination for its key and hash index entry.
_INDEX_BYTES = 48


def build_network(
    n_features: int,
    parents: Mapping[int, Iterable[int]] | None = None,
    roots: FeatureSet = (),
) -> Network:
    """Build a network where each feature depends on the class, ``roots`` and its ``parents``."""
    parents = parents or {}
    return [Factor(None, roots)] + [
        Factor(child, tuple(sorted({*roots, *parents.get(child, ())})))
        for child in range(n_features)
        if child not in roots
    ]


def required_feature_sets(networks: Sequence[Sequence[Network]]) -> list[FeatureSet]:
    """Return the feature sets that need counts, deduplicated across members and splits."""
    factors = {
        factor for members in networks for member in members for factor in member
    }
    return sorted(
        {factor.family for factor in factors} | {factor.context for factor in factors}
    )


@dataclass(frozen=True)
class CountedNetworks:
    """The ensemble's member networks for each training set, backed by a shared count table."""

    networks: list[list[Network]]
    cells: MeasuredTable
    cardinalities: list[list[int]]
    n_classes: int
    smoothing: float
    combine: str

    def score(
        self, instances_df: DataFrame, output: str, with_members: bool
    ) -> DataFrame:
        """Return ``predictions`` or ``posteriors``, with one row per instance and ``model``.

        ``instances_df`` must have ``features`` and ``splits`` columns. The output has one entry
        per listed split, computed from that split's counts. Other columns are passed through.

        Feature set counts are broadcast up to the size limit. The rest, which grow with a
        long-tailed feature's cardinality, stay distributed and are joined to blocks of instances.
        """
        passthrough_fields = instances_df.drop("features").schema.fields
        schema = StructType(
            passthrough_fields + StructType.fromDDL(_OUTPUT_COLUMNS[output]).fields
        )
        small_sets, large_sets = self._divided_sets
        scorer = self.scorer(output, with_members)
        task = ScoringTask(
            scorer, self._shared_cells, small_sets, large_sets, to_arrow_schema(schema)
        )

        if large_sets:
            blocks_df = self.cut_into_blocks(instances_df)
            cells_by_block = self._fetch_cells(blocks_df, large_sets).groupBy(
                "_wanted_by"
            )
            cogrouped = blocks_df.groupBy("_block").cogroup(cells_by_block)
            scored_df = cogrouped.applyInArrow(
                lambda rows, cells: task.score_block(rows, cells), schema
            )
        else:
            scored_df = instances_df.mapInArrow(task.score_partition, schema)
        return (
            scored_df.select("*", F.posexplode(output).alias("model", "_scores"))
            .withColumns({"model": F.col("model") + ENSEMBLE, output: F.col("_scores")})
            .drop("_scores")
        )

    def scorer(self, output: str, with_members: bool) -> Scorer:
        """Build the scoring kernel that :meth:`score` runs in each task."""
        return Scorer(
            self._factors_by_member(),
            np.maximum(self.cardinalities, 1),
            self.n_classes,
            self.smoothing,
            self.combine,
            SCORE_TOLERANCE,
            output,
            with_members,
        )

    def bytes_by_set(self) -> dict[int, int]:
        """Estimate the task memory needed for each feature set's cells, keyed by ``set_no``."""
        sizes_df = self.cells.rows.groupBy("set_no").agg(
            F.count("*"), F.count_distinct("values")
        )
        return {
            set_no: self._bytes_in_task(n_cells, n_combinations, self._n_tables[set_no])
            for set_no, n_cells, n_combinations in sizes_df.collect()
        }

    def cut_into_blocks(self, instances_df: DataFrame) -> DataFrame:
        """Assign each instance to a ``_block`` whose cells fit in one task's memory.

        Rows are hash-partitioned on the highest-cardinality feature, so a rare value's cells are
        fetched once. Skewed values are salted by row position, which also spreads out duplicates.
        """
        row_bytes = sum(
            self._bytes_in_task(self.n_classes, 1, self._n_tables[set_no])
            for set_no in self._divided_sets[1]
        )
        block_size = max(
            _MIN_BLOCK_ROWS,
            get_small_table_threshold(instances_df.sparkSession) // row_bytes,
        )
        partition_key = F.col("features")[int(np.argmax(self.cardinalities[0]))]
        temp_cols = {
            "_value": F.nvl(partition_key, F.lit(-1)),
            "_position": F.monotonically_increasing_id(),
        }
        keyed_df = materialize(instances_df.withColumns(temp_cols))

        counts = measure(keyed_df.groupBy("_value").count(), total=F.sum("count"))
        n_blocks = (counts.figures["total"] or 0) // block_size + 1
        n_salts = F.ceil(F.col("count") * _PIECES_PER_BLOCK / block_size).alias(
            "_n_pieces"
        )
        skewed_keys = measure(
            counts.rows.select("_value", n_salts).filter("_n_pieces > 1")
        )
        salt = F.pmod(F.xxhash64("_position"), F.col("_n_pieces"))
        block_id = F.pmod(F.xxhash64("_value", salt), F.lit(n_blocks)).alias("_block")
        return join_lookup_table(keyed_df, skewed_keys, ["_value"]).select(
            *instances_df.columns, block_id
        )

    @cached_property
    def _sets(self) -> list[FeatureSet]:
        return required_feature_sets(self.networks)

    def _factors_by_member(self) -> list[dict[Factor, np.ndarray]]:
        """Map each member's factors to boolean masks of the splits that use them."""
        return [
            {
                factor: np.array([factor in factors for factors in split_networks])
                for factor in dict.fromkeys(chain.from_iterable(split_networks))
            }
            for split_networks in zip(*self.networks)
        ]

    @cached_property
    def _divided_sets(self) -> tuple[dict[int, FeatureSet], dict[int, FeatureSet]]:
        """The feature sets that together fit the broadcast limit, and the rest, by ``set_no``."""
        small_sets = dict(enumerate(self._sets))
        large_sets = {}
        budget_bytes = get_small_table_threshold(self.cells.rows.sparkSession)
        if (
            self._bytes_in_task(
                self.cells.n_rows, self.cells.n_rows, max(self._n_tables)
            )
            <= budget_bytes
        ):
            return small_sets, large_sets

        sizes = self.bytes_by_set()
        for set_no in sorted(sizes, key=sizes.get):
            budget_bytes -= sizes[set_no]
            if budget_bytes < 0:
                large_sets[set_no] = small_sets.pop(set_no)
        return small_sets, large_sets

    @cached_property
    def _shared_cells(self) -> Broadcast:
        """The small feature sets' cells, broadcast once and reused across tables and batches."""
        cells_df = self._restrict(self.cells.rows, self._divided_sets[0])
        return cells_df.sparkSession.sparkContext.broadcast(cells_df.toArrow())

    @cached_property
    def _n_tables(self) -> list[int]:
        """Number of arrays a task holds per set: counts, plus one log table per smoothing term."""
        unit_scale = (1,) * len(self.networks)
        smoothing_scales = defaultdict(set, {(): {unit_scale}})
        for factor in set(chain.from_iterable(chain.from_iterable(self.networks))):
            smoothing_scales[factor.family].add(unit_scale)
            if factor.child is not None:
                smoothing_scales[factor.context].add(
                    tuple(n[factor.child] for n in self.cardinalities)
                )
        return [1 + len(smoothing_scales[features]) for features in self._sets]

    def _bytes_in_task(self, n_cells: int, n_combinations: int, n_tables: int) -> int:
        """Estimate task memory: sparse rows plus dense class-by-split arrays per combination."""
        sparse_bytes = n_cells * self.cells.n_bytes // max(self.cells.n_rows, 1)
        dense_row_bytes = self.n_classes * len(self.networks) * _DOUBLE_BYTES
        return sparse_bytes + n_combinations * (
            n_tables * dense_row_bytes + _INDEX_BYTES
        )

    def _restrict(self, df: DataFrame, sets: Mapping[int, FeatureSet]) -> DataFrame:
        """Filter to rows whose ``set_no`` is in ``sets``, which may have thousands of entries."""
        mask = [set_no in sets for set_no in range(len(self._sets))]
        return df.filter(array_literal(mask, "boolean")[F.col("set_no")])

    def _fetch_cells(
        self, blocks_df: DataFrame, large_sets: Mapping[int, FeatureSet]
    ) -> DataFrame:
        """Look up the large feature sets' cells, once per block with a matching instance."""
        exploded_df, values = explode_feature_sets(blocks_df, self._sets)
        lookup_keys_df = (
            self._restrict(exploded_df, large_sets)
            .select("_block", "set_no", *values)
            .distinct()
            .select(
                F.col("_block").alias("_wanted_by"),
                "set_no",
                pack_values(values, self._sets),
            )
        )
        cells = replace(self.cells, rows=self._restrict(self.cells.rows, large_sets))
        return join_lookup_table(lookup_keys_df, cells, ["set_no", "values"]).filter(
            F.col("label").isNotNull()
        )

"""Executor-side scoring of instances against cell counts."""

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import Broadcast

from foldwise.kernels.posteriors import CellCounts, Scorer


@dataclass
class ScoringTask:
    """Scores rows using broadcast (``shared_sets``) and per-block (``fetched_sets``) counts."""

    scorer: Scorer
    shared: Broadcast
    shared_sets: dict[int, tuple]
    fetched_sets: dict[int, tuple]
    schema: pa.Schema
    _indexed: dict[tuple, CellCounts] = field(default_factory=dict)

    def score_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Score a partition when all cell counts are broadcast."""
        for batch in batches:
            yield from self.scorer.score(batch, self._shared_cells())

    def score_block(self, rows: pa.Table, fetched_cells: pa.Table) -> pa.Table:
        """Score a block of rows, given the non-broadcast cells that match them."""
        cells = self._shared_cells() | self.scorer.index_cells(
            fetched_cells, self.fetched_sets
        )
        batches = rows.drop_columns("_block").to_batches()
        scored_batches = [
            scored for batch in batches for scored in self.scorer.score(batch, cells)
        ]
        # Spark passes timestamps in the session time zone but expects UTC in the result.
        return pa.Table.from_batches(scored_batches).cast(self.schema)

    def _shared_cells(self) -> dict[tuple, CellCounts]:
        if not self._indexed:
            self._indexed = self.scorer.index_cells(self.shared.value, self.shared_sets)
        return self._indexed

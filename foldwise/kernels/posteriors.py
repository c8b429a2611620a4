"""Compute class posteriors from contingency table cell counts.

Scoring with joins would produce a row for every instance, repeat, member and feature (1,260 per
instance for A2DE on seven features) and then aggregate them. Array lookups avoid that fan-out.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from foldwise.kernels.matrices import MISSING, encode_row_keys, to_list_array, to_matrix

# Limit the rows per step so that one member's scores fit in the CPU cache and the lookup indices
# for all feature sets fit in memory.
_SCORES_PER_STEP = 100_000
_INDICES_PER_STEP = 8_000_000

# A member with a missing root value falls back to the prior, which would dominate the other
# members' joint probabilities. With this log weight it contributes only if all members fall back.
_ABSTAIN_LOG_SCORE = -1e4


class Factor(NamedTuple):
    """P(child | class, parents), or the factor of a network's root features if child is None."""

    child: int | None
    parents: tuple[int, ...]

    @property
    def family(self) -> tuple[int, ...]:
        """The feature set whose counts form the numerator."""
        return (
            self.parents
            if self.child is None
            else tuple(sorted((self.child, *self.parents)))
        )

    @property
    def context(self) -> tuple[int, ...]:
        """The feature set whose counts form the denominator."""
        return () if self.child is None else self.parents


class CellCounts:
    """One feature set's counts by values, split and class. Unseen values have counts of 0."""

    def __init__(
        self, cells: pa.Table, radices: list[int], n_splits: int, n_classes: int
    ):
        values = to_matrix(cells["values"].combine_chunks(), len(radices))
        cell_ids, keys = pd.factorize(encode_row_keys(values, radices))
        self.counts = np.zeros((len(keys) + 1, n_splits, n_classes))
        labels = cells["label"].to_numpy()
        self.counts[cell_ids + 1, :, labels] = to_matrix(
            cells["n"].combine_chunks(), n_splits
        )
        self._radices = radices
        self._index = pd.Index(keys)
        self._logs = {}

    @property
    def n_bytes(self) -> int:
        """Memory used by the counts, their index and the cached log counts, in bytes."""
        arrays = self.counts, *self._logs.values()
        return sum(array.nbytes for array in arrays) + self._index.memory_usage()

    def locate(self, values: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """Return the row index into :meth:`logs` for each row of values and each of its splits."""
        cell_ids = self._index.get_indexer(encode_row_keys(values, self._radices)) + 1
        return cell_ids[:, None] * self.counts.shape[1] + splits

    def logs(self, pseudocounts: np.ndarray) -> np.ndarray:
        """Return ``log(count + pseudocounts[split])`` with one column per class."""
        key = pseudocounts.tobytes()
        if key not in self._logs:
            self._logs[key] = np.log(self.counts + pseudocounts[:, None]).reshape(
                -1, self.counts.shape[2]
            )
        return self._logs[key]


@dataclass(frozen=True)
class Scorer:
    """Scores each row's ``features`` with the models of the splits in its ``splits`` column.

    ``members`` maps each member's factors to the splits that use them, and ``cardinalities``
    holds the feature cardinalities per split. ``output`` is ``predictions`` or ``posteriors``.
    That column replaces ``features`` with an array of results: the ensemble's first, then
    optionally each member's.
    """

    members: list[dict[Factor, np.ndarray]]
    cardinalities: np.ndarray
    n_classes: int
    smoothing: float
    combine: str
    tolerance: float
    output: str
    with_members: bool

    def index_cells(
        self, cells: pa.Table, sets: dict[int, tuple]
    ) -> dict[tuple, CellCounts]:
        """Build a count lookup for each feature set in ``sets``, which is keyed by ``set_no``."""
        cells = cells.sort_by("set_no")
        set_numbers = cells["set_no"].to_numpy()
        # Codes range from the missing value to the first code unused by two training sets.
        radices = 2 * self.cardinalities.max(axis=0) + 2
        shape = len(self.cardinalities), self.n_classes
        indexed = {}
        for set_no, features in sets.items():
            set_cells = cells[
                slice(*np.searchsorted(set_numbers, [set_no, set_no + 1]))
            ]
            indexed[features] = CellCounts(
                set_cells, radices[list(features)].tolist(), *shape
            )
        return indexed

    def score(self, batch: pa.RecordBatch, cells: dict) -> Iterator[pa.RecordBatch]:
        """Score a batch and yield the results in chunks."""
        codes = to_matrix(batch["features"])
        splits = to_matrix(batch["splits"], 1)
        max_row_splits = min(
            _SCORES_PER_STEP // self.n_classes, _INDICES_PER_STEP // len(cells)
        )
        step = max(1, max_row_splits // splits.shape[1])
        for start in range(0, batch.num_rows, step):
            rows = slice(start, start + step)
            result = to_list_array(
                self._combine(self._joints(codes[rows], splits[rows], cells))
            )
            yield batch[rows].drop_columns("features").append_column(
                self.output, result
            )

    def _joints(
        self, codes: np.ndarray, splits: np.ndarray, cells: dict
    ) -> Iterator[np.ndarray]:
        """Yield each member's smoothed log P(class, features), indexed by class, row and repeat."""
        indices = {
            cols: counts.locate(codes[:, cols], splits)
            for cols, counts in cells.items()
        }
        smoothing = np.full(len(self.cardinalities), self.smoothing)
        n_rows = cells[()].counts.sum(axis=(0, 2))
        missing = codes == MISSING
        features_with_missing = set(np.flatnonzero(missing.any(axis=0)))

        def log_count(features: tuple, n_values: np.ndarray | int = 1) -> np.ndarray:
            return (
                cells[features]
                .logs(smoothing * n_values)
                .take(indices[features], axis=0)
            )

        def log_root(roots: tuple) -> np.ndarray:
            term = log_count(roots)
            if self.combine == "joint":
                # The denominator is constant across classes, so only unnormalized members need it.
                n_values = self.cardinalities[:, roots].prod(axis=1, dtype=float)
                term -= np.log(n_rows + smoothing * self.n_classes * n_values)[
                    splits, None
                ]
            return term

        def log_factor(factor: Factor) -> np.ndarray:
            if factor.child is None:
                term = log_root(factor.parents)
            else:
                term = log_count(factor.family)
                term -= log_count(factor.context, self.cardinalities[:, factor.child])
            if features_with_missing.intersection(factor.family):
                has_missing = missing[:, factor.family].any(axis=1)
                term[has_missing] = (
                    log_root(())[has_missing] + _ABSTAIN_LOG_SCORE
                    if factor.child is None
                    else 0.0
                )
            return term

        for factors in self.members:
            log_joint = 0.0
            for factor, split_mask in factors.items():
                term = log_factor(factor)
                log_joint += (
                    term if split_mask.all() else term * split_mask[splits, None]
                )
            yield np.ascontiguousarray(np.moveaxis(log_joint, -1, 0))

    def _combine(self, log_joints: Iterator[np.ndarray]) -> np.ndarray:
        """Combine the members' scores into the output array, indexed by row, model and repeat."""
        total = -np.inf if self.combine == "joint" else 0.0
        member_results = []
        for log_joint in log_joints:
            posterior = _softmax(log_joint)
            if self.with_members:
                member_results.append(self._result(posterior))
            if self.combine == "joint":
                total = np.logaddexp(total, log_joint)
            elif self.combine == "vote":
                total += np.arange(self.n_classes)[:, None, None] == self._best(
                    posterior
                )
            else:
                total += posterior
        ensemble = _softmax(total) if self.combine == "joint" else total
        return np.stack([self._result(ensemble), *member_results], axis=1)

    def _result(self, scores: np.ndarray) -> np.ndarray:
        if self.output == "predictions":
            return self._best(scores)
        return np.moveaxis(scores / scores.sum(axis=0), 0, -1)

    def _best(self, scores: np.ndarray) -> np.ndarray:
        """Return the first class within tolerance of the max; faster than ``argmax`` on axis 0."""
        is_top = scores >= scores.max(axis=0) - self.tolerance
        priorities = np.arange(self.n_classes, 0, -1, dtype=np.int32)[:, None, None]
        return self.n_classes - (is_top * priorities).max(axis=0)


def _softmax(log_scores: np.ndarray) -> np.ndarray:
    scores = log_scores - log_scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores

"""Level-wise training of many trees: build class histograms and find each node's best split.

Within a tree the root is node 1 and the children of node k are 2k and 2k + 1. A histogram has a row
for each code of each feature, and a column for each class.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from foldwise.kernels.matrices import to_matrix
from foldwise.kernels.partial_counts import rechunk_batches

LEAF = -1

_CHUNK_ROWS = 400_000

NODE_ARROW_SCHEMA = pa.schema(
    {
        "tree_no": pa.int32(),
        "number": pa.int64(),
        "feature": pa.int32(),
        "threshold": pa.float64(),
        "left_values": pa.list_(pa.float64()),
        "goes_right": pa.binary(),
        "seen": pa.binary(),
        "class_counts": pa.list_(pa.float64()),
    }
)


def count_nodes(
    batches: Iterator[pa.RecordBatch],
    rules: Sequence[tuple[np.ndarray, np.ndarray]],
    sizes: Sequence[int],
    n_classes: int,
    n_folds: int,
) -> Iterator[pa.RecordBatch]:
    """Yield ``tree_no, number, histogram`` per node from ``features, label, folds`` training rows.

    For each previous level, ``rules`` holds the split feature and a mask of the codes that go
    right, indexed by tree and node. Each histogram is packed in the smallest integer type that fits.
    """
    for chunk in rechunk_batches(batches, _CHUNK_ROWS):
        codes, folds = (
            np.ascontiguousarray(to_matrix(chunk[c]).T) for c in ("features", "folds")
        )
        cells = codes * n_classes + chunk["label"].to_numpy()
        cells = cells.astype(np.min_scalar_type(cells.max()))
        codes = codes.astype(np.min_scalar_type(codes.max()))
        for tree in range(len(folds) * n_folds):
            rows = np.flatnonzero(folds[tree // n_folds] != tree % n_folds)
            node_idx = np.zeros(len(rows), np.intp)
            for split_features, goes_right in rules:
                feature = split_features[tree].take(node_idx)
                if not (non_leaf := feature != LEAF).all():
                    rows, node_idx, feature = (
                        rows[non_leaf],
                        node_idx[non_leaf],
                        feature[non_leaf],
                    )
                code = codes.take(feature * len(chunk) + rows)
                node_idx = 2 * node_idx + goes_right[tree].take(
                    node_idx * goes_right.shape[2] + code
                )

            n_nodes = 2 ** len(rules)
            offsets = {size: node_idx * (size * n_classes) for size in set(sizes)}
            feature_counts = [
                np.bincount(
                    offsets[size] + cell_ids.take(rows),
                    minlength=n_nodes * size * n_classes,
                )
                for cell_ids, size in zip(cells, sizes)
            ]
            histograms = np.hstack(
                [counts.reshape(n_nodes, -1) for counts in feature_counts]
            )
            max_counts = histograms.max(axis=1)
            active_nodes = np.flatnonzero(max_counts)
            packed = [
                histograms[i].astype(np.min_scalar_type(max_counts[i]))
                for i in active_nodes
            ]
            yield pa.record_batch(
                {
                    "tree_no": np.full(len(active_nodes), tree, np.int32),
                    "number": active_nodes + n_nodes,
                    "histogram": pa.array(
                        [counts.tobytes() for counts in packed], pa.binary()
                    ),
                }
            )


@dataclass(frozen=True)
class SplitCandidates:
    """The candidate splits for one tree.

    Attributes:
        arities: Number of categories per feature in this tree; ``None`` for rank-encoded numerics.
        own_codes: Mapping from shared codes to this tree's codes, for each feature it re-encodes.
        max_unordered: Maximum arity for exhaustive subset search. Above it, categories are sorted.
        seen: For each histogram row, whether that code occurs in the tree's training data.
    """

    arities: Sequence[int | None]
    own_codes: dict[int, np.ndarray]
    max_unordered: int
    seen: bytes | None = None


def decide_node(
    parts: pa.Table,
    candidates: Sequence[SplitCandidates],
    sizes: Sequence[int],
    n_classes: int,
    min_gain: float,
    ends_here: bool,
) -> pa.Table:
    """Merge a node's partial histograms and choose its best split, if any.

    Returns the node's :data:`NODE_ARROW_SCHEMA` row, plus its leaves if ``ends_here`` is set.
    Ties in Gini gain go to the first split, ordered by feature and then by threshold or subset.
    """
    tree = parts["tree_no"][0].as_py()
    node_no = parts["number"][0].as_py()
    histogram = np.zeros(sum(sizes) * n_classes)
    for packed in parts["histogram"].to_pylist():
        histogram += np.frombuffer(packed, f"u{len(packed) // len(histogram)}")
    histogram = histogram.reshape(-1, n_classes)
    bounds = np.cumsum(sizes)[:-1]
    tree_candidates = candidates[tree]
    feature_counts = np.split(histogram, bounds)
    total = feature_counts[0].sum(axis=0)
    seen = tree_candidates.seen or histogram.any(axis=1).tobytes()
    node = {"tree_no": tree, "number": node_no, "class_counts": total}
    nodes = [node | {"seen": None if tree_candidates.seen else seen}]
    if np.count_nonzero(total) < 2:
        return pa.Table.from_pylist(nodes, NODE_ARROW_SCHEMA)

    orders, left_counts = zip(
        *(
            _left_class_counts(counts, i, tree_candidates)
            for i, counts in enumerate(feature_counts)
        )
    )
    gains = _gini_gains(np.vstack(left_counts), total)
    if gains.max() < min_gain:
        return pa.Table.from_pylist(nodes, NODE_ARROW_SCHEMA)

    offsets = np.cumsum([0, *map(len, left_counts)])
    feature = int(np.searchsorted(offsets, gains.argmax(), "right")) - 1
    best_split = int(gains.argmax() - offsets[feature])
    codes = np.arange(sizes[feature])
    if tree_candidates.arities[feature] is None:
        goes_right = codes > best_split
        next_seen = codes[
            goes_right & np.split(np.frombuffer(seen, bool), bounds)[feature]
        ][0]
        nodes[0]["threshold"] = (best_split + next_seen) / 2
    else:
        if orders[feature] is None:
            left_values = np.flatnonzero(
                _category_subset_masks(tree_candidates.arities[feature])[best_split]
            )
        else:
            left_values = orders[feature][: best_split + 1]
        goes_right = ~np.isin(
            tree_candidates.own_codes.get(feature, codes), left_values
        )
        nodes[0]["left_values"] = left_values.astype(float)
    nodes[0] |= {"feature": feature, "goes_right": goes_right.tobytes()}
    if ends_here:
        children = enumerate(
            [left_counts[feature][best_split], total - left_counts[feature][best_split]]
        )
        nodes += [
            node | {"number": 2 * node_no + side, "class_counts": n}
            for side, n in children
        ]
    return pa.Table.from_pylist(nodes, NODE_ARROW_SCHEMA)


def _left_class_counts(
    counts: np.ndarray, feature: int, tree_candidates: SplitCandidates
) -> tuple[np.ndarray | None, np.ndarray]:
    """Return a feature's category order, if any, and the left class counts per candidate split."""
    arity = tree_candidates.arities[feature]
    if arity is None:
        return None, counts.cumsum(axis=0)
    if feature in tree_candidates.own_codes:
        shared_counts = counts
        present = counts.any(axis=1)
        counts = np.zeros((arity, shared_counts.shape[1]))
        counts[tree_candidates.own_codes[feature][present]] = shared_counts[present]
    if arity <= tree_candidates.max_unordered:
        return None, _category_subset_masks(arity) @ counts
    sort_key = _gini(counts) if counts.shape[1] > 2 else counts[:, 1]
    order = np.argsort(np.where(counts.any(axis=1), sort_key, np.inf), kind="stable")
    return order, counts[order].cumsum(axis=0)


def _category_subset_masks(arity: int) -> np.ndarray:
    """Return a binary mask for each category subset that excludes the last category."""
    return np.arange(2 ** (arity - 1))[:, None] >> np.arange(arity) & 1


def _gini_gains(left: np.ndarray, total: np.ndarray) -> np.ndarray:
    n, n_left = total.sum(), left.sum(axis=1)
    gains = (
        _gini(total[None])
        - n_left / n * _gini(left)
        - (n - n_left) / n * _gini(total - left)
    )
    return np.where((0 < n_left) & (n_left < n), gains, -np.inf)


def _gini(counts: np.ndarray) -> np.ndarray:
    proportions = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.subtract.reduce(proportions * proportions, axis=1, initial=1.0)

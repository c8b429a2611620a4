"""SimHash fingerprints, BK-tree range search, and contraction of the resulting similarity graph.

A BK-tree indexes each child by its Hamming distance to its parent. By the triangle inequality, a
probe at distance d from a node can only have neighbours under edges labelled d - radius to
d + radius. All trees in an Arrow batch are built and searched together, level by level.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash

from foldwise.llm.kernels.batches import ragged_range

_SEED = 42
_N_DISTANCES = 65
_SHINGLES_PER_BATCH = 1 << 15
_PROBES_PER_BATCH = 1 << 10


def simhash(text: bytes, shingle: int) -> int:
    """Compute a text's SimHash: the bitwise strict majority of its word shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words)))))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_votes = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big", signed=True)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of differing bits in each pair of 64-bit fingerprints."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(shards: pa.Array) -> pa.Array:
    """Build a BK-tree from each list of distinct fingerprints. The root is first, with parent -1."""
    nodes = shards.flatten().to_numpy()
    sizes = shards.value_lengths().to_numpy()
    _, positions = ragged_range(sizes)
    root = np.arange(len(nodes)) - positions
    parent = root.copy()
    distances = np.zeros(len(nodes), np.int64)
    pending = np.flatnonzero(positions)
    while len(pending):
        distances[pending] = hamming_distance(nodes[pending], nodes[parent[pending]])
        slots = parent[pending] * _N_DISTANCES + distances[pending]
        _, first_idx, inverse = np.unique(slots, return_index=True, return_inverse=True)
        child = pending[first_idx][inverse]
        is_collision = child != pending
        pending = pending[is_collision]
        parent[pending] = child[is_collision]
    local_parents = np.where(positions > 0, parent - root, -1).astype(np.int32)
    columns = [nodes, local_parents, distances.astype(np.int32)]
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32),
        pa.StructArray.from_arrays(columns, ["fingerprint", "parent", "edge"]),
    )


def search_trees(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Search each row's ``tree`` for fingerprints within ``radius`` of its ``probes``.

    Matches are contracted to star forests instead of being emitted as all pairs.
    """
    for batch in batches:
        forest = Forest(batch["tree"])
        probes = batch["probes"].flatten().to_numpy()
        roots = np.repeat(forest.roots, batch["probes"].value_lengths().to_numpy())
        for start in range(0, len(probes), _PROBES_PER_BATCH):
            chunk = slice(start, start + _PROBES_PER_BATCH)
            visits = forest.visits(probes[chunk], roots[chunk], radius)
            yield to_star_forest(
                np.hstack([pairs[:, dist <= radius] for pairs, dist in visits])
            )


class Forest:
    """BK-trees concatenated into flat arrays, with edges sorted by parent and distance."""

    def __init__(self, trees: pa.Array):
        self.nodes, parent, distances = (
            field.to_numpy() for field in trees.flatten().flatten()
        )
        is_root = parent < 0
        self.roots = np.flatnonzero(is_root)
        slots = (parent + self.roots[np.cumsum(is_root) - 1]) * _N_DISTANCES + distances
        children = np.flatnonzero(~is_root)
        self.children = children[np.argsort(slots[children])]
        self.slots = slots[self.children]

    def visits(
        self, probes: np.ndarray, node_idx: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the visited (probe, node) pairs and distances, level by level from ``node_idx``."""
        while len(probes):
            distances = hamming_distance(probes, self.nodes[node_idx])
            yield np.stack([probes, self.nodes[node_idx]]), distances
            lower_bound = node_idx * _N_DISTANCES + np.maximum(distances - radius, 0)
            upper_bound = node_idx * _N_DISTANCES + np.minimum(
                distances + radius + 1, _N_DISTANCES
            )
            start, stop = np.searchsorted(self.slots, [lower_bound, upper_bound])
            probe_idx, offsets = ragged_range(stop - start)
            probes = probes[probe_idx]
            node_idx = self.children[start[probe_idx] + offsets]


def contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract all edges in a partition with :func:`to_star_forest`."""
    edges = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if edges:
        yield to_star_forest(np.hstack(edges))


def to_star_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set linking each node to the smallest in its connected component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = nodes[root] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})

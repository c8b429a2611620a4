"""Bit prediction by context mixing, vectorised over byte n-grams.

A *gram* is a byte and the five preceding bytes, packed into one big-endian integer. A *context* is
the last 0 to 5 of those preceding bytes, prefixed with a sentinel bit. A *node* is the bits of the
current byte seen so far, also prefixed with a sentinel bit.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from foldwise.llm.kernels.batches import (
    GOLDEN_RATIO_64,
    find_sorted,
    ragged_range,
    run_starts,
    slice_by_bytes,
)

N_ORDERS = 6

_TEXT_BYTES_AT_ONCE = 1 << 21
# Scoring uses about 80 bytes of working memory per byte of text.
_SCORING_BATCH_BYTES = 1 << 18
_GRAMS_HELD = 1 << 20
_GRAMS_PER_BATCH = 1 << 11
_GRAMS_PER_STEP = 1 << 8
_MEMO_BITS = 21

# Node entry layout, high bits first: offset to the 1-child (8 bits), offset to the 0-child (1 bit),
# then the counts of zeros and ones as 10-bit log-quantized codes, which are exact for small counts.
_CODES_PER_NAT = 28
_COUNT_OF_CODE = np.rint(np.expm1(np.arange(1024) / _CODES_PER_NAT)).astype(np.float32)
_PSEUDO_COUNT = 0.1
_DEPTH_FIRST_RANK = np.argsort(sorted(range(256), key=bin))

_CONFIDENCE_LEVELS = 12
_KNOTS = 25
_MIXER_RATE, _REFINER_RATE = 0.05, 0.02


def iter_ngram_batches(
    texts: pa.Array, n_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the grams and per-text gram counts for chunks of about ``n_bytes`` of whole texts.

    Each text is normalized to ASCII-lowercased words joined by single spaces, plus a final newline.
    """
    for chunk in slice_by_bytes(texts, n_bytes):
        lines = [
            b" ".join(text.lower().split()) + b"\n" for text in texts[chunk].to_pylist()
        ]
        windows = [
            np.ndarray(len(line), ">i8", b"\n" * 7 + line, strides=1) for line in lines
        ]
        grams = np.concatenate(windows, dtype=np.int64)
        grams &= 256**N_ORDERS - 1
        yield grams, np.array(list(map(len, lines)))


def count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partially aggregated gram counts for the ``text`` column."""
    grams = counts = np.zeros(0, np.int64)
    for batch in batches:
        for chunk_grams, _ in iter_ngram_batches(batch["text"], _TEXT_BYTES_AT_ONCE):
            unique_grams, chunk_counts = np.unique(chunk_grams, return_counts=True)
            indices = np.searchsorted(grams, unique_grams)
            found = np.append(grams, -1)[indices] == unique_grams
            counts[indices[found]] += chunk_counts[found]
            grams = np.insert(grams, indices[~found], unique_grams[~found])
            counts = np.insert(counts, indices[~found], chunk_counts[~found])
            if len(grams) > _GRAMS_HELD:
                yield pa.record_batch({"gram": grams, "n": counts})
                grams = counts = np.zeros(0, np.int64)
    yield pa.record_batch({"gram": grams, "n": counts})


def build_tries(followers: pa.Array) -> pa.Array:
    """Build a trie from each context's next-byte counts, as node entries in depth-first order."""
    row, _ = ragged_range(followers.value_lengths().to_numpy())
    next_bytes, counts = (field.to_numpy() for field in followers.flatten().flatten())
    nodes, bits = _nodes_and_bits(next_bytes)
    keys, indices = np.unique(
        (row * 256 + _DEPTH_FIRST_RANK[nodes]).ravel(), return_inverse=True
    )
    zeros, ones = (
        np.bincount(indices, (counts * (bits == bit)).ravel()) for bit in (0, 1)
    )
    entries, indices = _quantize_counts(zeros) << 10 | _quantize_counts(
        ones
    ), indices.reshape(nodes.shape)
    for bit in (0, 1):
        parent = indices[:-1][bits[:-1] == bit]
        child = indices[1:][bits[:-1] == bit]
        entries[parent] |= (child - parent) << (20 + bit)
    offsets = np.searchsorted(keys, np.arange(len(followers) + 1) * 256)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), entries.astype(np.int32))


@dataclass(frozen=True)
class CountTable:
    """Tries for some or all contexts, concatenated after an empty sentinel entry."""

    contexts: np.ndarray
    roots: np.ndarray
    entries: np.ndarray
    is_whole: bool

    @classmethod
    def of(cls, rows: pa.Table, is_whole: bool = False) -> "CountTable":
        """Build a table from rows with ``context`` and ``trie`` columns."""
        contexts = rows["context"].to_numpy()
        tries = rows["trie"].combine_chunks()
        sizes = tries.value_lengths().to_numpy()
        order = np.argsort(contexts)
        entries = np.insert(tries.flatten().to_numpy(), 0, 0)
        return cls(
            contexts[order], (1 + np.cumsum(sizes) - sizes)[order], entries, is_whole
        )

    def settles(self, grams: np.ndarray) -> np.ndarray:
        """Return a mask of the grams that can be scored from this table alone.

        Assumes that whenever the table contains a context, it also contains all of its suffixes.
        """
        if self.is_whole:
            return np.ones(len(grams), bool)
        return find_sorted(self.contexts, _context_keys(grams, N_ORDERS - 1))[0]

    def walk(self, grams: np.ndarray) -> np.ndarray:
        """Return node entries indexed by (bit of the last byte, order, gram), or 0 if missing."""
        contexts = np.concatenate(
            [_context_keys(grams, order) for order in range(N_ORDERS)]
        )
        found, context_idx = find_sorted(self.contexts, contexts)
        entry_idx = np.zeros((N_ORDERS, len(grams)), np.intp)
        entry_idx[found.reshape(entry_idx.shape)] = self.roots[context_idx]
        path_entries = np.empty((8, *entry_idx.shape), np.int32)
        for depth, bit in enumerate(_nodes_and_bits(grams)[1].astype(np.int32)):
            path_entries[depth] = self.entries.take(entry_idx)
            child_offset = path_entries[depth] >> (20 + bit) & (1 + 254 * bit)
            entry_idx += child_offset
            entry_idx *= child_offset > 0
        return path_entries


class Mixer:
    """Gated logistic mixing of per-order predictions, refined by an adaptive probability map.

    The gate selects a weight set based on the longest observed context and its frequency. The map
    applies a per-node piecewise linear correction to the mixed log-odds.
    """

    def __init__(
        self, table: CountTable, parameters: np.ndarray, rare: CountTable | None = None
    ):
        self.table = table
        self.parameters = parameters
        self.rare = rare
        self.weights = parameters[256 * _KNOTS :].reshape(N_ORDERS, -1)
        self.curves = parameters[: 256 * _KNOTS]

    @staticmethod
    def initial_parameters() -> np.ndarray:
        """Return zero corrections, and weights that halve per order below the longest observed."""
        longest_order = np.arange(N_ORDERS).repeat(_CONFIDENCE_LEVELS)
        weights = 0.5 ** (1 + np.abs(longest_order - np.arange(N_ORDERS)[:, None]))
        return np.concatenate([np.zeros(256 * _KNOTS), weights.ravel()]).astype(
            np.float32
        )

    def learn(self, grams: np.ndarray, counts: np.ndarray) -> None:
        """Train for one epoch of mini-batch AdaGrad, visiting the grams in hash order.

        Each bit is predicted with its own count excluded (leave-one-out) to simulate unseen text.
        """
        sum_sq_grads = np.full(len(self.parameters), 1.0)
        rates = np.repeat(
            [_REFINER_RATE, _MIXER_RATE], [self.curves.size, self.weights.size]
        )
        order = np.argsort(_mix_hash(grams))
        for batch_idx in np.array_split(order, len(order) // _GRAMS_PER_STEP + 1):
            nodes, bits = _nodes_and_bits(grams[batch_idx])
            inputs, gate = self._inputs(grams[batch_idx], nodes, leave_out=bits)
            mixed, refined, knot, fraction = self._predict(inputs, gate, nodes)
            mixer_error, error = (bits - _sigmoid(np.stack([mixed, refined]))) * counts[
                batch_idx
            ]
            knot_grads = np.stack([error * (1 - fraction), error * fraction])
            gradient = np.concatenate(
                [_sums(np.stack([knot, knot + 1]), knot_grads, self.curves.size)]
                + [
                    _sums(gate, mixer_error * logits, self.weights.shape[1])
                    for logits in inputs
                ]
            )
            sum_sq_grads += gradient**2
            self.parameters += rates * gradient / np.sqrt(sum_sq_grads)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each gram."""
        lengths = np.empty(len(grams), np.float32)
        for start in range(0, len(grams), _GRAMS_PER_BATCH):
            chunk = slice(start, start + _GRAMS_PER_BATCH)
            nodes, bits = _nodes_and_bits(grams[chunk])
            _, logits, _, _ = self._predict(*self._inputs(grams[chunk], nodes), nodes)
            wrong_bit_logits = np.clip(np.where(bits, -logits, logits), -40, 40)
            lengths[chunk] = sum(np.log2(1 + np.exp(wrong_bit_logits)))
        return lengths

    def _inputs(
        self, grams: np.ndarray, nodes: np.ndarray, leave_out: np.ndarray | None = None
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each order's log-odds of a 1 bit (0 for unseen contexts) and the gate index."""
        path_entries = self.table.walk(grams)
        if self.rare is not None:
            path_entries |= self.rare.walk(grams)
        inputs = []
        gate = np.zeros(nodes.shape, np.float32)
        for order in range(N_ORDERS):
            entries = path_entries[:, order]
            zeros, ones = (
                _COUNT_OF_CODE.take(entries >> shift & 1023) for shift in (10, 0)
            )
            if leave_out is not None:
                zeros = np.maximum(zeros - ~leave_out, 0)
                ones = np.maximum(ones - leave_out, 0)
            inputs.append(np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT)))
            confidence = np.minimum(np.log2(zeros + ones + 0.5), _CONFIDENCE_LEVELS - 1)
            gate = np.maximum(
                gate, (confidence > 0) * (order * _CONFIDENCE_LEVELS + confidence)
            )
        return inputs, gate.astype(np.intp)

    def _predict(
        self, inputs: list[np.ndarray], gate: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return mixed and refined log-odds, the lower knot index and the interpolation fraction."""
        mixed = sum(
            weights.take(gate) * logits for weights, logits in zip(self.weights, inputs)
        )
        position = np.clip(mixed + _KNOTS // 2, 0, _KNOTS - 1.001)
        knot = nodes * _KNOTS + position.astype(np.intp)
        fraction = position - np.floor(position)
        correction = (
            self.curves.take(knot) * (1 - fraction)
            + self.curves.take(knot + 1) * fraction
        )
        return mixed, mixed + correction, knot, fraction


class TextCoder:
    """Computes per-text code lengths within one task, caching those of recently seen grams."""

    def __init__(self, table: Broadcast, parameters: np.ndarray):
        self._table = table
        self._parameters = parameters
        self._memo = ()

    def measure(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``bits``, ``n_bytes`` and ``pending`` grams the table cannot score."""
        if not self._memo:
            self._memo = np.full(1 << _MEMO_BITS, -1), np.zeros(
                1 << _MEMO_BITS, np.float32
            )
        mixer, (cached_grams, cached_costs) = (
            Mixer(self._table.value, self._parameters),
            self._memo,
        )
        total_bits, byte_counts, pending = [], [], []
        for grams, lengths in iter_ngram_batches(texts, _SCORING_BATCH_BYTES):
            slots = (grams.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - _MEMO_BITS).view(
                np.int64
            )
            costs = cached_costs.take(slots)
            misses = np.flatnonzero(cached_grams.take(slots) != grams)
            new_grams, inverse = np.unique(grams[misses], return_inverse=True)
            new_costs = np.full(len(new_grams), np.nan, np.float32)
            can_score = mixer.table.settles(new_grams)
            new_costs[can_score] = mixer.code_lengths(new_grams[can_score])
            costs[misses] = new_costs[inverse]
            cached_grams[slots[misses]] = grams[misses]
            inserted = misses[cached_grams[slots[misses]] == grams[misses]]
            cached_costs[slots[inserted]] = costs[inserted]
            unscored = np.flatnonzero(np.isnan(costs))
            costs[unscored] = 0
            pending.append(_count_grams_by_text(grams, unscored, lengths))
            total_bits.append(
                np.add.reduceat(costs, np.cumsum(lengths) - lengths, dtype=np.float64)
            )
            byte_counts.append(lengths)
        columns = [
            np.hstack(total_bits),
            np.hstack(byte_counts),
            pa.concat_arrays(pending),
        ]
        return pa.StructArray.from_arrays(columns, ["bits", "n_bytes", "pending"])


def _count_grams_by_text(
    grams: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Count occurrences of each distinct gram at ``indices``, grouped by text."""
    text_idx = np.searchsorted(np.cumsum(lengths), indices, side="right")
    grams = grams[indices[np.lexsort((grams[indices], text_idx))]]
    starts = run_starts(text_idx, grams)
    columns = [grams[starts], np.diff(starts, append=len(grams))]
    offsets = np.searchsorted(text_idx[starts], np.arange(len(lengths) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, ["gram", "n"])
    )


def _context_keys(grams: np.ndarray, order: int) -> np.ndarray:
    return grams >> 8 & 256**order - 1 | 256**order


def _nodes_and_bits(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the last byte's trie nodes and bit values, one row per bit, most significant first."""
    prefixes = (grams & 255 | 256) >> np.arange(7, -1, -1)[:, None]
    return prefixes >> 1, prefixes & 1 == 1


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values.view(np.uint64) * GOLDEN_RATIO_64
    return (mixed ^ mixed >> 32) * GOLDEN_RATIO_64


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(np.log1p(counts) * _CODES_PER_NAT), 1023).astype(np.int64)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _sums(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(index.ravel(), values.ravel(), size)

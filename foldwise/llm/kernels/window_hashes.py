"""Hash, shard and deduplicate word windows as packed records, and remove duplicates from texts.

*Windows* are stored one per column in an array with rows hash, route, id, digest and position.
*Repeats* (duplicate windows) have rows id, digest, chunk and bits, where bits is a bitmask over the
64 window positions in a chunk.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

from foldwise.llm.kernels.batches import (
    ragged_range,
    rolling_hashes,
    run_starts,
    slice_by_bytes,
    hash_words,
)

_TEXT_BYTES_AT_ONCE = 1 << 22
_WINDOW_ROWS, _REPEAT_ROWS = 5, 4

# Any odd number other than the primary hash's base works. This is the fractional part of sqrt(3).
_ROUTE_BASE = 0xBB67AE8584CAA73B

_IS_SPACE = np.array([bytes([code]).isspace() for code in range(256)])


def hash_windows(
    batches: Iterable[pa.RecordBatch], window: int, fan_out: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Hash all windows in (``id``, ``digest``, ``text``) rows and partition them for a shuffle."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _TEXT_BYTES_AT_ONCE):
            yield _partition_into_shards(
                *_deduplicate_windows(
                    _hash_windows(batch[row_slice], window, n_shards)
                ),
                0,
                fan_out
            )


def split_shard(rows: pa.Table, fan_out: int) -> pa.Table:
    """Repartition part of a shard into child shards. The result is independent of row order."""
    rows = rows.sort_by([("windows", "ascending"), ("repeats", "ascending")])
    return pa.table(
        _partition_into_shards(
            *_deduplicate_packed_windows(rows), rows["shard"][0].as_py(), fan_out
        )
    )


def find_repeats(rows: pa.Table) -> pa.Table:
    """Return all duplicate windows in a complete shard."""
    _, repeats = _deduplicate_packed_windows(rows)
    return pa.table(list(repeats), ["id", "digest", "chunk", "bits"])


def cut_repeats(
    text: bytes, repeats: list[dict[str, int]] | None, window: int
) -> tuple[int, list[tuple[int, int]], bytes | None]:
    """Return the word count, merged removal spans and remaining text (None if unchanged)."""
    words = text.split()
    if not repeats:
        return len(words), [], None
    masks = np.zeros(len(words) // 64 + 1, "<i8")
    masks[[entry["chunk"] for entry in repeats]] = [entry["bits"] for entry in repeats]
    repeat_positions = np.flatnonzero(
        np.unpackbits(masks.view(np.uint8), bitorder="little")
    )
    # A window that recurs within the text was shuffled only once, so find its other occurrences.
    hashes = rolling_hashes(hash_words(words), window)
    starts = np.flatnonzero(np.isin(hashes, hashes[repeat_positions]))
    has_gap = np.diff(starts) > window
    span_starts = starts[np.append(True, has_gap)]
    span_ends = starts[np.append(has_gap, True)] + window

    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    cleaned = b"".join(
        text[a:b]
        for a, b in zip([0, *offsets[span_ends]], [*offsets[span_starts], len(text)])
    )
    spans = list(zip(span_starts.tolist(), span_ends.tolist()))
    return (
        len(words),
        spans,
        cleaned.rstrip() if span_ends[-1] == len(words) else cleaned,
    )


def _hash_windows(rows: pa.RecordBatch, window: int, n_shards: int) -> np.ndarray:
    hashed_texts = [hash_words(text.split()) for text in rows["text"].to_pylist()]
    word_hashes = np.concatenate(hashed_texts)
    lengths = np.array(list(map(len, hashed_texts)))
    row, position = ragged_range(np.maximum(lengths - window + 1, 0))
    start = (np.cumsum(lengths) - lengths)[row] + position
    hashes = rolling_hashes(word_hashes, window)[start]
    routes = (rolling_hashes(word_hashes, window, _ROUTE_BASE)[start] >> 16) % n_shards
    doc_keys = [rows[name].to_numpy()[row] for name in ("id", "digest")]
    return np.stack([hashes.view(np.int64), routes.view(np.int64), *doc_keys, position])


def _deduplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep one window per hash and text with the smallest id; return larger ids as repeats."""
    hashes, _, ids, digests, positions = windows
    order = np.argsort(hashes)
    starts = run_starts(hashes[order])
    sizes = np.diff(starts, append=len(order))

    def min_per_hash(values: np.ndarray) -> np.ndarray:
        minimums = np.empty_like(values)
        minimums[order] = np.repeat(np.minimum.reduceat(values[order], starts), sizes)
        return minimums

    index = np.arange(len(ids))
    is_repeat = ids > min_per_hash(ids)
    first_index = min_per_hash(np.where(is_repeat, len(ids), index))
    keep_mask = ~is_repeat & (
        (index == first_index) | (digests != digests[first_index])
    )

    keys = np.stack([ids[is_repeat], digests[is_repeat], positions[is_repeat] // 64])
    key_starts = run_starts(*keys)
    bits = np.bitwise_or.reduceat(1 << positions[is_repeat] % 64, key_starts)
    return windows.compress(keep_mask, axis=1), np.vstack([keys[:, key_starts], bits])


def _deduplicate_packed_windows(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    windows, repeats = _deduplicate_windows(_unpack(rows["windows"], _WINDOW_ROWS))
    return windows, np.hstack([repeats, _unpack(rows["repeats"], _REPEAT_ROWS)])


def _partition_into_shards(
    windows: np.ndarray, repeats: np.ndarray, shard: int, fan_out: int
) -> pa.RecordBatch:
    """Partition windows by ``route % fan_out``, emitting one row per child shard.

    Repeats are spread evenly across the rows and carried through to the final pass.
    """
    windows[1], buckets = np.divmod(windows[1], fan_out)
    order = np.argsort(buckets.astype(np.uint16), kind="stable")
    starts = run_starts(buckets[order])
    partitions = np.split(order, starts[1:])
    repeat_partitions = np.array_split(repeats, len(partitions), axis=1)
    return pa.record_batch(
        {
            "shard": [
                shard * fan_out + int(buckets[part[:1]].sum()) for part in partitions
            ],
            "windows": pa.array(
                [_pack(windows.take(part, axis=1)) for part in partitions], pa.binary()
            ),
            "repeats": pa.array(map(_pack, repeat_partitions), pa.binary()),
        }
    )


def _pack(records: np.ndarray) -> bytes:
    """Compress records by byte plane, so fields other than the hashes take very little space."""
    planes = np.ascontiguousarray(records).view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: pa.ChunkedArray, n_rows: int) -> np.ndarray:
    planes = (
        np.frombuffer(zstandard.decompress(blob.as_py()), np.uint8) for blob in packed
    )
    values = (
        np.ascontiguousarray(array.reshape(8, -1).T).view(np.int64) for array in planes
    )
    return np.hstack([array.reshape(n_rows, -1) for array in values])

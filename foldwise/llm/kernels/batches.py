"""Utilities for splitting Arrow batches into bounded chunks and hashing words and n-grams."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# 2^64 / golden ratio. It is odd, so invertible mod 2^64, and mixes every bit into the high bits.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def map_texts(
    func: Callable, result_type: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply ``func(utf8, *extra_cols)`` to each row in an Arrow UDF. Null text becomes ``b""``."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for chunk in slice_by_bytes(texts, 1 << 20):
            arguments = [column[chunk].to_pylist() for column in (texts, *columns)]
            results.append(pa.array(list(map(func, *arguments)), arrow_type))
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, result_type)(encode_utf8(text), *extra_cols)


def encode_utf8(text: Column) -> Column:
    """Encode text as UTF-8, with null as empty. ``bytes.split`` splits on ASCII whitespace only."""
    return F.coalesce(text, F.lit("")).cast("binary")


def slice_by_bytes(texts: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Split texts into consecutive slices of at most ``n_bytes`` plus one additional text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = run_starts((np.cumsum(lengths) - lengths) // n_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def ragged_range(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each flattened element's list index and position in that list."""
    list_idx = np.repeat(np.arange(len(lengths)), lengths)
    return list_idx, np.arange(len(list_idx)) - (np.cumsum(lengths) - lengths)[list_idx]


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the queries found in the sorted keys, and the key index of each match."""
    indices = np.searchsorted(keys, queries)
    found = indices < len(keys)
    found[found] = keys[indices[found]] == queries[found]
    return found, indices[found]


def find_sorted_indices(lists: pa.Array, keys: np.ndarray) -> pa.Array:
    """Return, per list, the positions of elements found in the sorted keys. Nulls never match."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    list_idx, positions = ragged_range(lengths)
    values = lists.flatten()
    found, _ = find_sorted(keys, values.fill_null(0).to_numpy())
    found &= values.is_valid().to_numpy(zero_copy_only=False)
    offsets = np.searchsorted(list_idx[found], np.arange(len(lists) + 1))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), positions[found].astype(np.int32)
    )


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(
    values: np.ndarray, width: int, base: int = GOLDEN_RATIO_64
) -> np.ndarray:
    """Compute the Rabin-Karp hash, modulo 2^64, of every sliding window of ``width`` values.

    The hash is ``sum(values[i + j] * base**j)``. It is computed from the difference of two prefix
    sums, so the cost is independent of the width.
    """
    n_windows = max(len(values) - width + 1, 0)
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=prefix[1:])
    return (prefix[width:] - prefix[:n_windows]) * _powers(
        pow(base, -1, 1 << 64), n_windows
    )


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, out=factors)

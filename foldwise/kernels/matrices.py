"""Conversions between equal-length Arrow lists and NumPy arrays."""

from collections.abc import Sequence
from math import prod

import numpy as np
import pyarrow as pa

MISSING = -1


def to_matrix(lists: pa.ListArray, width_if_empty: int = 0) -> np.ndarray:
    """Convert a list array to a matrix with one row per list. Nulls become :data:`MISSING`."""
    flat_values = lists.flatten().fill_null(MISSING).to_numpy()
    return flat_values.reshape(len(lists), -1 if len(lists) else width_if_empty)


def to_list_array(values: np.ndarray) -> pa.ListArray:
    """Convert an array to one Arrow list per row, with a nesting level for each further axis."""
    lists = pa.array(values.ravel())
    for axis in range(values.ndim - 1, 0, -1):
        offsets = (
            np.arange(prod(values.shape[:axis]) + 1, dtype=np.int32)
            * values.shape[axis]
        )
        lists = pa.ListArray.from_arrays(offsets, lists)
    return lists


def encode_row_keys(codes: np.ndarray, radices: Sequence[int]) -> np.ndarray:
    """Encode rows as collision-free mixed-radix keys, using Python ints if int64 would overflow."""
    keys = np.zeros(len(codes), np.int64 if prod(radices) < 2**63 else object)
    for col_idx, radix in enumerate(radices):
        keys *= radix
        keys += codes[:, col_idx]
    return keys

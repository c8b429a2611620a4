"""Map-side partial counts of contingency table cells, which Spark then sums.

A hash aggregate would update about twenty counters for every instance and feature set. Histograms
over a chunk of instances do the same work about eight times faster.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from foldwise.kernels.matrices import encode_row_keys, to_list_array, to_matrix

_CHUNK_ROWS = 100_000


def count_partition(
    batches: Iterator[pa.RecordBatch],
    sets: Sequence[tuple],
    n_splits: int,
    held_out: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield ``set_no, values, label, n`` counts per chunk of ``features, label, splits`` rows."""
    for chunk in _group_by_split_count(rechunk_batches(batches, _CHUNK_ROWS)):
        codes = np.column_stack(
            [to_matrix(chunk["features"]), chunk["label"].to_numpy()]
        )
        codes = np.asfortranarray(codes)
        splits = np.ascontiguousarray(to_matrix(chunk["splits"]).T)
        radices = codes.max(axis=0) + 1
        for set_no, features in enumerate(sets):
            columns = [*features, -1]
            cell_ids, keys = pd.factorize(
                encode_row_keys(codes[:, columns], radices[columns].tolist())
            )
            representative_rows = np.empty(len(keys), np.intp)
            representative_rows[cell_ids] = np.arange(len(codes))
            cells = codes[np.ix_(representative_rows, columns)]

            flat_indices = (cell_ids * n_splits + splits).ravel()
            counts = np.bincount(flat_indices, minlength=len(keys) * n_splits).reshape(
                -1, n_splits
            )
            if held_out:
                counts = np.bincount(cell_ids)[:, None] - counts
            yield pa.record_batch(
                {
                    "set_no": np.full(len(counts), set_no, np.int32),
                    "values": to_list_array(cells[:, :-1]),
                    "label": cells[:, -1],
                    "n": to_list_array(counts),
                }
            )


def rechunk_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce the input into non-empty batches of about ``n_rows`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if sum(map(len, buffer)):
        yield pa.concat_batches(buffer)


def _group_by_split_count(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group each batch's rows by ``splits`` length, so the column can be converted to a matrix."""
    for batch in batches:
        lengths = batch["splits"].value_lengths().to_numpy()
        unique_lengths = pd.unique(lengths)
        for length in unique_lengths:
            yield batch.filter(lengths == length) if len(unique_lengths) > 1 else batch

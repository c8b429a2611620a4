"""Token counting and vocabulary lookup for Arrow batches."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.llm.kernels.batches import slice_by_bytes

_END_TOKEN = ""
_COUNT_BATCH_BYTES = 1 << 23
_LOOKUP_BATCH_BYTES = 1 << 22
# A token that occurs more often than this in one lookup batch could be a hot key.
_MAX_SPARSE_OCCURRENCES = 4


def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial token counts for the ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _COUNT_BATCH_BYTES):
            tokens, _ = _tokenize(batch["text"][row_slice])
            yield pa.record_batch(pc.value_counts(tokens).flatten(), ["token", "n"])
    pa.default_memory_pool().release_unused()


def look_up_tokens(texts: pa.Array, vocabulary: pa.Table) -> pa.Array:
    """Return each text's token count, number ``found`` in the vocabulary and their total ``gain``.

    Unmatched tokens are listed in ``crowded`` if frequent in the lookup batch, else in ``sparse``.
    """
    gains, results = vocabulary["gain"].to_numpy(), []
    for row_slice in slice_by_bytes(texts, _LOOKUP_BATCH_BYTES):
        tokens, text_ids = _tokenize(texts[row_slice])
        vocab_ids = pc.index_in(tokens, vocabulary["token"]).fill_null(-1).to_numpy()
        found = vocab_ids >= 0
        unmatched = np.flatnonzero(vocab_ids < 0)
        n_texts = len(texts[row_slice])
        token_codes = tokens.take(unmatched).dictionary_encode().indices.to_numpy()
        is_sparse = np.bincount(token_codes)[token_codes] <= _MAX_SPARSE_OCCURRENCES
        columns = {
            "n_tokens": np.bincount(text_ids),
            "found": np.bincount(text_ids[found], minlength=n_texts),
            "gain": np.bincount(
                text_ids[found], gains[vocab_ids[found]], n_texts
            ).astype(np.float64),
            "sparse": _group_tokens_by_text(
                tokens, text_ids, unmatched[is_sparse], n_texts
            ),
            "crowded": _group_tokens_by_text(
                tokens, text_ids, unmatched[~is_sparse], n_texts
            ),
        }
        results.append(pa.record_batch(columns).to_struct_array())
    pa.default_memory_pool().release_unused()
    return pa.concat_arrays(results)


def _group_tokens_by_text(
    tokens: pa.Array, text_ids: np.ndarray, indices: np.ndarray, n_texts: int
) -> pa.Array:
    """Group the tokens at ``indices`` into one list per text."""
    indices = indices[np.argsort(text_ids[indices], kind="stable")]
    offsets = np.searchsorted(text_ids[indices], np.arange(n_texts + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), tokens.take(indices))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all tokens and the index of the text each came from.

    Words come first, with A-Z lowercased, followed by one end token per text.
    """
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    is_word = pc.not_equal(word_lists.flatten(), "")
    end_tokens = pa.repeat(_END_TOKEN, len(texts))
    text_ids = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    tokens = pa.concat_arrays([word_lists.flatten().filter(is_word), end_tokens])
    return tokens, np.concatenate([text_ids, np.arange(len(texts))])

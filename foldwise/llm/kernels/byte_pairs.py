"""Count byte-pair encoding (BPE) tokens without materializing them."""

import heapq
import re
from collections.abc import Callable

from tokenizers.pre_tokenizers import ByteLevel

# Splitting here is safe: no byte-level pre-token spans the space before a word.
_WORD_START_PATTERN = re.compile(r" (?=\S)")
_MAX_CACHE_ENTRIES = 1 << 19
_MAX_CACHE_KEY_LENGTH = 40


def count_bpe_tokens(pretoken: str, ranks: dict[str, int]) -> int:
    """Count the symbols left after applying BPE merges, lowest rank first, then leftmost first.

    ``ranks`` is keyed by space-separated symbol pairs. Symbols are stored in a doubly linked list
    and candidate pairs in a heap. A heap entry is stale once either of its symbols has been merged.
    """
    length = len(pretoken)
    next_idx = list(range(1, length + 2))
    prev_idx = list(range(-1, length))
    heap = [
        (rank, left, left + 1, left + 2)
        for left, rank in enumerate(
            map(ranks.get, map(" ".join, zip(pretoken, pretoken[1:])))
        )
        if rank is not None
    ]
    heapq.heapify(heap)
    n_merges = 0
    while heap:
        _, left, right, stop = heapq.heappop(heap)
        if next_idx[left] != right or next_idx[right] != stop:
            continue
        next_idx[left], next_idx[right], prev_idx[stop] = stop, -1, left
        n_merges += 1
        for start, mid, end in (
            (prev_idx[left], left, stop),
            (left, stop, next_idx[stop]),
        ):
            if start >= 0 and mid < length:
                rank = ranks.get(f"{pretoken[start:mid]} {pretoken[mid:end]}")
                if rank is not None:
                    heapq.heappush(heap, (rank, start, mid, end))
    return length - n_merges


class _BoundedCache(dict):
    """Memoization cache that stores only short string keys and is cleared when full."""

    def __init__(self, function: Callable[[str], int]):
        super().__init__()
        self.function = function

    def __missing__(self, key: str) -> int:
        value = self.function(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


def make_token_counter(
    ranks: dict[str, int], added_tokens: list[str]
) -> Callable[[str], int]:
    """Return a function that counts the tokens in a text, caching the counts of frequent words.

    Pre-tokenization uses the tokenizer's own pattern, because other regex engines classify newer
    Unicode letters differently.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    pretoken_cache = _BoundedCache(lambda pretoken: count_bpe_tokens(pretoken, ranks))
    added_regex = re.compile(
        "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
    )

    def count_span_tokens(text: str) -> int:
        return sum([pretoken_cache[pretoken] for pretoken, _ in pre_tokenize(text)])

    word_cache = _BoundedCache(lambda word: count_span_tokens(" " + word))

    def count_tokens(text: str) -> int:
        segments = added_regex.split(text) if added_tokens else [text]
        total = len(segments) - 1
        for segment in segments:
            first, *words = _WORD_START_PATTERN.split(segment)
            total += count_span_tokens(first) + sum(map(word_cache.__getitem__, words))
        return total

    return count_tokens

"""Scan text for shingles that may also occur in a benchmark."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast

from foldwise.llm.kernels.batches import rolling_hashes, hash_words

# Each hash sets one Bloom filter bit per shift.
FILTER_SHIFTS = (36, 8)

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def normalize_words(text: bytes) -> list[bytes]:
    """Lowercase A-Z and split the text on non-alphanumeric ASCII characters."""
    return text.translate(_NORMALIZATION_TABLE).split()


def item_windows(
    text: bytes, window: int, shingle: int
) -> list[tuple[bytes, int, list[int]]]:
    """Return the words, length and shingle hashes of each sliding window of a benchmark item."""
    words = normalize_words(text)
    if not words:
        return []
    length = min(window, len(words))
    width = min(shingle, length)
    shingles = rolling_hashes(hash_words(words), width).view(np.int64).tolist()
    return [
        (
            b" ".join(words[start : start + length]),
            length,
            shingles[start : start + length - width + 1],
        )
        for start in range(len(words) - length + 1)
    ]


@dataclass(frozen=True)
class ShingleScanner:
    """Checks a text's shingles against a Bloom filter, which has no false negatives.

    ``reaches`` maps each shingle width to the maximum number of words that a window can extend
    beyond the shingle.
    """

    bloom: Broadcast
    reaches: dict[int, int]

    def shingles(self, text: bytes) -> list[int]:
        """Return the shingle hashes that pass the filter, including duplicates."""
        return [shingle for _, _, shingle in self._passing(normalize_words(text))]

    def probes(self, text: bytes) -> tuple[int, list[tuple[int, int, int, bytes]]]:
        """Return the word count and each candidate's hash, position, context start and context."""
        words = normalize_words(text)
        probes = []
        for width, position, shingle in self._passing(words):
            context_start = max(position - self.reaches[width], 0)
            context = words[context_start : position + width + self.reaches[width]]
            probes.append((shingle, position, context_start, b" ".join(context)))
        return len(words), probes

    def _passing(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        bloom = self.bloom.value
        hashes = hash_words(words)
        for width in self.reaches:
            shingles = rolling_hashes(hashes, width).view(np.int64)
            positions = np.arange(len(shingles))
            for shift in FILTER_SHIFTS:
                bit = (shingles[positions] >> shift) & (64 * len(bloom) - 1)
                positions = positions[(bloom[bit >> 6] >> (bit & 63)) & 1 == 1]
            for position in positions.tolist():
                yield width, position, int(shingles[position])

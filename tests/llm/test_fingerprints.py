"""Test Order MinHash against a sort-based reference, and its sensitivity to text changes."""

import random
import re
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from foldwise.llm import likeness, order_minhash
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, generate_text

HASH_MASK = (2**31 - 1) << 32


def chained_hash(*parts):
    """Reproduce Spark's xxhash64 for values passed as bytes."""
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return value


def hash_rank(value, salt):
    return chained_hash(struct.pack("<q", value), struct.pack("<i", salt)) & HASH_MASK


def brute_force_fingerprints(text, k, tuple_length, n_tuples):
    """Yield the lowest-ranked k-mer hashes for each permutation, in text order."""
    tokens = re.findall("[^ \t-\r⺀-\U0010ffff]{1,16}|[^ \t-\r]", text or "")
    windows = [tokens[max(i, 0) : i + k] for i in range(1 - k, max(len(tokens), 2 - k))]
    kmers = [chained_hash(*map(str.encode, window)) for window in windows]
    occurrences, ranks = Counter(), []
    for kmer in kmers:
        ranks.append(hash_rank(kmer & HASH_MASK, occurrences[kmer & HASH_MASK]))
        occurrences[kmer & HASH_MASK] += 1
    for perm in range(n_tuples):
        sort_keys = [
            (
                (0, rank)
                if (rank >> 32) // (2**31 // n_tuples) == perm
                else (1, hash_rank(rank, perm))
            )
            for rank in ranks
        ]
        min_positions = sorted(range(len(sort_keys)), key=sort_keys.__getitem__)[
            :tuple_length
        ]
        yield [kmers[i] - (kmers[i] >> 63 << 64) for i in sorted(min_positions)]


@pytest.mark.parametrize("shape", [(2, 2, 8), (1, 3, 5), (3, 1, 4)])
def test_signatures_match_brute_force(spark, shape):
    texts = [text for _, text, _ in make_edge_case_rows()] + [
        generate_text(n, n) for n in (2, 3, 7, 16, 31, 200)
    ]
    rows = [(text, list(brute_force_fingerprints(text, *shape))) for text in texts]
    expected_col = F.transform("tuples", lambda kmers, perm: F.hash(perm, kmers))
    docs_df = make_corpus_df(spark, rows, "text string, tuples array<array<long>>")
    for actual, expected in docs_df.select(
        order_minhash(F.col("text"), *shape), expected_col
    ).collect():
        assert actual == expected


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    lines = generate_text("text", 2400).split("\n")
    other = generate_text("other", 2400).split("\n")
    reordered = random.Random(0).sample(lines, len(lines))
    versions = [
        lines,
        lines[:190] + other[:10],
        lines[:120] + other[:80],
        other,
        reordered,
        lines * 2,
    ]
    pairs = [("\n".join(lines), " ".join(version)) for version in versions]
    left, right = (
        order_minhash(F.col(side), n_tuples=128).alias(side) for side in "ab"
    )
    signatures_df = (
        spark.createDataFrame(pairs, "a string, b string")
        .select(left, right)
        .checkpoint()
    )
    scores = [
        score
        for (score,) in signatures_df.select(likeness(F.col("a"), F.col("b"))).collect()
    ]
    same, lightly_edited, heavily_edited, unrelated, shuffled, doubled = scores
    assert 1 == same > lightly_edited > 0.7 > heavily_edited > 0.1 > unrelated
    assert 0.3 < shuffled < 0.55
    assert 0.1 < doubled < 0.4


def test_handles_empty_input(spark):
    assert not make_corpus_df(spark, []).select(order_minhash(F.col("text"))).collect()

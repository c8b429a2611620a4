"""Tests for substring deduplication against a brute-force index of all windows."""

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from foldwise.llm import remove_repeated_passages, substring_dedup
from foldwise.llm.kernels.batches import GOLDEN_RATIO_64, rolling_hashes
from foldwise.llm.kernels.window_hashes import hash_windows
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_intact,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)


def tokenize(text):
    return tuple((text or "").encode().split())


def brute_force_substring_dedup(docs, window):
    first_doc_ids = {}
    for doc_id, words in sorted(
        (row[0], tokenize(row[1])) for row in docs if row[0] is not None
    ):
        for pos in range(len(words) - window + 1):
            first_doc_ids.setdefault(words[pos : pos + window], doc_id)
    for doc_id, text, _ in docs:
        words, removed = tokenize(text), set()
        for pos in range(len(words) - window + 1):
            if doc_id is not None and first_doc_ids[words[pos : pos + window]] < doc_id:
                removed.update(range(pos, pos + window))
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        remaining_words = [word for pos, word in enumerate(words) if pos not in removed]
        yield doc_id, len(words), [
            (run[0], run[-1] + 1) for run in runs
        ], remaining_words


def outcome(result_df):
    return [
        (
            row.doc_id,
            row.n_words,
            list(map(tuple, row.removed_spans)),
            list(tokenize(row.text)),
        )
        for row in result_df.collect()
    ]


@pytest.mark.parametrize("width", [1, 4, 9, 10, 12])
def test_rolling_hashes_match_polynomial_hash(width):
    values = [random.Random(seed).getrandbits(64) for seed in range(9)]
    windows = [values[start : start + width] for start in range(10 - width)]
    expected = [
        sum(value * GOLDEN_RATIO_64**j for j, value in enumerate(window)) % 2**64
        for window in windows
    ]
    assert rolling_hashes(np.array(values, np.uint64), width).tolist() == expected


def test_matches_brute_force_on_shared_passages_and_edge_cases(spark, either_path):
    passage = generate_text("passage", 130)
    short_passage = generate_text("short", 49)
    docs = [
        (i, f"{generate_text(i, i)} {passage} {i} {short_passage} {i} {passage}", "a")
        for i in range(30)
    ]
    docs += [(9007, "again " * 49 + "again", "a"), (9008, "x " + "again " * 200, "a")]
    docs += [
        (None, passage, "a"),
        (0, f"also first {passage}", "a"),
        *make_edge_case_rows(),
    ]
    random.Random(0).shuffle(docs)
    result_df = remove_repeated_passages(make_corpus_df(spark, docs))
    assert_same_rows(outcome(result_df), brute_force_substring_dedup(docs, 50))
    assert_extra_columns_intact(result_df, replaced=["n_words"])


@pytest.mark.parametrize("n_ids", [20, 120])
def test_multi_pass_sharding_matches_brute_force(spark, monkeypatch, n_ids):
    monkeypatch.setattr(substring_dedup, "MAX_FAN_OUT", 3)
    rng = random.Random(n_ids)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 150))) for _ in range(120)]
    docs = [(i * 7 % n_ids, text, "a") for i, text in enumerate(texts)]
    result_df = remove_repeated_passages(
        make_corpus_df(spark, docs), window=9, shard_bytes=800
    )
    assert_same_rows(outcome(result_df), brute_force_substring_dedup(docs, 9))


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["a b c", " x\n\ny a b\tc\nz ", "w\na b c\n", " a\tB c\n", None]
    result_df = remove_repeated_passages(
        make_corpus_df(spark, [(*row, "a") for row in enumerate(texts)]), 3
    )
    expected = ["a b c", " x\n\ny z ", "w", " a\tB c\n", None]
    assert collect_sorted_rows(result_df.select("doc_id", "text")) == list(
        enumerate(expected)
    )


def test_windows_are_deduplicated_within_task_before_shuffle():
    def get_shuffle_bytes(n_copies):
        rows = [
            {"id": i, "digest": 0, "text": generate_text(0, 300).encode()}
            for i in range(n_copies)
        ]
        (output_batch,) = hash_windows([pa.RecordBatch.from_pylist(rows)], 50, 4, 4)
        return output_batch["windows"].nbytes

    assert get_shuffle_bytes(200) == get_shuffle_bytes(1)


def test_empty_input_returns_no_rows(spark):
    assert not remove_repeated_passages(make_corpus_df(spark, [])).collect()

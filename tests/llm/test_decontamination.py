"""Test the prefix-filtered decontamination join against a brute-force sliding-window search."""

import random
import re

from foldwise.llm import decontamination, drop_contaminated, find_contamination
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_intact,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string"
QUESTION = generate_text("question", 25)


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(docs, items, window):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    for doc_id, text, _ in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), sorted(matched_positions), sorted(
            matched_ids - {None}
        )


def test_matching_ignores_case_and_punctuation_and_handles_edge_cases(
    spark, either_path
):
    words = tokenize(QUESTION)
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (20, " ".join(words[5:16])),
        (3, "Two words"),
    ]
    items += [
        (4, "one"),
        (None, "nameless item here"),
        (5, None),
        (6, "?!"),
        (7, "again " * 12),
    ]
    docs = make_edge_case_rows() + [
        (1, f"{generate_text(1, 30)} {QUESTION} {generate_text(2, 30)}", "a"),
        (2, "--".join(words[:10]).replace("k", "K"), "a"),
        (3, " ".join(words[-10:]), "a"),
        (4, " ".join(words[:9] + ["break"] + words[10:19]), "a"),
        (5, " ".join(reversed(words)), "a"),
        (5, "TWO, words; a nameless item here", "a"),
    ]
    result_df = find_contamination(
        make_corpus_df(spark, docs), make_corpus_df(spark, items, ITEM_SCHEMA)
    )
    assert_same_rows(
        collect_sorted_rows(result_df), brute_force_contamination(docs, items, 10)
    )


def test_finds_all_matches_with_saturated_filter_and_frequent_shingles(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_WORDS", 1)
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(3, 30))) for _ in range(100)]
    docs = [(*row, "a") for row in enumerate(texts[20:])]
    items = list(enumerate(texts[:20]))
    result_df = find_contamination(
        make_corpus_df(spark, docs), make_corpus_df(spark, items, ITEM_SCHEMA), window=6
    )
    assert_same_rows(
        collect_sorted_rows(result_df), brute_force_contamination(docs, items, 6)
    )


def test_drops_only_contaminated_rows(spark):
    clean_rows = make_edge_case_rows()
    docs_df = make_corpus_df(
        spark, [*clean_rows, (9003, QUESTION, "a"), (None, QUESTION, "a")]
    )
    result_df = drop_contaminated(
        docs_df, make_corpus_df(spark, [(1, QUESTION)], ITEM_SCHEMA)
    )
    assert_same_rows(
        collect_sorted_rows(result_df.select("doc_id", "text", "source")), clean_rows
    )
    assert_extra_columns_intact(result_df)


def test_handles_empty_corpus_or_benchmark(spark):
    result_df = find_contamination(
        make_corpus_df(spark, [(1, "a b", "a")]), make_corpus_df(spark, [], ITEM_SCHEMA)
    )
    assert collect_sorted_rows(result_df) == [(1, 2, [], [])]
    assert not find_contamination(
        make_corpus_df(spark, []), make_corpus_df(spark, [(1, "a")], ITEM_SCHEMA)
    ).collect()

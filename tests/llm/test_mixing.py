"""Test source mixing against exact budget redistribution and the definition of fair queuing."""

from collections import Counter
from fractions import Fraction
from itertools import accumulate, cycle

import pytest

from foldwise.llm import mix_sources
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_intact,
    make_corpus_df,
    make_edge_case_rows,
    count_shuffled_documents,
)


def count_words(text):
    return len((text or "").encode().split())


def compute_exact_targets(docs):
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += count_words(text)
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets = {}
    while True:
        unit_share = (Fraction(3, 2) * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if unit_share * weights[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: float(unit_share * weight) for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def corpus():
    sources = ["hot"] * 6 + ["B", "a", "a", "￿", "\U0001f600", "\U0001f600", None, None]
    return [(i, "w " * (1 + i % 9), sources[i % len(sources)]) for i in range(700)]


def test_mix_follows_fair_queue_order_up_to_budget(spark, corpus, either_path):
    mix = mix_sources(make_corpus_df(spark, corpus), (5, 2, 1), 1.5, 2)
    mixed_df = mix.documents()
    targets = compute_exact_targets(corpus)
    queue = sorted(mixed_df.collect(), key=lambda row: row.mix_offset)
    *offsets, total = accumulate((count_words(row.text) for row in queue), initial=0)
    assert [row.mix_offset for row in queue] == offsets
    assert 0 <= sum(targets.values()) - total < 9

    words_by_source, finish_times = Counter(), []
    for row in queue:
        words_by_source[row.source] += count_words(row.text)
        finish_times.append(
            round(words_by_source[row.source] / targets[row.source], 12)
        )
    assert finish_times == sorted(finish_times)
    assert words_by_source == pytest.approx(targets, abs=18)
    for source in targets:
        entries = [(row.epoch, row.doc_id) for row in queue if row.source == source]
        assert sorted(entries) != entries == sorted(entries, key=lambda entry: entry[0])

    sample_counts = Counter(row.doc_id for row in queue)
    assert all(
        row.taken == sample_counts[row.doc_id] * row.size
        for row in mix.report().collect()
    )
    assert_extra_columns_intact(mixed_df, replaced=["epoch"])


def test_mix_with_edge_cases_has_exact_targets_and_ignores_input_order(spark, corpus):
    docs = corpus + make_edge_case_rows() + [(1, "", "empty")]
    mix = mix_sources(make_corpus_df(spark, docs), (5, 2, 1), 1.5, 2)
    report = mix.report().collect()
    sizes = Counter((doc_id, count_words(text)) for doc_id, text, _ in docs)
    assert Counter((row.doc_id, row.size) for row in report) == sizes
    assert {row.source: row.target for row in report} == pytest.approx(
        compute_exact_targets(docs)
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in report)
    n_mixed_words = sum(count_words(row.text) for row in mix.documents().collect())
    assert n_mixed_words == sum(row.taken for row in report)

    reordered_mix = mix_sources(
        make_corpus_df(spark, docs[::-1]).repartition(7), (5, 2, 1), 1.5, 2
    )
    assert Counter(reordered_mix.report().collect()) == Counter(report)


def test_deduplication_and_queue_join_share_one_shuffle(spark, corpus, size_limit):
    mix = mix_sources(make_corpus_df(spark, corpus[:1] + corpus), [1])
    size_limit(0)
    assert count_shuffled_documents(mix.documents()) == [len(corpus)]


def test_excludes_unlisted_sources_and_caps_targets_at_max_epochs(spark):
    docs_df = make_corpus_df(
        spark, [(1, "a b", "x"), (2, "c", None), (3, "d e f", "unnamed")]
    )
    report_df = mix_sources(
        docs_df, {"x": 1, None: 9}, budget_share=5, max_epochs=3
    ).report()
    assert collect_sorted_rows(report_df.select("doc_id", "target", "taken")) == [
        (1, 6, 6),
        (2, 3, 3),
        (3, 0, 0),
    ]


def test_handles_empty_input(spark):
    assert not mix_sources(make_corpus_df(spark, []), [1]).report().collect()

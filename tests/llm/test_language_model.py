"""Test the context-mixing model's probabilities, and the unigram baseline against its formula."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foldwise.llm import ContextMixingModel
from foldwise.llm.kernels import context_mixing
from foldwise.llm.kernels.context_mixing import Mixer, TextCoder, count_grams
from foldwise.llm.kernels.word_tallies import look_up_tokens
from foldwise.llm.unigram_baseline import UnigramModel
from tests.llm.corpora import (
    assert_extra_columns_intact,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def extract_ngrams(text):
    padded = b"\n" * 5 + b" ".join(tokenize(text)[:-1]) + b"\n"
    return [int.from_bytes(padded[i : i + 6], "big") for i in range(len(padded) - 5)]


def compute_code_lengths(spark, model, texts):
    docs_df = make_corpus_df(spark, [(0, text, "a") for text in texts])
    return [
        code for (code,) in docs_df.select(model.code_length(F.col("text"))).collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = [(i, f"{generate_text(i, 200)} first second third", "a") for i in range(150)]
    return ContextMixingModel.fit(make_corpus_df(spark, docs + make_edge_case_rows()))


def test_ngram_counts_are_exact_across_buffer_flushes(monkeypatch):
    monkeypatch.setattr(context_mixing, "_TEXT_BYTES_AT_ONCE", 200)
    monkeypatch.setattr(context_mixing, "_GRAMS_HELD", 700)
    texts = [text or "" for _, text, _ in make_edge_case_rows()]
    counts = Counter()
    for batch in count_grams([pa.record_batch({"text": list(map(str.encode, texts))})]):
        counts.update(dict(zip(*batch.to_pydict().values())))
    assert counts == Counter(ngram for text in texts for ngram in extract_ngrams(text))


@pytest.mark.parametrize("history", [b" the ", b"kalom", b"\xff\x00???"])
def test_next_byte_probabilities_sum_to_one(model, history):
    ngrams = int.from_bytes(history, "big") * 256 + np.arange(256)
    lengths = Mixer(model.table.value, model.parameters).code_lengths(ngrams)
    assert np.exp2(-lengths).sum() == pytest.approx(1, abs=1e-4)


def test_text_code_length_is_sum_of_byte_code_lengths(spark, model, monkeypatch):
    mixer = Mixer(model.table.value, model.parameters)
    texts = [row[1] for row in make_edge_case_rows()]
    expected = [
        mixer.code_lengths(np.array(extract_ngrams(text))).sum(dtype=float)
        for text in texts
    ]
    codes = compute_code_lengths(spark, model, texts)
    assert [code.bits for code in codes] == pytest.approx(expected)
    assert [code.n_bytes for code in codes] == [
        len(extract_ngrams(text)) for text in texts
    ]

    monkeypatch.setattr(context_mixing, "_MEMO_BITS", 4)
    coder = TextCoder(model.table, model.parameters)
    batches = [coder.measure(pa.array([(text or "").encode()])) for text in texts]
    assert [batch[0]["bits"].as_py() for batch in batches] == pytest.approx(expected)


def test_retains_bit_counts_for_all_training_contexts(spark):
    # Use synthetic text of random characters so that most contexts are rare.
    text = "".join(map(chr, random.Random(0).choices(range(33, 127), k=20_000)))
    ngrams = np.array(extract_ngrams(text))
    counts = Counter()
    nodes, bits = context_mixing._nodes_and_bits(ngrams)
    fitted_model = ContextMixingModel.fit(make_corpus_df(spark, [(1, text, "a")]))
    inputs, _ = Mixer(fitted_model.table.value, fitted_model.parameters)._inputs(
        ngrams, nodes
    )
    for order, log_odds in enumerate(inputs):
        keys = (
            (((ngrams >> 8) % 256**order + 256**order) * 256 + nodes).ravel().tolist()
        )
        counts.update(zip(keys, bits.ravel().tolist()))
        expected = np.log(
            [(counts[key, 1] + 0.1) / (counts[key, 0] + 0.1) for key in keys]
        )
        # Only the two lowest orders have counts large enough to be rounded.
        np.testing.assert_allclose(
            log_odds.ravel(), expected, atol=0.07 if order < 2 else 1e-5
        )


@pytest.mark.parametrize(("max_table_bytes", "limit"), [(0, 0), (20_000, 10**8)])
def test_scores_are_independent_of_broadcast_limit(
    spark, size_limit, max_table_bytes, limit
):
    size_limit(limit)
    train_df = make_corpus_df(spark, make_edge_case_rows())
    broadcast_model = ContextMixingModel.fit(train_df)
    split_model = ContextMixingModel.fit(train_df, max_table_bytes)
    table = split_model.table.value
    assert (
        table.contexts.nbytes + table.roots.nbytes + table.entries[1:].nbytes
        <= max_table_bytes
    )
    np.testing.assert_array_equal(split_model.parameters, broadcast_model.parameters)

    docs = make_edge_case_rows() + [
        (i, generate_text(i, 80) + " UNKNOWN", "a") for i in range(10)
    ]
    expected_col = broadcast_model.code_length(F.col("text"))
    scored_df = split_model.score(
        make_corpus_df(spark, docs).withColumn("expected", expected_col)
    )
    rows = scored_df.collect()
    assert len(rows) == len(docs)
    for row in rows:
        assert row.code.asDict() == pytest.approx(row.expected.asDict())
    assert_extra_columns_intact(scored_df)
    assert not split_model.score(make_corpus_df(spark, [])).collect()
    with pytest.raises(ValueError, match="use score"):
        split_model.code_length(F.col("text"))


def test_held_out_text_compresses_well_and_improves_with_trained_weights(spark, model):
    text = generate_text("held out", 2000)
    # Deliberately corrupt the text by shuffling its characters.
    scrambled = "".join(random.Random(0).sample(text, len(text)))
    texts = [text, scrambled, "first second third", "third second first"]
    natural, noise, in_order, backwards = compute_code_lengths(spark, model, texts)
    assert natural.bits / natural.n_bytes < 1.6 < 5 < noise.bits / noise.n_bytes
    assert in_order.bits < backwards.bits
    (untrained,) = compute_code_lengths(
        spark, replace(model, parameters=Mixer.initial_parameters()), [text]
    )
    assert natural.bits < untrained.bits


@pytest.mark.parametrize("limit", [0, 2000, 10**8])
def test_unigram_baseline_is_exact_at_any_broadcast_limit(spark, size_limit, limit):
    size_limit(limit)
    train_rows = make_edge_case_rows()
    docs = train_rows + [(i, generate_text(i, 80) + " UNKNOWN", "a") for i in range(10)]
    counts = Counter(token for _, text, _ in train_rows for token in tokenize(text))
    baseline = UnigramModel.fit(make_corpus_df(spark, train_rows))
    scored_df = baseline.score(
        make_corpus_df(spark, docs).withColumn("original", F.col("text"))
    )
    rows = scored_df.collect()
    assert (baseline.n_tokens, len(rows)) == (counts.total(), len(docs))
    for row in rows:
        token_counts = [counts[token] for token in tokenize(row.original)]
        log_normalizer = math.log10(baseline.n_tokens + len(counts) + 1)
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10(n + 1) - log_normalizer for n in token_counts), 1e-10
        )
    assert_extra_columns_intact(scored_df, replaced=["n_tokens"])


def test_hot_tokens_are_excluded_from_unsalted_join():
    texts = pa.array([f"known hot own{i}".encode() for i in range(20)])
    token_stats = look_up_tokens(
        texts, pa.table({"token": ["known", ""], "gain": [2.0, 1.0]})
    )
    assert token_stats.to_pylist() == [
        {
            "n_tokens": 4,
            "found": 2,
            "gain": 3.0,
            "sparse": [f"own{i}"],
            "crowded": ["hot"],
        }
        for i in range(20)
    ]


def test_handles_empty_training_set(spark):
    empty_df = make_corpus_df(spark, [])
    assert compute_code_lengths(
        spark, ContextMixingModel.fit(empty_df), ["ab", None]
    ) == [(24, 3), (8, 1)]
    baseline = UnigramModel.fit(empty_df)
    (row,) = baseline.score(make_corpus_df(spark, [(1, "a b", "a")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert not baseline.score(empty_df).collect()

"""Tests for token counting, using the tokenizers library as the reference."""

import os
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foldwise.llm import with_token_counts
from foldwise.llm.kernels.byte_pairs import count_bpe_tokens, make_token_counter
from foldwise.llm.token_counts import read_vocabulary
from tests.llm.corpora import (
    assert_extra_columns_intact,
    make_corpus_df,
    make_edge_case_rows,
)

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0　'sa1é文՘", "  ", "'ll", "<|endoftext|>", "<|end"]


@pytest.fixture(scope="module")
def vocabulary_file():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library_count(vocabulary_file):
    tokenizer = Tokenizer.from_file(str(vocabulary_file))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def own_count(vocabulary_file):
    return make_token_counter(*read_vocabulary(vocabulary_file))


def test_bpe_merges_lowest_rank_first_then_leftmost():
    assert count_bpe_tokens("abc", {"b c": 0, "a b": 1, "ab c": 2}) == 2
    assert count_bpe_tokens("aaa", {"a a": 0, "aa a": 1}) == 1
    assert count_bpe_tokens("aaa", {"a a": 0, "a aa": 1}) == 2
    assert count_bpe_tokens("", {}) == 0


@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6)).map("".join))
def test_counts_match_library_on_arbitrary_text(own_count, library_count, text):
    assert own_count(text) == library_count(text)


def test_counts_match_library_on_edge_cases(spark, vocabulary_file, library_count):
    docs = [*make_edge_case_rows(), (1, "a <|endoftext|> b<|endoftext|>", "a")]
    result_df = with_token_counts(make_corpus_df(spark, docs), vocabulary_file)
    assert [row.n_tokens for row in result_df.collect()] == [
        library_count(row[1]) for row in docs
    ]
    assert_extra_columns_intact(result_df, replaced=["n_tokens"])
    assert not with_token_counts(make_corpus_df(spark, []), vocabulary_file).collect()


def test_rejects_unsupported_tokenizer(vocabulary_file):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_vocabulary(vocabulary_file.with_name("word_bpe_49k.json"))

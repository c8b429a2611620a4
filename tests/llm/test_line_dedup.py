"""Test per-host removal of boilerplate lines."""

from itertools import compress

from foldwise.llm import remove_boilerplate_lines
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_intact,
    make_corpus_df,
    has_shuffle_or_join,
    make_edge_case_rows,
)


def brute_force_line_dedup(docs, max_ratio, min_pages):
    for doc_id, text, source in docs:
        pages = {page for _, page, host in docs if host == source and page}
        line_sets = [
            {line.strip(" \t\r\v\f") for line in page.split("\n")} - {""}
            for page in pages
        ]
        lines = text.split("\n") if text else []
        counts = [
            sum(line.strip(" \t\r\v\f") in line_set for line_set in line_sets)
            for line in lines
        ]
        content_lines = list(
            compress(
                lines, [n < min_pages or n / len(pages) <= max_ratio for n in counts]
            )
        )
        yield doc_id, text and "\n".join(content_lines), source, len(lines), len(
            lines
        ) - len(content_lines)


def test_removes_lines_exceeding_max_ratio_per_host(spark, either_path):
    docs = [
        (i, f"Menu\n\nbody {i}\n{'tie' if i < 5 else i}\n Menu\r", "a")
        for i in range(10)
    ]
    docs += [(i, f"body {i}\n{'Menu' if i < 23 else ''}", "b") for i in range(20, 30)]
    docs += [(i, "one page\nfetched often", "c") for i in range(30, 40)]
    docs += (
        [(None, f"Footer\n{i}", None) for i in range(5)]
        + [(1, "Footer", None)]
        + make_edge_case_rows()
    )
    cleaned_df = remove_boilerplate_lines(make_corpus_df(spark, docs), max_ratio=0.5)
    result = collect_sorted_rows(
        cleaned_df.select("doc_id", "text", "source", "n_lines", "n_dropped")
    )
    assert_same_rows(result, brute_force_line_dedup(docs, 0.5, 3))
    assert {
        (0, "\nbody 0\ntie", "a", 5, 2),
        (20, "body 20\nMenu", "b", 2, 0),
        (30, "one page\nfetched often", "c", 2, 0),
        (1, "", None, 1, 1),
        (9000, None, "odd", 0, 0),
    } <= set(result)
    assert_extra_columns_intact(cleaned_df)


def test_does_not_shuffle_text_when_many_pages_contain_boilerplate(spark, size_limit):
    size_limit(100)
    docs_df = make_corpus_df(spark, [(i, f"Menu\nbody {i}", "a") for i in range(1000)])
    cleaned_df = remove_boilerplate_lines(docs_df)
    assert not has_shuffle_or_join(cleaned_df)
    assert all(row.text == f"body {row.doc_id}" for row in cleaned_df.collect())


def test_corpus_without_boilerplate_is_unchanged(spark):
    cleaned_df = remove_boilerplate_lines(make_corpus_df(spark, make_edge_case_rows()))
    assert_same_rows(
        collect_sorted_rows(cleaned_df.select("doc_id", "text", "source")),
        make_edge_case_rows(),
    )


def test_handles_empty_input(spark):
    assert not remove_boilerplate_lines(make_corpus_df(spark, [])).collect()

"""Test the corpus reports and pipeline on the project's datasets and on edge cases."""

import html
import re
from collections import Counter
from statistics import correlation

import pytest

import corpus_pipeline
from foldwise.llm import queries, queries_sql
from foldwise.sources.datasets import read_dataset
from tests.comparing import assert_same_table, open_database, collect_sorted_rows
from tests.llm.corpora import (
    SCHEMA,
    assert_extra_columns_intact,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)

SQL = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_HITS,
    queries.boilerplate_free_texts: queries_sql.TEXTS_WITHOUT_BOILERPLATE,
    queries.repeated_passages: queries_sql.REPEATED_WORDS,
}

QUESTION = generate_text("question", 20)
CLEAN = range(60)
JUNK = range(100, 120)
COPIES = range(200, 204)
LEAKS = range(300, 302)


def write_corpus(spark, output_dir, docs, labels, items):
    docs_df = make_corpus_df(spark, docs, SCHEMA).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    make_corpus_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    make_corpus_df(spark, items, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write a synthetic corpus with boilerplate, junk, duplicates, contamination and edge cases."""
    docs = [(i, f"{generate_text(i, 60 + i)}\nThe footer.", f"s{i % 3}") for i in CLEAN]
    docs += [(i, generate_text(i, 70).upper().replace(" ", "$$$ "), "s0") for i in JUNK]
    docs += [(i, generate_text(7, 67) + " " * (i % 2), f"s{i % 2}") for i in COPIES]
    docs += [(i, f"{generate_text(i, 60)} {QUESTION}", f"s{i % 3}") for i in LEAKS]
    labels = [(i, int(i in CLEAN)) for i in (*CLEAN, *JUNK)]
    output_dir = tmp_path_factory.mktemp("planted")
    return write_corpus(
        spark,
        output_dir,
        docs + make_edge_case_rows(),
        labels,
        [(10, QUESTION), (9, QUESTION)],
    )


@pytest.mark.parametrize("folder", ["data_dir", "planted_dir"])
@pytest.mark.parametrize("query", SQL)
def test_report_matches_reference_sql(spark, request, query, folder):
    folder = request.getfixturevalue(folder)
    assert_same_table(
        query(spark, folder).toArrow(), open_database(folder).sql(SQL[query])
    )


def test_quality_predictions_are_accurate_on_held_out_labels(spark, data_dir):
    labels_df = read_dataset(spark, data_dir, "labels.parquet")
    held_out_df = queries.score_quality(spark, data_dir).filter("held_out")
    rows = held_out_df.join(labels_df, "doc_id").collect()
    assert sum(row.predicted == row.quality for row in rows) > 0.95 * len(rows) > 0


def test_exact_duplicates_share_component_id(spark, data_dir):
    docs_df = read_dataset(spark, data_dir, "documents.parquet")
    rows = (
        queries.group_near_duplicates(spark, data_dir).join(docs_df, "doc_id").collect()
    )
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in rows)
    assert len({(row.text, row.component_id) for row in rows}) == len(
        {row.text for row in rows}
    )


def test_flags_documents_exceeding_context_window(spark, planted_dir):
    rows = {
        row.doc_id: row[1:]
        for row in queries.token_counts(spark, planted_dir).collect()
    }
    assert (rows[9000], rows[9006]) == ((0, 0, False), (18_000, 3001, True))


def test_extracted_text_matches_article_blocks(spark, data_dir):
    pages_df = read_dataset(spark, data_dir, "pages.parquet")
    rows = (
        queries.extract_page_texts(spark, data_dir).join(pages_df, "page_id").collect()
    )
    assert len(rows) == pages_df.count()
    for row in rows:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert (row.text, row.n_chars) == (text, len(text))


def test_source_totals_are_within_one_document_of_target(spark, data_dir):
    rows = queries.source_mix(spark, data_dir).collect()
    source_totals = Counter()
    for row in rows:
        source_totals[row.source] += row.taken
    targets = {row.source: row.target for row in rows}
    assert source_totals == pytest.approx(targets, abs=max(row.size for row in rows))


def test_held_out_language_model_scores_correlate_with_baseline(spark, data_dir):
    rows = queries.language_model_scores(spark, data_dir).collect()
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    scores, base_scores = zip(
        *[(row.score, row.base_score) for row in rows if row.held_out]
    )
    assert max(scores) < 0 and correlation(scores, base_scores) > 0.95


def test_pipeline_applies_each_stage_and_reuses_checkpoints(
    spark, planted_dir, data_dir, tmp_path
):
    mixed_df = corpus_pipeline.run_pipeline(spark, planted_dir, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    docs_df = read_dataset(spark, planted_dir, "documents.parquet")
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    filtered, cleaned, deduplicated, decontaminated = (
        dict(df.filter("doc_id BETWEEN 0 AND 999").select("doc_id", "text").collect())
        for df in stage_dfs
    )
    assert filtered.keys() == {*CLEAN, *COPIES, *LEAKS}
    assert cleaned == {
        doc_id: text.removesuffix("\nThe footer.") for doc_id, text in filtered.items()
    }
    assert stage_dfs[1].filter("n_chars <> length(text)").isEmpty()
    assert deduplicated.keys() == {*CLEAN, *LEAKS}
    assert decontaminated.keys() == {*CLEAN}
    assert {row.text for row in mixed_df.collect()} <= {
        row.text for row in stage_dfs[-1].collect()
    }
    assert_extra_columns_intact(mixed_df, replaced=["epoch"])

    part_files = set(tmp_path.rglob("part-*"))
    assert collect_sorted_rows(
        corpus_pipeline.run_pipeline(spark, planted_dir, str(tmp_path))
    ) == collect_sorted_rows(mixed_df)
    assert set(tmp_path.rglob("part-*")) == part_files
    with pytest.raises(ValueError, match="another job"):
        corpus_pipeline.run_pipeline(spark, data_dir, str(tmp_path))


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert not corpus_pipeline.run_pipeline(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).collect()

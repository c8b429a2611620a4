"""Stored results, predictions and counts: repeated and interrupted writes do no harm."""

import json
import shutil
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from foldwise import BayesModel, Dataset, NaiveBayes
from foldwise.operators.encoding import BinnedEncoder, RawEncoder
from foldwise.operators.partitioning import run_concurrently
from foldwise.plans import incremental_counts
from foldwise.plans.incremental_counts import IncrementalCounts
from foldwise.plans.results import LatestResults
from foldwise.queries import bayes, logs, preparation, streams, tables
from foldwise.sources.files import describe_input
from foldwise.sources.results import RESULT_SCHEMA, read_results, write_results
from foldwise.sources.versioned import VersionedTable
from foldwise.streaming.job import StreamingJob
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    open_database,
    collect_sorted_rows,
)
from tests.test_queries_against_sql import SQL, run_queries_concurrently


def with_write_failure(rows):
    """The same table, except that writing it fails."""
    return rows.filter(F.assert_true(F.spark_partition_id() < 0, "stopped").isNull())


def test_any_tag_survives_the_csv(spark, tmp_path):
    tags = [
        "",
        " pad ",
        "a,b",
        '"',
        'x\\"y\\',
        "two\nlines",
        "cr\r\nlf",
        "\ttab",
        "#",
        "null",
        "é",
    ]
    rows = [(model, 1 / 3, 1e-9, 0.0, tag, tag) for model, tag in enumerate(tags)]
    results = spark.createDataFrame(rows, RESULT_SCHEMA)
    folder = str(tmp_path / "results.csv")
    write_results(results, folder)
    with pytest.raises(FileExistsError):
        write_results(results.limit(1), folder)
    assert collect_sorted_rows(read_results(spark, folder)) == collect_sorted_rows(
        results
    )


def test_a_stopped_write_leaves_the_earlier_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), "id long")
    assert table.latest().isEmpty()
    table.write(spark.range(1), 0)
    with pytest.raises(PySparkException, match="stopped"):
        table.write(with_write_failure(spark.range(5)), 1)
    assert collect_sorted_rows(table.latest()) == [(0,)]

    assert table.write(spark.range(1, 2), 1)
    assert not table.write(spark.range(9), 1)
    assert (
        collect_sorted_rows(table.latest()),
        collect_sorted_rows(table.everything()),
    ) == ([(1,)], [(0,), (1,)])


def test_compaction_keeps_every_row_once_and_frees_the_merged_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), "id long")
    assert table.compact() == []
    for version in range(3):
        table.write(spark.range(4 * version, 4 * version + 4), version)
    with pytest.raises(PySparkException, match="stopped"):
        with_write_failure(spark.range(5)).write.parquet(
            str(tmp_path / "table" / "through-00000001")
        )
    assert collect_sorted_rows(table.everything()) == collect_sorted_rows(
        spark.range(12)
    )

    n_files = len(table.everything().inputFiles())
    spare = table.compact()
    assert len(spare) == 2 and table.compact() == spare
    assert len(table.everything().inputFiles()) < n_files
    assert collect_sorted_rows(table.everything()) == collect_sorted_rows(
        spark.range(12)
    )

    for folder in spare:
        shutil.rmtree(folder)
    table.write(spark.range(12, 16), table.next_version())
    assert len(table.compact("id")) == 1
    assert collect_sorted_rows(table.everything()) == collect_sorted_rows(
        spark.range(16)
    )


@pytest.mark.parametrize("order", [(1, 2, 1, 2), (2, 1)])
def test_the_latest_run_replaces_all_rows_of_an_earlier_one(spark, tmp_path, order):
    models = {1: [-1, 0, 1], 2: [-1]}
    schema = f"{RESULT_SCHEMA}, run_id long, submitted_at timestamp"
    latest = LatestResults(spark, str(tmp_path))
    for run in order:
        submitted = datetime(2025, 1, run)
        rows = [
            (model, 0.5, 0.5, 0.0, "aode", "toy", run, submitted)
            for model in models[run]
        ]
        latest.merge(spark.createDataFrame(rows, schema))
    assert collect_sorted_rows(latest.read().select("run_id", "model")) == [(2, -1)]
    assert len(list(tmp_path.iterdir())) == order.index(2) + 1


def test_counts_take_each_row_once_through_overlaps_and_stops(
    spark, tmp_path, monkeypatch
):
    def rows(*content):
        return spark.createDataFrame(content, "id int, x double, y string")

    folder = str(tmp_path / "model")
    history = rows((1, 1.0, "a"), (2, 1.0, "a"))
    model = IncrementalCounts.open_or_create(Dataset.of(history, "id"), folder)
    feed = rows((1, 5.0, "a"), (1, 5.0, "a"), (3, 0.0, "b"), (4, None, "a"))
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="stopped"
    ):
        patch.setattr(
            incremental_counts,
            "add_counts",
            lambda stored, added: with_write_failure(stored),
        )
        model.merge(feed)
    assert collect_sorted_rows(model.read()) == [("x", "1", "a", 2, 0, 2)]

    reopened = IncrementalCounts(spark, folder)
    assert [reopened.merge(feed), reopened.merge(feed)] == [2, 0]
    assert collect_sorted_rows(reopened.read()) == [
        ("x", "0", "b", 0, 1, 1),
        ("x", "1", "a", 2, 1, 3),
    ]
    assert reopened.merge(feed.unionByName(rows((5, 0.0, "b")))) == 1
    assert collect_sorted_rows(reopened.read()) == [
        ("x", "0", "b", 1, 1, 2),
        ("x", "1", "a", 3, 0, 3),
    ]


@pytest.mark.parametrize(
    "job",
    [
        logs.union_predictions,
        logs.merge_latest_results,
        bayes.merge_model_counts,
        streams.stream_model_counts,
    ],
)
def test_a_finished_job_that_is_started_again_stores_nothing(
    spark, awkward_dir, tmp_path, job
):
    folder = str(tmp_path / "job")
    result = collect_sorted_rows(job(spark, awkward_dir, folder))
    stored = set(tmp_path.rglob("part-*"))
    assert collect_sorted_rows(job(spark, awkward_dir, folder)) == result
    assert set(tmp_path.rglob("part-*")) == stored


def test_streams_that_were_stopped_after_a_delivery_end_as_if_undisturbed(
    spark, awkward_dir, data_dir, tmp_path, monkeypatch
):
    queries = [query for query in SQL if query.__module__ == streams.__name__]
    jobs = [
        partial(query, output_dir=str(tmp_path / query.__name__)) for query in queries
    ]
    catch_up = StreamingJob.catch_up

    def catch_up_and_stop(job, stream):
        catch_up(job, stream)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(StreamingJob, "catch_up", catch_up_and_stop)
        stopped = run_queries_concurrently(spark, awkward_dir, jobs)
    assert [type(future.exception()) for future in stopped.values()] == [
        InterruptedError
    ] * 4

    monkeypatch.setattr(NaiveBayes, "fit", None)
    for future in run_queries_concurrently(spark, data_dir, jobs).values():
        assert "another job" in str(future.exception())
    for job, future in run_queries_concurrently(spark, awkward_dir, jobs).items():
        assert_same_table(
            future.result(), open_database(awkward_dir).sql(SQL[job.func])
        )


def test_an_input_is_known_by_its_files_or_else_by_its_rows(spark, tmp_path):
    descriptions = [describe_input(spark.range(n)) for n in (3, 3, 4)]
    for _ in range(2):
        spark.range(3).write.mode("append").parquet(str(tmp_path))
        descriptions += [
            describe_input(spark.read.parquet(str(tmp_path))) for _ in range(2)
        ]
    assert list(map(descriptions.index, descriptions)) == [0, 0, 2, 3, 3, 5, 5]


def test_the_stored_bayesian_models_classify_as_the_fitted_ones(
    spark, awkward_dir, tmp_path
):
    def compare(query):
        classified = query(spark, awkward_dir, str(tmp_path / query.__name__))
        model = BayesModel.load(spark, str(tmp_path / query.__name__))
        rows = tables.specimens(spark, awkward_dir).complete().rows
        again = model.transform(rows, ["specimen_id", "species"]).select(
            *classified.columns
        )
        assert_same_rows(collect_sorted_rows(again), collect_sorted_rows(classified))

    queries = bayes.naive_bayes, bayes.kdb, bayes.aode, bayes.a2de, bayes.selective_a2de
    run_concurrently(
        spark, [partial(compare, query) for query in (*queries, bayes.random_kdb)]
    )


def test_binned_instances_come_with_their_encoder_and_quarantine(
    spark, awkward_dir, tmp_path
):
    data = tables.inspections(spark, awkward_dir)
    instances = collect_sorted_rows(
        preparation.preprocess_binned(spark, awkward_dir, str(tmp_path))
    )
    encoder = BinnedEncoder.load(spark, str(tmp_path / "encoder"))
    assert (
        collect_sorted_rows(encoder.transform(data.usable().rows, ["inspection_id"]))
        == instances
    )

    n_rejected = json.loads((tmp_path / "report.json").read_text())["n_rejected"]
    assert n_rejected == spark.read.parquet(str(tmp_path / "quarantine")).count()
    assert n_rejected == data.rows.count() - len(instances) > 0


def test_raw_instances_come_with_a_record_of_their_categories(
    spark, awkward_dir, tmp_path
):
    folder = str(tmp_path / "encoder")
    rows = tables.inspections(spark, awkward_dir).usable().rows
    instances = collect_sorted_rows(
        preparation.preprocess_raw(spark, awkward_dir, folder)
    )
    encoder = RawEncoder.load(spark, folder)
    assert collect_sorted_rows(encoder.transform(rows, ["inspection_id"])) == instances
    assert set(encoder.categories["load_step"]) == {
        row.load_step for row in rows.collect()
    }

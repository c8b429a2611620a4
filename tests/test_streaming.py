"""Tests for streaming jobs with late data, duplicate deliveries and crashes before commit."""

from datetime import date, datetime, timezone
from unittest.mock import Mock

import pytest

from foldwise import Dataset, Forest, NaiveBayes
from foldwise.learners.forest import NODE_SCHEMA
from foldwise.operators.dataset import ColumnRoles
from foldwise.operators.prediction_log import summarize_models
from foldwise.queries import tables
from foldwise.sources.datasets import EVALUATION_SCHEMA
from foldwise.streaming.job import read_file_stream
from foldwise.streaming.scoring import DailyErrorStream, PredictionStream
from foldwise.streaming.summary import SummaryStream
from foldwise.streaming.training import CountStream
from tests.comparing import assert_same_rows, collect_sorted_rows

ROLES = ColumnRoles(key="id", label="y", continuous=[], categorical=["x"])


class StreamingJobHarness:
    """Deliver rows to a streaming job, recreating the job each time to simulate a restart."""

    def __init__(self, spark, tmp_path, schema, job_factory):
        self.spark, self.schema = spark, schema
        self.inbox = str(tmp_path / "inbox")
        self.folder = tmp_path / "job"
        self.open_job = lambda: job_factory(str(self.folder))

    def deliver(self, *rows):
        self.spark.createDataFrame(rows, self.schema).write.mode("append").parquet(
            self.inbox
        )
        return self.resume()

    def resume(self):
        job = self.open_job()
        job.catch_up(read_file_stream(self.spark, self.inbox, self.schema))
        return collect_sorted_rows(job.read())

    def undo_commit(self, batch_id, table_finished):
        """Simulate a crash before a micro-batch commits, during or after its table write."""
        for filename in (str(batch_id), f".{batch_id}.crc"):
            (self.folder / "_checkpoint" / "commits" / filename).unlink()
        if not table_finished:
            (self.folder / f"version-{batch_id:08d}" / "_SUCCESS").unlink()


@pytest.mark.parametrize("table_finished", [True, False])
def test_each_row_is_predicted_exactly_once(spark, tmp_path, table_finished):
    train_df = spark.createDataFrame(
        [("a", "p"), ("a", "p"), ("b", "q")], "x string, y string"
    )
    model = NaiveBayes().fit(Dataset.of(train_df))
    key_schema = spark.range(0).schema
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        "id long, x string",
        lambda path: PredictionStream(spark, path, model, key_schema),
    )
    harness.deliver((1, "a"), (1, "a"))
    harness.deliver((1, "a"), (2, "b"))
    harness.undo_commit(1, table_finished)
    harness.resume()
    assert len(harness.open_job().compact()) == 1
    predictions = harness.deliver((2, "b"), (3, None))
    assert [row[:3] for row in predictions] == [(1, 1, "p"), (2, 1, "q"), (3, 0, "p")]


def test_model_is_broadcast_once_and_state_holds_only_keys(
    spark, tmp_path, monkeypatch
):
    train_df = spark.createDataFrame([("a", "p"), ("b", "q")], "x string, y string")
    model = NaiveBayes().fit(Dataset.of(train_df))
    key_schema = spark.range(0).schema
    broadcast_spy = Mock(wraps=spark.sparkContext.broadcast)
    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        "id long, x string",
        lambda path: PredictionStream(spark, path, model, key_schema),
    )
    harness.deliver((1, "a"))
    harness.deliver((1, "a"), (2, "b"))
    state_df = spark.read.format("statestore").load(str(harness.folder / "_checkpoint"))
    assert (
        broadcast_spy.call_count,
        collect_sorted_rows(state_df.select("key.*")),
    ) == (1, [(1,), (2,)])


def test_late_prediction_moves_error_from_variance_to_bias(spark, tmp_path):
    schema = "run_id long, instance_id long, model int, repeat_no int, label double, prediction int"
    harness = StreamingJobHarness(
        spark, tmp_path, schema, lambda path: SummaryStream(spark, path)
    )
    initial_rows = [(1, 7, -1, 0, 0.0, 0), (1, 7, -1, 1, 0.0, 1)]
    assert harness.deliver(*initial_rows) == [(1, -1, 1, 0.5, 0.0, 0.5)]
    updated_summary = harness.deliver(initial_rows[0], (1, 7, -1, 2, 0.0, 1))
    assert_same_rows(updated_summary, [(1, -1, 1, 2 / 3, 2 / 3, 0.0)])

    harness.undo_commit(1, table_finished=False)
    assert harness.resume() == updated_summary
    assert harness.deliver(*initial_rows) == updated_summary


def test_only_out_of_range_repeats_need_extra_state(spark, tmp_path):
    schema = "run_id long, instance_id long, model int, repeat_no int, label double, prediction int"
    harness = StreamingJobHarness(
        spark, tmp_path, schema, lambda path: SummaryStream(spark, path)
    )
    log_rows = []
    for repeats in [(0, 0, 9, 10, 10), (0, 1, 1, 10), (-1, 9, 9)]:
        rows = [
            (1, 7, -1, repeat, float(repeat != 1), repeat % 2) for repeat in repeats
        ]
        log_rows += rows
        expected = collect_sorted_rows(
            summarize_models(spark.createDataFrame(log_rows, schema))
        )
        assert_same_rows(harness.deliver(*rows), expected)

    reader = spark.read.format("statestore")
    checkpoint_dir = str(harness.folder / "_checkpoint")
    assert sorted(
        reader.load(checkpoint_dir, operatorId=i).count() for i in (0, 1)
    ) == [1, 2]


def test_streaming_summary_matches_batch_across_micro_batches(
    spark, awkward_dir, tmp_path
):
    log_df = tables.prediction_log(spark, awkward_dir)
    input_dir = str(tmp_path / "inbox")
    log_df.repartition(4).write.parquet(input_dir)
    job = SummaryStream(spark, str(tmp_path / "job"))
    assert job.read().isEmpty()

    stream_df = read_file_stream(spark, input_dir, EVALUATION_SCHEMA, max_files=1)
    query = job.start(stream_df, processingTime="0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert len(list((tmp_path / "job").glob("version-*"))) == 4
    assert_same_rows(
        collect_sorted_rows(job.read()), collect_sorted_rows(summarize_models(log_df))
    )


def test_late_rows_update_daily_utc_aggregates(spark, tmp_path):
    leaf_df = spark.createDataFrame([(1, 0, 0, *[None] * 5, [2.0, 1.0])], NODE_SCHEMA)
    forest = Forest(leaf_df, ["p", "q"])
    schema = "id long, seen timestamp, x string, y string"
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        schema,
        lambda path: DailyErrorStream(spark, path, forest, ROLES, "seen"),
    )
    jan_1, jan_9 = (
        datetime(2026, 1, day, 23, 59, tzinfo=timezone.utc) for day in (1, 9)
    )

    harness.deliver((1, jan_1, "a", "p"), (2, jan_9, "a", None), (3, None, "a", "q"))
    daily_counts = harness.deliver(
        (1, jan_1, "a", "p"), (4, jan_1, "a", "new"), (5, jan_1, None, "q")
    )
    assert sorted(daily_counts) == [
        (date(2026, 1, 1), 2, 2, 1),
        (date(2026, 1, 9), 1, 0, 0),
    ]


def test_count_stream_adds_new_values_without_double_counting_on_restart(
    spark, tmp_path
):
    schema = "id long, x string, y string"
    harness = StreamingJobHarness(
        spark, tmp_path, schema, lambda path: CountStream(spark, path, ROLES)
    )
    assert harness.deliver((1, "a", "p"), (2, None, "p")) == [("x", "a", "p", 1, 1.0)]
    harness.deliver((3, "a", "p"), (4, "b", "q"))
    harness.undo_commit(1, table_finished=True)
    assert_same_rows(
        harness.resume(), [("x", "a", "p", 2, 3 / 4), ("x", "b", "q", 1, 2 / 3)]
    )

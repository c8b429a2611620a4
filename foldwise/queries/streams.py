"""Streaming jobs, backfilled by replaying the stored tables in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.queries import tables
from foldwise.queries.bayes import load_or_fit_inspection_model
from foldwise.sources.files import join_path
from foldwise.sources.workspace import new_scratch_path
from foldwise.streaming.replay import replay
from foldwise.streaming.scoring import DailyErrorStream, PredictionStream
from foldwise.streaming.summary import SummaryStream
from foldwise.streaming.training import CountStream


def stream_bayes_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each new inspection exactly once with a saved model fitted on historical data."""
    output_path = output_dir or new_scratch_path(spark, "classified")
    model = load_or_fit_inspection_model(spark, data_dir, output_path)
    feed_df = tables.inspection_feed(spark, data_dir).rows
    passthrough_schema = feed_df.select("inspection_id", "inspected_at").schema
    job = PredictionStream(
        spark, join_path(output_path, "predictions"), model, passthrough_schema
    )
    return replay(job, feed_df, "sent_at")


def stream_forest_daily_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the saved forest's errors per inspection day, handling late and duplicate rows."""
    output_path = output_dir or new_scratch_path(spark, "daily-error")
    feed = tables.inspection_feed(spark, data_dir)
    forest = tables.saved_forest(spark, data_dir)
    job = DailyErrorStream(
        spark, output_path, forest, feed.roles, event_time="inspected_at"
    )
    return replay(job, feed.rows, "sent_at")


def stream_model_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update naive Bayes counts and probabilities as specimens are collected."""
    dataset = tables.specimens(spark, data_dir)
    job = CountStream(
        spark, output_dir or new_scratch_path(spark, "counts"), dataset.roles
    )
    return replay(job, dataset.rows, "collected_on").withColumnRenamed(
        "label", "species"
    )


def stream_model_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each run's error, bias and variance as its predictions arrive."""
    job = SummaryStream(spark, output_dir or new_scratch_path(spark, "summary"))
    return replay(job, tables.prediction_log(spark, data_dir), "scored_at")

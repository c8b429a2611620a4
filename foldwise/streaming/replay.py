"""Backfilling a streaming job from a stored table."""

from pyspark.sql import DataFrame

from foldwise.operators.partitioning import slice_by_time
from foldwise.sources.files import (
    claim_folder,
    describe_input,
    join_path,
    literal_path,
    write_once,
)
from foldwise.streaming.job import StreamingJob, read_file_stream


def replay(
    job: StreamingJob, df: DataFrame, time_col: str, n_batches: int = 3
) -> DataFrame:
    """Replay a table through a job in batches ordered by ``time_col``, and return the result.

    After each batch, the job processes the available data and stops, like a scheduled run. The
    batches are stored in its folder, so an interrupted replay resumes where it left off. Reusing
    the folder with a different table raises ``ValueError``.
    """
    spark = df.sparkSession
    input_path = join_path(job.folder, "inbox")
    claim_folder(
        spark, input_path, repr((describe_input(df), df.columns, time_col, n_batches))
    )
    batch_glob = join_path(literal_path(input_path), "delivery-*")
    for index, batch_df in enumerate(slice_by_time(df, time_col, n_batches), start=1):
        is_new = write_once(
            spark, join_path(input_path, f"delivery-{index}"), batch_df.write.parquet
        )
        # When resuming, do not run the job while a later batch may still be partially written.
        if is_new or index == n_batches:
            job.catch_up(read_file_stream(spark, batch_glob, df.schema))
    return job.read()

"""Base class and helpers for streaming jobs that write each micro-batch to a table exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from foldwise.sources.files import join_path
from foldwise.sources.versioned import VersionedTable

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType | str, max_files: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in ``path``, at most ``max_files`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(path)
    )


class StreamingJob(ABC):
    """Writes a stream to a versioned table, one version per micro-batch.

    The table and the stream's checkpoint share ``folder``. Spark replays the last micro-batch
    on restart and committed versions are never rewritten, so no row is lost or duplicated.
    No watermark is set because late rows must not be dropped; state is therefore stored in
    RocksDB rather than on the heap, unless the session configures its own state store provider.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.folder = folder
        self._table = VersionedTable(spark, folder, schema)

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self._changes(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", join_path(self.folder, "_checkpoint"))
            .foreachBatch(self._store)
        )
        with _default_state_settings(stream.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last committed micro-batch."""

    @abstractmethod
    def _changes(self, stream: DataFrame) -> DataFrame:
        """Apply the stateful transformations that emit each micro-batch's updates."""

    @abstractmethod
    def _next_version(self, batch_df: DataFrame, previous_df: DataFrame) -> DataFrame:
        """Build the next version from a :meth:`_changes` micro-batch and the previous version."""

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._table.has(batch_id):
            # The stream's state advances only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            previous_df = self._table.read([batch_id - 1] if batch_id else [])
            self._table.write(self._next_version(batch_df, previous_df), batch_id)


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs that a stream locks in on its first start."""
    defaults = {
        _STATE_STORE_SETTING: _ROCKSDB,
        _PARTITIONS_SETTING: spark.sparkContext.defaultParallelism,
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

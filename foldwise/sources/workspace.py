"""Intermediate results, checkpointed to shared storage so that they survive executor loss."""

import gc
import re
import time
import uuid
from dataclasses import dataclass, field
from typing import Any

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from foldwise.functions.columns import column
from foldwise.sources.files import has_entries, join_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
CLEANER_SETTING = "spark.cleaner.referenceTracking.cleanCheckpoints"

# Maximum size of a table that is broadcast, collected or ranked in a single task.
SMALL_TABLE_SETTING = "spark.foldwise.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 128 * 1024 * 1024

# Building a broadcast keeps several copies in memory, and a plan may have several broadcasts.
_HEAP_PER_TABLE_BYTE = 32

_SLOT_BYTES = 8


@dataclass(frozen=True)
class MeasuredTable:
    """A materialized table with its uncompressed size and any metrics observed while writing it."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    figures: dict[str, Any] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to process on a single node."""
        return self.n_bytes <= get_small_table_threshold(self.rows.sparkSession)


def get_small_table_threshold(spark: SparkSession) -> int:
    """Return the session's size limit, in bytes, for processing a table on a single node.

    Unless configured explicitly, it is capped by the driver heap, where broadcasts are built.
    """
    configured_bytes = spark.conf.get(SMALL_TABLE_SETTING, None)
    if configured_bytes is not None:
        return int(configured_bytes)
    max_heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    return min(DEFAULT_SMALL_TABLE_BYTES, max_heap_bytes // _HEAP_PER_TABLE_BYTE)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes, which must be configured except in local mode.

    Local sessions fall back to their scratch folder, which Spark removes when the session ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(SparkFiles.getRootDirectory())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return join_path(
        get_shared_folder(spark), "foldwise", f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and store it as a reliable checkpoint."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def release_checkpoints(spark: SparkSession, timeout_seconds: float = 10.0) -> None:
    """Wait up to ``timeout_seconds`` for Spark's cleaner, if enabled, to delete unused checkpoints.

    The cleaner only runs after garbage collection, so force it here for jobs about to exit.
    """
    folder = spark.sparkContext.getCheckpointDir()
    deadline = time.monotonic() + timeout_seconds
    if folder and spark.sparkContext.getConf().get(CLEANER_SETTING) == "true":
        while has_entries(spark, folder, "rdd-*") and time.monotonic() < deadline:
            gc.collect()
            spark._jvm.System.gc()
            time.sleep(0.5)


def measure(rows: DataFrame, **metrics: Column) -> MeasuredTable:
    """Materialize a DataFrame, computing its size and aggregate ``metrics`` in the same job."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation,
            F.count("*").alias("n_rows"),
            F.sum(row_bytes(rows)).alias("n_bytes"),
            *[aggregate.alias(name) for name, aggregate in metrics.items()],
        )
    )
    stats = observation.get
    return MeasuredTable(
        materialized_df, stats.pop("n_rows"), stats.pop("n_bytes") or 0, stats
    )


def row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's uncompressed size. Supports numbers, strings, arrays and structs."""
    return sum(_value_bytes(column(f.name), f.dataType) for f in rows.schema)


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(_value_bytes(value[f.name], f.dataType) for f in data_type)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = F.array_size(value) * _SLOT_BYTES
    elif isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value, F.lit(0), lambda acc, x: acc + _value_bytes(x, data_type.elementType)
        )
    else:
        return F.lit(_SLOT_BYTES)
    return F.coalesce(payload_bytes, F.lit(0)) + _SLOT_BYTES

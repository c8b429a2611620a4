"""File and folder utilities for any file system that Spark supports.

A folder is *committed* once it contains Spark's ``_SUCCESS`` marker, which is always written last.
This module never deletes or overwrites: an interrupted job's output is moved to a hidden folder.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SUCCESS_MARKER = "_SUCCESS"

_log = logging.getLogger(__name__)


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto a folder or URI."""
    return "/".join([folder.rstrip("/"), *parts])


def literal_path(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def has_entries(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any direct child of the folder matches a glob pattern."""
    file_system, glob_path = _resolve_hadoop_path(
        spark, join_path(literal_path(folder), pattern)
    )
    return len(file_system.globStatus(glob_path)) > 0


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a ``_SUCCESS`` marker."""
    return exists(spark, join_path(folder, _SUCCESS_MARKER))


def list_committed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's committed direct subfolders. The folder need not exist."""
    file_system, pattern = _resolve_hadoop_path(
        spark, join_path(literal_path(folder), "*", _SUCCESS_MARKER)
    )
    return [
        status.getPath().getParent().getName()
        for status in file_system.globStatus(pattern)
    ]


@contextmanager
def creating(spark: SparkSession, folder: str) -> Iterator[None]:
    """Check that the folder does not exist, then commit it if the block succeeds."""
    require_absent(spark, folder)
    yield
    file_system, marker = _resolve_hadoop_path(
        spark, join_path(folder, _SUCCESS_MARKER)
    )
    file_system.createNewFile(marker)


def write_once(spark: SparkSession, folder: str, write: Callable[[str], Any]) -> bool:
    """Call ``write(folder)`` unless the folder is already committed. Return whether it wrote.

    This makes restarts idempotent: a committed folder is skipped, an incomplete one is rewritten.
    """
    if is_committed(spark, folder):
        return False
    if exists(spark, folder):
        _back_up_incomplete_output(spark, folder)
    with creating(spark, folder):
        write(folder)
    return True


def claim_folder(spark: SparkSession, folder: str, owner: str) -> None:
    """Record a resumable job as the folder's owner; raise ``ValueError`` if another job owns it."""
    owner_folder = join_path(folder, "_owner")
    owner_file = join_path(owner_folder, "owner.json")
    write_once(spark, owner_folder, lambda _: write_json(spark, owner_file, owner))
    stored_owner = read_json(spark, owner_file)
    if stored_owner != owner:
        raise ValueError(f"{folder} holds the work of another job: {stored_owner}")


def describe_input(rows: DataFrame) -> str:
    """Hash the input files' paths, sizes and modification times, or the rows if not file-backed."""
    if files := rows.inputFiles():
        source_df = rows.sparkSession.read.format("binaryFile").load(
            list(map(_uri_to_path, files))
        )
        digest = F.xxhash64("path", "length", "modificationTime")
    else:
        source_df = rows
        digest = F.xxhash64(F.to_json(F.struct("*"), {"timeZone": "UTC"}))
    (checksum,) = source_df.agg(F.sum(digest.cast("decimal(38)"))).first()
    return f"{int(checksum or 0) % 2**64:016x}"


def read_table(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table with an explicit schema, avoiding a schema inference job."""
    return spark.read.schema(schema).parquet(literal_path(folder))


def write_table(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Write rows as a new Parquet table and return the stored table."""
    rows.write.parquet(folder, partitionBy=partition_by)
    return read_table(rows.sparkSession, folder, rows.schema)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(content).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by :func:`write_json`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def _uri_to_path(uri: str) -> str:
    return literal_path(unquote(uri))


def _back_up_incomplete_output(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    parent = file_system.makeQualified(hadoop_path).getParent().toString()
    backup_path = join_path(
        parent, f".unfinished-{uuid.uuid4().hex[:8]}-{hadoop_path.getName()}"
    )
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, backup_path)[1]):
        raise OSError(f"cannot set the unfinished folder {folder} aside")
    _log.warning(
        "%s was left unfinished; its content is kept in %s", folder, backup_path
    )


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, which PySpark does not wrap."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

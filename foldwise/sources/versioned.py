"""A versioned Parquet table that stores each version in a numbered folder."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldwise.sources.files import (
    list_committed_subfolders,
    is_committed,
    join_path,
    literal_path,
    write_once,
)

_PREFIX = "version-"
_MERGED_PREFIX = "through-"


@dataclass(frozen=True)
class VersionedTable:
    """A table of immutable versions, visible only once committed so interrupted writes are safe.

    Use :meth:`latest` if each version is a full snapshot. For append-only tables, use
    :meth:`everything` and optionally :meth:`compact`. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str

    def versions(self) -> list[int]:
        """List the committed versions, oldest first."""
        return self._finished(_PREFIX)

    def has(self, version: int) -> bool:
        """Return whether a version is committed, without listing the other versions."""
        return is_committed(self.spark, self._path(version))

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return max(self.versions(), default=-1) + 1

    def write(self, df: DataFrame, version: int) -> bool:
        """Write ``df`` as a version unless it is already committed. Return whether it wrote."""
        return write_once(self.spark, self._path(version), df.write.parquet)

    def read(self, versions: list[int]) -> DataFrame:
        """Read the given versions. An empty list gives an empty DataFrame."""
        return self._read_folders(map(self._path, versions))

    def latest(self) -> DataFrame:
        """Read the latest committed version."""
        return self.read(self.versions()[-1:])

    def everything(self) -> DataFrame:
        """Read all committed versions, whether compacted or not."""
        compacted = self._finished(_MERGED_PREFIX)
        folders = [self._path(end_version, _MERGED_PREFIX) for end_version in compacted]
        return self._read_folders(
            [*folders, *map(self._path, self._versions_after(compacted))]
        )

    def compact(self, *cluster_by: str) -> list[str]:
        """Compact the versions appended since the last call into one folder of well-sized files.

        Each row is rewritten only once, and an interrupted compaction has no effect. The latest
        version is excluded because writers resume from it. With ``cluster_by``, each file covers a
        narrow range of those columns, so filters on them can skip most files.

        Returns the superseded folders, which can be deleted once in-flight reads have finished.
        """
        pending = self._versions_after(self._finished(_MERGED_PREFIX))[:-1]
        if pending:
            pending_df = self.read(pending)
            output_df = (
                pending_df.sort(*cluster_by)
                if cluster_by
                else pending_df.hint("rebalance")
            )
            write_once(
                self.spark,
                self._path(pending[-1], _MERGED_PREFIX),
                output_df.write.parquet,
            )
        last_compacted = max(self._finished(_MERGED_PREFIX), default=-1)
        return [
            self._path(version)
            for version in self.versions()
            if version <= last_compacted
        ]

    def _finished(self, prefix: str) -> list[int]:
        names = list_committed_subfolders(self.spark, self.folder)
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def _versions_after(self, compacted: list[int]) -> list[int]:
        last_compacted = max(compacted, default=-1)
        return [version for version in self.versions() if version > last_compacted]

    def _read_folders(self, folders: Iterable[str]) -> DataFrame:
        paths = list(map(literal_path, folders))
        df = self.spark.read.schema(self.schema).parquet(*paths)
        # An always-false filter lets Catalyst prune joins and unions involving the empty table.
        return df if paths else df.filter("false")

    def _path(self, version: int, prefix: str = _PREFIX) -> str:
        return join_path(self.folder, f"{prefix}{version:08d}")

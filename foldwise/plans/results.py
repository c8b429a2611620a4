"""Summarize logged runs for publishing and maintain a table of the latest results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.comparison import get_latest_runs
from foldwise.operators.prediction_log import MODEL_KEY, summarize_models
from foldwise.sources.results import tag_results
from foldwise.sources.versioned import VersionedTable
from foldwise.sources.workspace import materialize

_LATEST_SCHEMA = (
    "algorithm string, database string, model int, run_id bigint, "
    "error double, bias double, variance double, submitted_at timestamp"
)


def summarize_runs(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return per-model metrics for the given ``runs``, tagged with algorithm and database."""
    summary = summarize_models(log).join(runs, "run_id")
    return tag_results(summary, F.col("algorithm"), F.col("file_name"))


class LatestResults:
    """A persisted table of the latest run's results for each algorithm and database."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(spark, folder, _LATEST_SCHEMA)

    def read(self) -> DataFrame:
        """Return the latest committed version of the table."""
        return self._table.latest()

    def merge(self, results: DataFrame) -> None:
        """Upsert :func:`summarize_runs` output. A newer run replaces all rows of an older one.

        Batches may arrive out of order. Merging a run again updates its metrics, and the write is
        skipped if a batch changes nothing.
        """
        existing = self.read()
        batch = results.select(*existing.columns)
        candidates = batch.unionByName(
            existing.join(batch, list(MODEL_KEY), "left_anti")
        )
        merged = materialize(get_latest_runs(candidates, ["algorithm", "database"]))
        if not merged.subtract(existing).isEmpty():
            self._table.write(merged, self._table.next_version())

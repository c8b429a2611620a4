"""A persisted naive Bayes model that is updated incrementally, without rescanning old rows.

Counts are keyed by string value rather than encoded index, so new values and classes just add rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import cast_to_string
from foldwise.operators.counting import TextTrainingSet, contingency_table
from foldwise.operators.dataset import Dataset, ColumnRoles
from foldwise.operators.quantiles import fit_bins, replace_with_bins
from foldwise.sources.files import join_path, read_json, write_json, write_once
from foldwise.sources.versioned import VersionedTable
from foldwise.sources.workspace import measure

COUNT_KEY = ("feature", "value", "label")
COUNT_SCHEMA = "feature string, value string, label string, n_before bigint, n_added bigint, n bigint"


def count_values(dataset: Dataset, cuts: Mapping[str, Sequence[float]]) -> DataFrame:
    """Count usable rows as ``feature, value, label, n``, binning numeric features by ``cuts``."""
    binned = dataset.with_rows(
        replace_with_bins(dataset.usable().without_ignored().rows, cuts)
    )
    return contingency_table(TextTrainingSet.of(binned), 1).toDF(*COUNT_KEY, "n")


def add_counts(stored: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Add new counts to ``stored``, returning ``feature, value, label, n_before, n_added, n``."""
    n, zero = F.col("n"), F.lit(0)
    existing = stored.select(*COUNT_KEY, n.alias("n_before"), zero.alias("n_added"), n)
    incoming = new_counts.select(
        *COUNT_KEY, zero.alias("n_before"), n.alias("n_added"), n
    )
    totals = [F.sum(name).alias(name) for name in ("n_before", "n_added", "n")]
    return existing.unionByName(incoming).groupBy(*COUNT_KEY).agg(*totals)


class IncrementalCounts:
    """Persisted model state: fixed bin boundaries, counts, and the keys of merged rows."""

    def __init__(self, spark: SparkSession, folder: str):
        """Open an existing model."""
        settings = read_json(spark, join_path(folder, "settings", "model.json"))
        self._roles = ColumnRoles(**settings["roles"])
        self._cuts = settings["cuts"]
        self._counts = VersionedTable(spark, join_path(folder, "counts"), COUNT_SCHEMA)
        self._keys = VersionedTable(
            spark, join_path(folder, "merged-keys"), "key string"
        )

    @classmethod
    def open_or_create(
        cls, history: Dataset, folder: str, n_bins: int = 4
    ) -> IncrementalCounts:
        """Open the model in ``folder``, fitting bins and counts on ``history`` if none exists."""
        spark = history.rows.sparkSession
        roles = history.roles
        if not roles.key:
            raise ValueError(
                "rows need a key, by which repeated deliveries are told from new ones"
            )

        def fit_and_save_cuts(path: str) -> None:
            (bins,) = fit_bins(history.usable().rows, roles.continuous, n_bins)
            cuts = {name: bins[name].cuts for name in roles.continuous}
            write_json(
                spark,
                join_path(path, "model.json"),
                {"roles": asdict(roles), "cuts": cuts},
            )

        write_once(spark, join_path(folder, "settings"), fit_and_save_cuts)
        model = cls(spark, folder)
        if not model._counts.versions():
            audit_cols = {"n_before": F.col("n"), "n_added": F.lit(0).cast("long")}
            model._counts.write(
                count_values(history, model._cuts).withColumns(audit_cols), 0
            )
        return model

    def read(self) -> DataFrame:
        """Return the current counts ``n``, with the last merge's ``n_before`` and ``n_added``."""
        return self._counts.latest()

    def merge(self, rows: DataFrame) -> int:
        """Add usable rows not previously merged to the counts and return how many were added.

        Rows sharing a key must be exact duplicates. Each merge writes its keys and then its counts
        under the same version. Keys only count as merged once that version's counts are committed.
        """
        merged_keys = self._keys.read(self._counts.versions()[1:])
        incoming = Dataset(rows, self._roles).usable().without_ignored().rows.distinct()
        is_merged = cast_to_string(self._roles.key) == F.col("_merged")
        new = measure(
            incoming.join(merged_keys.toDF("_merged"), is_merged, "left_anti")
        )
        if new.n_rows:
            version = max(self._keys.next_version(), self._counts.next_version())
            new_counts = count_values(Dataset(new.rows, self._roles), self._cuts)
            self._keys.write(
                new.rows.select(cast_to_string(self._roles.key).alias("key")), version
            )
            self._counts.write(add_counts(self.read(), new_counts), version)
        return new.n_rows

"""A fitted Bayesian classifier, consisting of an encoder, networks and their counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.arrays import (
    SCORE_TOLERANCE,
    argmax,
    count_non_null,
    name_at_index,
)
from foldwise.functions.columns import column
from foldwise.kernels.posteriors import Factor
from foldwise.learners.networks import CountedNetworks
from foldwise.operators.counting import CELL_SCHEMA
from foldwise.operators.decomposition import ENSEMBLE
from foldwise.operators.encoding import BinnedEncoder
from foldwise.sources.files import (
    creating,
    join_path,
    read_json,
    read_table,
    write_json,
)
from foldwise.sources.workspace import MeasuredTable


@dataclass(frozen=True)
class BayesModel:
    """A fitted model that scores any DataFrame containing its training feature columns.

    Missing and unseen values are skipped, along with the factors that depend on them. If no values
    remain, the prediction falls back to the class prior. ``classes`` are sorted by descending
    training frequency, and ties resolve to the lowest class index.
    """

    encoder: BinnedEncoder
    classes: list[str]
    counted: CountedNetworks
    is_ensemble: bool

    def transform(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Predict a class for each row.

        Returns ``keep_cols, model, n_used, prediction, probability``, where ``n_used`` is the
        number of features used.
        """
        best_index = F.col("_best")
        scored_df = self._posteriors(df, keep_cols, with_members=False)
        return scored_df.withColumn(
            "_best", argmax(F.col("posteriors"), SCORE_TOLERANCE)
        ).select(
            "kept.*",
            "model",
            "n_used",
            name_at_index(best_index, self.classes).alias("prediction"),
            F.col("posteriors")[best_index].alias("probability"),
        )

    def class_probabilities(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols, label, probability`` for each input row and class."""
        by_class_df = self._by_class(
            self._posteriors(df, keep_cols, with_members=False)
        )
        return by_class_df.select("kept.*", "label", "probability")

    def transform_by_members(
        self, df: DataFrame, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return each member's posterior for each class as ``keep_cols, model, label, score``.

        Model -1 is the ensemble, and its scores sum to the number of members.
        """
        n_members = len(self.counted.networks[0])
        scale = F.when(F.col("model") == ENSEMBLE, n_members).otherwise(1)
        by_class_df = self._by_class(self._posteriors(df, keep_cols, self.is_ensemble))
        score = F.col("probability") * scale
        return by_class_df.select("kept.*", "model", "label", score.alias("score"))

    def save(self, path: str) -> None:
        """Save to a new directory, with counts and dictionaries as Parquet and metadata as JSON."""
        counted, cells = self.counted, self.counted.cells
        spark = cells.rows.sparkSession
        metadata = {
            "classes": self.classes,
            "is_ensemble": self.is_ensemble,
            "smoothing": counted.smoothing,
            "combine": counted.combine,
            "members": counted.networks[0],
            "n_cells": cells.n_rows,
            "n_bytes": cells.n_bytes,
        }
        with creating(spark, path):
            self.encoder.save(join_path(path, "encoder"))
            cells.rows.write.parquet(join_path(path, "counts"))
            write_json(spark, join_path(path, "model.json"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BayesModel:
        """Load a model written by :meth:`save`."""
        metadata = read_json(spark, join_path(path, "model.json"))
        encoder = BinnedEncoder.load(spark, join_path(path, "encoder"))
        cells_df = read_table(spark, join_path(path, "counts"), CELL_SCHEMA)
        members = [
            [Factor(child, tuple(parents)) for child, parents in member]
            for member in metadata["members"]
        ]
        counted = CountedNetworks(
            [members],
            MeasuredTable(cells_df, metadata["n_cells"], metadata["n_bytes"]),
            [encoder.cardinalities],
            encoder.n_classes,
            metadata["smoothing"],
            metadata["combine"],
        )
        return cls(encoder, metadata["classes"], counted, metadata["is_ensemble"])

    def _posteriors(
        self, df: DataFrame, keep_cols: Sequence[str], with_members: bool
    ) -> DataFrame:
        # Nest the passthrough columns in a struct to avoid name collisions with internal columns.
        passthrough = F.struct(*map(column, keep_cols)).alias("kept")
        instances_df = self.encoder.transform(
            df, [passthrough], with_label=False
        ).select(
            "kept",
            count_non_null(F.col("features")).alias("n_used"),
            F.array(F.lit(0)).alias("splits"),
            "features",
        )
        scored_df = self.counted.score(instances_df, "posteriors", with_members)
        return scored_df.withColumn("posteriors", F.col("posteriors")[0])

    def _by_class(self, scored_df: DataFrame) -> DataFrame:
        by_class_df = scored_df.select(
            "*", F.posexplode("posteriors").alias("label", "probability")
        )
        return by_class_df.withColumn(
            "label", name_at_index(F.col("label"), self.classes)
        )

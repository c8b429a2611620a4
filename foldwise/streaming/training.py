"""Incremental naive Bayes training on a stream of labelled rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators.dataset import Dataset, ColumnRoles
from foldwise.operators.probabilities import class_conditional_probabilities
from foldwise.plans.incremental_counts import (
    COUNT_KEY,
    COUNT_SCHEMA,
    add_counts,
    count_values,
)
from foldwise.streaming.job import StreamingJob


class CountStream(StreamingJob):
    """Adds each micro-batch's valid rows to the stored counts. Supports unseen values and classes.

    Continuous features need fixed bin boundaries (``cuts``) so that earlier counts stay valid.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        roles: ColumnRoles,
        cuts: Mapping[str, Sequence[float]] | None = None,
    ):
        super().__init__(spark, folder, COUNT_SCHEMA)
        self._roles, self._cuts = roles, cuts or {}
        if set(self._cuts) != set(roles.continuous):
            raise ValueError(
                "cuts must be given for the continuous features and no others"
            )

    def read(self) -> DataFrame:
        """Return the smoothed probability tables: ``feature, value, label, n, probability``."""
        return class_conditional_probabilities(
            self._table.latest().select(*COUNT_KEY, "n")
        )

    def _changes(self, stream: DataFrame) -> DataFrame:
        return stream

    def _next_version(self, batch_df: DataFrame, previous_df: DataFrame) -> DataFrame:
        batch_counts_df = count_values(Dataset(batch_df, self._roles), self._cuts)
        return add_counts(previous_df, batch_counts_df)

"""Streaming inference with a static, pre-trained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.functions.columns import cast_to_string, column, to_utc_date
from foldwise.learners.bayes_model import BayesModel
from foldwise.learners.forest import Forest
from foldwise.operators.dataset import Dataset, ColumnRoles
from foldwise.streaming.job import StreamingJob

_DAILY_COUNTS = ("n_scored", "n_labelled", "n_wrong")


class PredictionStream(StreamingJob):
    """Appends a Bayesian model's prediction for the first row of every key to a table.

    ``passthrough`` is the schema of the input columns stored with each prediction, key first.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: BayesModel,
        passthrough: StructType,
    ):
        prediction_schema = StructType.fromDDL(
            "n_used int, prediction string, probability double"
        )
        super().__init__(
            spark, folder, StructType(passthrough.fields + prediction_schema.fields)
        )
        self._model, self._keep = model, passthrough.names

    def read(self) -> DataFrame:
        """Return the passthrough columns plus ``n_used, prediction, probability``."""
        return self._table.everything()

    def compact(self) -> list[str]:
        """Compact the micro-batches' small files and return the folders that can be expired."""
        return self._table.compact()

    def _changes(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_by_key(
            stream, *self._keep, *self._model.encoder.roles.features
        )

    def _next_version(self, batch_df: DataFrame, previous_df: DataFrame) -> DataFrame:
        return self._model.transform(batch_df, self._keep).drop("model")


class DailyErrorStream(StreamingJob):
    """Counts a forest's errors per UTC day of ``event_time``; late rows update their event day.

    Rows with a missing event time or feature are dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        forest: Forest,
        roles: ColumnRoles,
        event_time: str,
    ):
        schema = "day date, n_scored bigint, n_labelled bigint, n_wrong bigint"
        super().__init__(spark, folder, schema)
        self._forest = forest
        self._roles = roles
        self._event_time = event_time

    def read(self) -> DataFrame:
        """Return the daily counts: ``day, n_scored, n_labelled, n_wrong``."""
        return self._table.latest()

    def _changes(self, stream: DataFrame) -> DataFrame:
        roles = self._roles
        valid_df = (
            Dataset(stream, roles)
            .complete()
            .rows.filter(column(self._event_time).isNotNull())
        )
        return _deduplicate_by_key(
            valid_df, roles.key, self._event_time, *roles.features, roles.label
        )

    def _next_version(self, batch_df: DataFrame, previous_df: DataFrame) -> DataFrame:
        prepared_df = batch_df.withColumns(
            {
                "_day": to_utc_date(column(self._event_time)),
                "_label": cast_to_string(self._roles.label),
            }
        )
        batch_counts_df = (
            self._forest.transform(prepared_df, self._roles.key, ["_day", "_label"])
            .groupBy(F.col("_day").alias("day"))
            .agg(
                F.count("*").alias("n_scored"),
                F.count("_label").alias("n_labelled"),
                F.count_if(F.col("prediction") != F.col("_label")).alias("n_wrong"),
            )
        )
        sum_exprs = [F.sum(name).alias(name) for name in _DAILY_COUNTS]
        return batch_counts_df.unionByName(previous_df).groupBy("day").agg(*sum_exprs)


def _deduplicate_by_key(stream: DataFrame, key: str, *other_cols: str) -> DataFrame:
    """Keep one row per key, however late duplicates arrive. Only the keys are stored in state."""
    return stream.select(
        *map(column, dict.fromkeys([key, *other_cols]))
    ).dropDuplicates([key])

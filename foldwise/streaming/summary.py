"""Incremental error, bias and variance metrics over a stream of predictions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import array_from_sql
from foldwise.operators.decomposition import (
    COUNT_COLUMNS,
    summarize_counts,
    histories_to_counts,
)
from foldwise.operators.prediction_log import (
    HISTORY_KEY,
    MODEL_KEY,
    PREDICTION_KEY,
    history_columns,
)
from foldwise.operators.resampling import STANDARD_SEEDS
from foldwise.streaming.job import StreamingJob

_TOTALS_SCHEMA = "run_id bigint, model int, n_predictions int, " + ", ".join(
    f"{name} bigint" for name in COUNT_COLUMNS
)

_N_STANDARD_REPEATS = len(STANDARD_SEEDS)


class SummaryStream(StreamingJob):
    """Incrementally maintains a prediction log's summary, regardless of how the log is batched.

    A late prediction can move an instance's entire error between bias and variance. The state
    store therefore holds each instance's history, and a micro-batch retracts the old contribution
    of each updated history before adding the new one. Cost scales with the batch rather than the
    log, and the counts are integers, so there is no floating-point drift.

    Each history also counts the deliveries of each standard repeat; a repeat is new if all of them
    are in the current batch. State is thus read and written once per history, not per prediction.
    Only non-standard repeat numbers need their own state key.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, _TOTALS_SCHEMA)

    def read(self) -> DataFrame:
        """Return the summary: ``run_id, model, n_instances, error, bias, variance``."""
        return summarize_counts(self._table.latest(), MODEL_KEY).drop("n_biased")

    def _changes(self, stream: DataFrame) -> DataFrame:
        """Emit three kinds of update rows, using state that does not grow on redelivery.

        Updated histories emit ``repeats`` and cumulative delivery counts (``n_so_far``). Standard
        repeats emit their number as ``arrived`` on every delivery; others emit it once, as ``new``.
        """
        repeat_set = F.collect_set(F.struct("repeat_no", "label", "prediction"))
        histories_df = stream.groupBy(*HISTORY_KEY).agg(
            repeat_set.alias("repeats"),
            _count_deliveries("repeat_no").alias("n_so_far"),
        )
        keys_df = stream.select(*PREDICTION_KEY)
        is_standard = F.col("repeat_no").between(0, _N_STANDARD_REPEATS - 1)
        standard_df = keys_df.filter(is_standard).withColumnRenamed(
            "repeat_no", "arrived"
        )
        nonstandard_df = (
            keys_df.filter(~is_standard)
            .dropDuplicates()
            .withColumnRenamed("repeat_no", "new")
        )
        deliveries_df = standard_df.unionByName(
            nonstandard_df, allowMissingColumns=True
        )
        return histories_df.unionByName(deliveries_df, allowMissingColumns=True)

    def _next_version(self, batch_df: DataFrame, previous_df: DataFrame) -> DataFrame:
        def is_from_earlier_batch(repeat: Column) -> Column:
            repeat_no = repeat["repeat_no"]
            has_prior_deliveries = F.get("n_so_far", repeat_no) > F.get(
                "n_now", repeat_no
            )
            return F.coalesce(has_prior_deliveries, ~F.array_contains("new", repeat_no))

        previous_repeats = F.filter("repeats", is_from_earlier_batch)
        repeats_by_weight = F.create_map(
            F.lit(1), F.col("repeats"), F.lit(-1), previous_repeats
        )
        deltas_df = (
            batch_df.groupBy(*HISTORY_KEY)
            .agg(
                *[
                    F.any_value(name, True).alias(name)
                    for name in ("repeats", "n_so_far")
                ],
                _count_deliveries("arrived").alias("n_now"),
                F.collect_list("new").alias("new"),
            )
            .select(*MODEL_KEY, F.explode(repeats_by_weight).alias("weight", "repeats"))
            .filter(F.size("repeats") > 0)
            .select(*MODEL_KEY, "weight", *history_columns(F.col("repeats")))
        )
        return (
            histories_to_counts(deltas_df, MODEL_KEY, "weight")
            .unionByName(previous_df)
            .groupBy(*MODEL_KEY, "n_predictions")
            .agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])
            .filter(F.col("n_instances") > 0)
        )


def _count_deliveries(repeat_col: str) -> Column:
    """Aggregate ``repeat_col`` into an array of row counts, one per standard repeat."""
    return array_from_sql(
        f"count_if({repeat_col} = {i})" for i in range(_N_STANDARD_REPEATS)
    )

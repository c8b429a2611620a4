"""Prediction histories and summaries from any classifier's log of out-of-fold predictions.

A log follows the evaluation schema. Rows with the same run, instance, model and repeat are
duplicates, such as those caused by retries, and are counted once. If an instance has conflicting
labels, the lowest is used. Every job here deduplicates before shuffling, and none partitions by
run alone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import collect_by_position
from foldwise.functions.draws import fast_bernoulli
from foldwise.operators.decomposition import METRIC_COLUMNS, summarize
from foldwise.operators.resampling import STANDARD_SEEDS

HISTORY_KEY = ("run_id", "instance_id", "model")
PREDICTION_KEY = (*HISTORY_KEY, "repeat_no")
MODEL_KEY = ("run_id", "model")


def build_histories(log: DataFrame, n_repeats: int = len(STANDARD_SEEDS)) -> DataFrame:
    """Return ``run_id, instance_id, model, label, predictions``, with predictions in repeat order.

    Each of the expected ``n_repeats`` gets a slot in a fixed-width aggregate. A log with repeats
    outside that range falls back to ``collect_set``, which takes twice as long. The range check is
    a pushed-down filter that is answered from the Parquet footers, without reading the rows.
    """
    if log.filter(~F.col("repeat_no").between(0, n_repeats - 1)).count():
        return _repeats_by_history(log).select(
            *HISTORY_KEY, *history_columns(F.col("repeats"))
        )
    slots = collect_by_position("repeat_no", "prediction", range(n_repeats))
    return log.groupBy(*HISTORY_KEY).agg(
        F.min("label").alias("label"), F.array_compact(slots).alias("predictions")
    )


def history_columns(repeats: Column) -> tuple[Column, Column]:
    """Extract ``label`` and ``predictions`` from an array of label and prediction structs."""
    return F.array_min(repeats["label"]).alias("label"), repeats["prediction"].alias(
        "predictions"
    )


def summarize_models(log: DataFrame) -> DataFrame:
    """Return ``run_id, model, n_instances, error, bias, variance`` for each run and model."""
    return summarize(build_histories(log), MODEL_KEY).drop("n_biased")


def summarize_sample(log: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Estimate :func:`summarize_models` from a deterministic instance-level sample.

    Every model in the log gets a row. If none of its instances was sampled, ``n_sampled`` is 0 and
    the metrics are null.
    """
    sampled = log.filter(fast_bernoulli(share, seed, "run_id", "instance_id"))
    models = log.select(*MODEL_KEY).distinct()
    return models.join(summarize_models(sampled), list(MODEL_KEY), "left").select(
        *MODEL_KEY,
        F.coalesce("n_instances", F.lit(0)).alias("n_sampled"),
        *METRIC_COLUMNS
    )


def summarize_by_repeats(log: DataFrame, n_repeats: int) -> DataFrame:
    """Compute :func:`summarize_models` over the first 1, 2, ... repeats, keyed by ``n_repeats``.

    The log is shuffled once; the shorter histories are prefixes of the distinct full histories.
    """
    first_repeats = F.filter(
        "repeats", lambda repeat: repeat["repeat_no"] < F.col("n_repeats")
    )
    group_keys = [*MODEL_KEY, "n_repeats"]
    truncated_histories = (
        _repeats_by_history(log.filter(F.col("repeat_no") < n_repeats))
        .groupBy(*MODEL_KEY, "repeats")
        .agg(F.count("*").alias("weight"))
        .withColumn("n_repeats", F.explode(F.sequence(F.lit(1), F.lit(n_repeats))))
        .filter(F.col("repeats")[0]["repeat_no"] < F.col("n_repeats"))
        .withColumn("repeats", first_repeats)
        .select(*group_keys, "weight", *history_columns(F.col("repeats")))
    )
    return summarize(truncated_histories, group_keys, "weight").drop("n_biased")


def audit_predictions(log: DataFrame, runs: DataFrame, n_repeats: int) -> DataFrame:
    """Check per run that every model predicted every instance in all repeats, with a single label.

    Returns ``run_id, n_instances, n_models, n_predictions, n_missing, n_label_conflicts,
    complete``. Rows with an unknown run or repeat are ignored.
    """
    # Each repeat sets one bit in a 64-bit mask, so duplicates are counted once.
    per_history = (
        log.filter(F.col("repeat_no").between(0, n_repeats - 1))
        .groupBy(*HISTORY_KEY, F.expr("repeat_no div 64"))
        .agg(
            F.expr("bit_count(bit_or(shiftleft(1L, repeat_no)))").alias("n"),
            F.min("label").alias("lowest"),
            F.max("label").alias("highest"),
        )
    )
    subtotals = per_history.groupingSets(
        [["run_id", "instance_id"], MODEL_KEY], *HISTORY_KEY
    ).agg(
        (F.grouping("model") == 1).alias("is_instance"),
        F.sum("n").alias("n"),
        (F.min("lowest") != F.max("highest")).alias("has_conflict"),
    )
    is_instance = F.col("is_instance")
    per_run = subtotals.groupBy("run_id").agg(
        F.count_if(is_instance).alias("n_instances"),
        F.count_if(~is_instance).cast("int").alias("n_models"),
        F.sum(F.when(is_instance, F.col("n"))).alias("n_predictions"),
        F.count_if(is_instance & F.col("has_conflict")).alias("n_label_conflicts"),
    )
    n_missing = n_repeats * F.col("n_instances") * F.col("n_models") - F.col(
        "n_predictions"
    )
    complete = (
        (F.col("n_predictions") > 0)
        & (n_missing == 0)
        & (F.col("n_label_conflicts") == 0)
    )
    return (
        runs.select("run_id")
        .join(per_run, "run_id", "left")
        .fillna(0)
        .select(
            "run_id",
            "n_instances",
            "n_models",
            "n_predictions",
            n_missing.alias("n_missing"),
            "n_label_conflicts",
            complete.alias("complete"),
        )
    )


def _repeats_by_history(log: DataFrame) -> DataFrame:
    """Collect each history's distinct repeats into ``repeats``, a sorted array of structs."""
    repeats = F.sort_array(F.collect_set(F.struct("repeat_no", "label", "prediction")))
    return log.groupBy(*HISTORY_KEY).agg(repeats.alias("repeats"))

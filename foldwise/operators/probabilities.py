"""Smoothed probability tables with readable names, for inspection and downstream tools."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import name_at_index
from foldwise.functions.columns import cast_to_string
from foldwise.operators.counting import TextTrainingSet
from foldwise.operators.dataset import Dataset
from foldwise.operators.partitioning import join_lookup_table
from foldwise.sources.workspace import materialize, measure


def class_priors(data: Dataset, smoothing: float = 1.0) -> DataFrame:
    """Return ``label, n, prior`` for each class in the usable rows."""
    label = cast_to_string(data.roles.label).alias("label")
    counts = measure(
        data.usable().rows.groupBy(label).agg(F.count("*").alias("n")), n=F.sum("n")
    )
    prior = _smoothed_probability(
        F.lit(counts.figures["n"]), F.lit(counts.n_rows), smoothing
    )
    return counts.rows.withColumn("prior", prior)


def conditional_probabilities(
    data: Dataset, parent: str, smoothing: float = 1.0
) -> DataFrame:
    """Compute P(feature | parent, class) over the usable rows for every non-parent feature.

    Returns ``feature, parent_value, label, value, n, probability`` for each observed pair of parent
    value and class and for *every* value of the feature, so each distribution sums to 1.
    """
    features = data.roles.features
    children = [name for name in features if name != parent]
    feature_pairs = [
        (features.index(parent), features.index(child)) for child in children
    ]
    counts = materialize(
        TextTrainingSet.of(data.usable())
        .count_cells(feature_pairs)
        .select(
            name_at_index(F.col("set_no"), children).alias("feature"),
            F.col("values")[0].alias("parent_value"),
            "label",
            F.col("values")[1].alias("value"),
            F.col("n")[0].alias("n"),
        )
    )
    group_keys = ["feature", "parent_value", "label"]
    totals = measure(_totals(counts, group_keys))
    grid = join_lookup_table(
        counts.select("feature", "value").distinct(), totals, ["feature"]
    )
    cells = grid.join(counts, [*group_keys, "value"], "left").fillna(0, ["n"])
    probability = _smoothed_probability(F.col("total"), F.col("n_values"), smoothing)
    return cells.select(*group_keys, "value", "n", probability.alias("probability"))


def class_conditional_probabilities(
    counts: DataFrame, smoothing: float = 1.0
) -> DataFrame:
    """Add ``probability``, P(value | class), to stored ``feature, value, label, n`` counts."""
    group_keys = ["feature", "label"]
    cells = join_lookup_table(counts, measure(_totals(counts, group_keys)), group_keys)
    probability = _smoothed_probability(F.col("total"), F.col("n_values"), smoothing)
    return cells.select(*counts.columns, probability.alias("probability"))


def _totals(counts: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return each distribution's ``total`` count and its feature's cardinality, ``n_values``."""
    cardinalities = counts.groupBy("feature").agg(
        F.count_distinct("value").alias("n_values")
    )
    totals = counts.groupBy(*group_keys).agg(F.sum("n").alias("total"))
    # Safe to broadcast: there is only one row per feature.
    return totals.join(F.broadcast(cardinalities), "feature")


def _smoothed_probability(total: Column, n_values: Column, smoothing: float) -> Column:
    return (F.col("n") + smoothing) / (total + n_values * smoothing)

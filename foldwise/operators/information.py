"""Mutual information between features and the class, and structure learning based on it.

Values are unsmoothed and measured in nats. They are derived from per-feature-set entropies, so the
count tables are only aggregated, never joined. The subsequent window functions process one row per
feature set and training set, regardless of the dataset's row count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.draws import portable_bernoulli
from foldwise.functions.numeric import n_log_n, stable_sum
from foldwise.operators.counting import TrainingSets, feature_set_members
from foldwise.operators.ranking import with_tolerant_rank

# Mutual information below this tolerance is treated as 0, and values this close are tied.
INFORMATION_TOLERANCE = 1e-12


def class_mutual_information(training: TrainingSets, size: int) -> DataFrame:
    """Compute the mutual information between the class and each set of ``size`` features.

    Returns ``split, members, mi, mi_rank``. Ranks start at 1 in descending ``mi`` order, with ties
    broken by ascending feature index.
    """
    return _rank_feature_sets(training, size).select(
        "split", "members", "mi", "mi_rank"
    )


def feature_dependence(training: TrainingSets) -> DataFrame:
    """Compute conditional mutual information given the class for all feature pairs ``a < b``.

    Returns ``split, feature_a, feature_b, cmi``, plus the two features' ranks from
    :func:`class_mutual_information` as ``rank_a, rank_b``.
    """
    feature_sets_df = _rank_feature_sets(training, 1, 2).withColumns(
        {"feature_a": F.array_min("members"), "feature_b": F.array_max("members")}
    )

    def get_feature_metric(feature_col: str, metric_col: str) -> Column:
        singleton_metric = F.when(F.col("size") == 1, F.col(metric_col))
        return F.max(singleton_metric).over(Window.partitionBy("split", feature_col))

    entropy_sum = get_feature_metric("feature_a", "given_class") + get_feature_metric(
        "feature_b", "given_class"
    )
    return feature_sets_df.select(
        "split",
        "feature_a",
        "feature_b",
        _zero_below_tolerance(entropy_sum - F.col("given_class")).alias("cmi"),
        get_feature_metric("feature_a", "mi_rank").alias("rank_a"),
        get_feature_metric("feature_b", "mi_rank").alias("rank_b"),
    ).filter(F.col("feature_a") < F.col("feature_b"))


def choose_parents(
    training: TrainingSets, k: int, n_models: int = 1, rate: float = 1.0, seed: int = 0
) -> DataFrame:
    """Select each feature's parents for k-dependence classifiers.

    Features are ranked by mutual information with the class. Every earlier feature is a candidate
    parent, allowed with probability ``rate`` per model, and the ``k`` allowed candidates with the
    highest ``cmi`` are selected. Returns one row per candidate: ``split, model, feature,
    feature_rank, candidate, cmi, allowed, parent_rank``; ``parent_rank`` is null unless selected.
    """
    a_is_child = F.col("rank_a") > F.col("rank_b")
    a, b = F.col("feature_a"), F.col("feature_b")
    candidates_df = feature_dependence(training).select(
        "split",
        F.explode(F.sequence(F.lit(0), F.lit(n_models - 1))).alias("model"),
        F.when(a_is_child, a).otherwise(b).alias("feature"),
        F.greatest("rank_a", "rank_b").alias("feature_rank"),
        F.when(a_is_child, b).otherwise(a).alias("candidate"),
        "cmi",
    )
    is_allowed = portable_bernoulli(rate, seed, "model", "feature", "candidate")
    ranked_df = with_tolerant_rank(
        candidates_df.withColumn("allowed", is_allowed),
        "parent_rank",
        "cmi",
        by=["split", "model", "feature", "allowed"],
        tie_break="candidate",
        tolerance=INFORMATION_TOLERANCE,
    )
    rank = F.col("parent_rank")
    return ranked_df.withColumn(
        "parent_rank", F.when(F.col("allowed") & (rank <= k), rank)
    )


def _rank_feature_sets(training: TrainingSets, *sizes: int) -> DataFrame:
    """Compute ``mi`` = I(X; Y), its rank and ``given_class`` = H(X | Y) per split and set X."""
    entropies_df = _compute_entropies(training, (0, *sizes))
    empty_set_entropy = F.when(F.col("size") == 0, F.col("with_class"))
    class_entropy = F.max(empty_set_entropy).over(Window.partitionBy("split"))
    feature_sets_df = (
        entropies_df.withColumn("given_class", F.col("with_class") - class_entropy)
        .withColumn("mi", _zero_below_tolerance(F.col("alone") - F.col("given_class")))
        .filter(F.col("size") > 0)
    )
    return with_tolerant_rank(
        feature_sets_df,
        "mi_rank",
        "mi",
        by=["split", "size"],
        tie_break="set_no",
        tolerance=INFORMATION_TOLERANCE,
    )


def _compute_entropies(training: TrainingSets, sizes: tuple[int, ...]) -> DataFrame:
    """Compute ``alone`` = H(X) and ``with_class`` = H(X, Y) per split and feature set X."""
    feature_sets = training.feature_sets(*sizes)
    n = F.col("n")
    total = F.sum(n)

    def entropy(terms: Column) -> Column:
        return (n_log_n(total) - stable_sum(terms)) / F.greatest(total, F.lit(1))

    members = feature_set_members(F.col("set_no"), feature_sets)
    return (
        training.count_cells(feature_sets)
        .select("set_no", "values", F.posexplode("n").alias("split", "n"))
        .groupBy("split", "set_no", "values")
        .agg(total.alias("n"), stable_sum(n_log_n(n)).alias("class_terms"))
        .groupBy("split", "set_no")
        .agg(
            entropy(n_log_n(n)).alias("alone"),
            entropy(F.col("class_terms")).alias("with_class"),
        )
        .withColumns({"members": members, "size": F.size(members)})
    )


def _zero_below_tolerance(information: Column) -> Column:
    return F.when(information >= INFORMATION_TOLERANCE, information).otherwise(0.0)

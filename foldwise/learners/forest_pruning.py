"""Forest pruning: error by ensemble size and greedy tree selection."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from foldwise.functions.arrays import SCORE_TOLERANCE, argmax, array_literal
from foldwise.functions.columns import cast_to_string, column
from foldwise.learners.forest import Forest
from foldwise.operators.dataset import Dataset
from foldwise.operators.partitioning import partition_by_key
from foldwise.sources.workspace import materialize


def error_by_forest_size(forest: Forest, data: Dataset) -> DataFrame:
    """Count errors on usable rows for the first 1, 2, ... trees, with raw and normalized votes.

    Returns ``n_trees, n, n_wrong_counts, n_wrong_shares, n_disagree``. Each row traverses each
    tree once; the votes for each forest size are computed as running sums.
    """
    class_indices = range(len(forest.classes))
    counts = [F.col("class_counts")[i] for i in class_indices]
    window = (
        Window.partitionBy("id")
        .orderBy("tree_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    votes_df = _labelled_leaves(forest, data).select(
        "label",
        F.row_number().over(window).alias("n_trees"),
        F.array(*[F.sum(count).over(window) for count in counts]).alias("counts"),
        F.array(*[F.sum(count / sum(counts)).over(window) for count in counts]).alias(
            "shares"
        ),
    )
    predictions_df = votes_df.withColumns(
        {
            "by_counts": argmax(F.col("counts")),
            "by_shares": argmax(F.col("shares"), SCORE_TOLERANCE),
        }
    )
    return predictions_df.groupBy("n_trees").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("by_counts") != F.col("label")).alias("n_wrong_counts"),
        F.count_if(F.col("by_shares") != F.col("label")).alias("n_wrong_shares"),
        F.count_if(F.col("by_counts") != F.col("by_shares")).alias("n_disagree"),
    )


def select_trees_greedily(forest: Forest, data: Dataset) -> DataFrame:
    """Run forward selection, adding the tree that minimizes errors on usable rows at each step.

    Returns ``step, tree_no, n_wrong`` for each added tree. Ties resolve to the lowest ``tree_no``,
    and selection stops when no tree reduces the error count. The trees are traversed once; each
    step evaluates all remaining trees in a single scan of the materialized leaves.
    """
    leaves = F.sort_array(F.collect_list(F.struct("tree_no", "class_counts")))
    leaves_df = materialize(
        _labelled_leaves(forest, data)
        .groupBy("id", "label")
        .agg(leaves.alias("leaves"))
        .drop("id")
    )
    steps: list[dict] = []
    while len(steps) < len(forest.tree_numbers):
        best_tree = _find_best_next_tree(
            forest, leaves_df, [step["tree_no"] for step in steps]
        )
        if best_tree is None or (steps and best_tree.n_wrong >= steps[-1]["n_wrong"]):
            break
        steps.append({"step": len(steps) + 1, **best_tree.asDict()})
    steps_array = array_literal(
        steps, "struct<step: int, tree_no: int, n_wrong: bigint>"
    )
    return data.rows.sparkSession.tvf.inline(steps_array)


def _find_best_next_tree(
    forest: Forest, leaves_df: DataFrame, selected_trees: list[int]
) -> Row | None:
    def sum_selected_counts(class_index: int) -> Column:
        tree_indices = map(forest.tree_numbers.index, selected_trees)
        return sum(
            (F.col("leaves")[i]["class_counts"][class_index] for i in tree_indices),
            F.lit(0.0),
        )

    class_indices = range(len(forest.classes))
    votes = F.array(
        *[F.col("so_far")[i] + F.col("class_counts")[i] for i in class_indices]
    )
    return (
        leaves_df.withColumn(
            "so_far", F.array(*map(sum_selected_counts, class_indices))
        )
        .select("label", "so_far", F.inline("leaves"))
        .filter(~F.col("tree_no").isin(selected_trees))
        .withColumn("votes", votes)
        .groupBy("tree_no")
        .agg(F.count_if(argmax(F.col("votes")) != F.col("label")).alias("n_wrong"))
        .orderBy("n_wrong", "tree_no")
        .first()
    )


def _labelled_leaves(forest: Forest, data: Dataset) -> DataFrame:
    """Return ``id, label, tree_no, class_counts``, encoding labels unknown to the forest as -1."""
    data = data.usable().keyed()
    key, label = data.roles.key, data.roles.label
    label_index = (
        F.array_position(array_literal(forest.classes, "string"), cast_to_string(label))
        - 1
    )
    df = partition_by_key(data.rows.withColumn("_label", label_index), key)
    return forest.leaves(df, [key, "_label"]).select(
        column(key).alias("id"),
        F.col("_label").alias("label"),
        "tree_no",
        "class_counts",
    )

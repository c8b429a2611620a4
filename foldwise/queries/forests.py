"""Jobs that train tree models on the inspections and score inspections with a saved forest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.learners.forest import Forest
from foldwise.learners.forest_pruning import error_by_forest_size, select_trees_greedily
from foldwise.learners.trees import DecisionTree, RandomForest
from foldwise.operators.decomposition import ENSEMBLE
from foldwise.queries import tables
from foldwise.sources.workspace import new_scratch_path


def decision_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a decision tree with max depth 5. Node k has children 2k and 2k + 1."""
    model = DecisionTree(max_depth=5).fit(tables.inspections(spark, data_dir))
    tree = _stored(model, output_dir)
    return tree.nodes.select(
        F.col("node_id").cast("int").alias("node_no"),
        "feature",
        "threshold",
        "left_values",
        F.col("class_counts").cast("array<bigint>"),
        tree.best_class(F.col("class_counts")).alias("prediction"),
    )


def random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save ten trees on historical data; score the feed per tree and as an ensemble."""
    model = RandomForest(n_trees=10, max_depth=8).fit(
        tables.inspections(spark, data_dir)
    )
    forest = _stored(model, output_dir)
    feed = tables.new_inspections(spark, data_dir).complete().rows
    predictions = forest.transform_with_members(feed, "inspection_id", ["outcome"])
    return predictions.select(
        "inspection_id", "model", "outcome", "votes", "prediction"
    )


def random_forest_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a forest whose node table is a drop-in replacement for the saved forest's.

    To match that table, numeric features use only threshold splits and the class order is fixed.
    """
    learner = RandomForest(n_trees=10, max_depth=8, max_categories=0)
    model = learner.fit(tables.inspections(spark, data_dir))
    return _stored(model.with_classes_first(tables.OUTCOMES), output_dir).nodes


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inspection's prediction and leaf ID from the saved forest's first tree."""
    tree = tables.saved_forest(spark, data_dir).only([0])
    predictions = tree.transform_by_members(
        _load_scorable_inspections(spark, data_dir), ["inspection_id"]
    )
    return predictions.withColumn("model", F.lit(ENSEMBLE)).drop("class_counts")


def forest_member_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaf ID, class counts and prediction for each inspection and saved tree."""
    forest = tables.saved_forest(spark, data_dir)
    return forest.transform_by_members(
        _load_scorable_inspections(spark, data_dir), ["inspection_id"]
    )


def forest_count_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each inspection by summing raw leaf counts across the saved forest's trees."""
    forest = tables.saved_forest(spark, data_dir)
    votes = F.col("votes")
    return forest.transform(
        _load_scorable_inspections(spark, data_dir), "inspection_id"
    ).select(
        "inspection_id",
        "model",
        "prediction",
        F.array_max(votes).alias("votes"),
        sum(votes[class_idx] for class_idx in range(len(forest.classes))).alias(
            "total_votes"
        ),
    )


def forest_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the saved forest's errors at each size, voting by raw and normalized leaf counts."""
    forest = tables.saved_forest(spark, data_dir)
    return error_by_forest_size(forest, tables.inspections(spark, data_dir))


def greedy_member_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select saved trees, adding the one that reduces the error most in each round."""
    forest = tables.saved_forest(spark, data_dir)
    selected_trees = select_trees_greedily(forest, tables.inspections(spark, data_dir))
    return selected_trees.withColumnRenamed("step", "round_no")


def _load_scorable_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.inspections(spark, data_dir).complete().spread().rows


def _stored(forest: Forest, output_dir: str | None) -> Forest:
    spark = forest.nodes.sparkSession
    folder = output_dir or new_scratch_path(spark, "forest")
    forest.save(folder)
    return Forest.load(spark, folder)

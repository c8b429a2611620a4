"""Test trees and forests against MLlib, a reference Python traversal, and held-out accuracy."""

import sys
from collections import Counter, defaultdict
from functools import reduce

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise import (
    Dataset,
    DecisionTree,
    Forest,
    RandomForest,
    RepeatedKFold,
    SparkClassifier,
    TreeDepthSweep,
    VectorEncoding,
    bias_variance,
)
from foldwise.functions.arrays import argmax, sum_by_class
from foldwise.learners.vectors import VectorInstances
from foldwise.operators.encoding import BinnedEncoder
from foldwise.queries import experiments, forests, studies, tables
from tests.comparing import assert_same_rows, collect_sorted_rows

FEW_SPLITS = RepeatedKFold(seeds=(1, 2), n_folds=2)


@pytest.fixture(scope="module")
def inspections(spark, awkward_dir):
    return tables.inspections(spark, awkward_dir).usable()


def get_classes_and_counts(dataset):
    counts = Counter(
        row[dataset.roles.label] for row in dataset.usable().rows.collect()
    )
    return sorted(counts, key=lambda label: (-counts[label], label)), counts


def majority_baseline_error(dataset):
    """Return the error rate of always predicting the majority class."""
    counts = get_classes_and_counts(dataset)[1]
    return 1 - max(counts.values()) / counts.total()


def goes_left(node, row):
    value = row[node.feature]
    return (
        str(value) in node.left_values
        if node.threshold is None
        else value <= node.threshold
    )


def gini(counts):
    return sum(counts) - sum(count * count for count in counts) / sum(counts)


def test_tree_class_counts_match_rows_reaching_each_node(
    spark, awkward_dir, inspections
):
    nodes = {
        node.node_no: node
        for node in forests.decision_tree(spark, awkward_dir).collect()
    }
    expected_counts = defaultdict(Counter)
    for row in inspections.rows.collect():
        node_no = 1
        expected_counts[node_no][row.outcome] += 1
        while nodes[node_no].feature:
            node_no = 2 * node_no + (not goes_left(nodes[node_no], row))
            expected_counts[node_no][row.outcome] += 1

    classes, _ = get_classes_and_counts(inspections)
    assert 4 <= max(nodes) < 64
    for node_no, node in nodes.items():
        assert node.class_counts == [
            expected_counts[node_no][label] for label in classes
        ]
        assert (
            node.prediction == classes[node.class_counts.index(max(node.class_counts))]
        )
        if node.feature:
            child_counts = [nodes[2 * node_no + side].class_counts for side in (0, 1)]
            assert sum(map(gini, child_counts)) < gini(node.class_counts)


def test_saved_forest_predictions_match_reference_traversal(
    spark, awkward_dir, tmp_path
):
    model_path = str(tmp_path / "forest")
    actual = collect_sorted_rows(forests.random_forest(spark, awkward_dir, model_path))
    forest = Forest.load(spark, model_path)
    nodes = {node.node_id: node for node in forest.nodes.collect()}

    expected = []
    for row in tables.new_inspections(spark, awkward_dir).complete().rows.collect():
        votes = {}
        for node in [node for node in nodes.values() if node.node_depth == 0]:
            while node.feature:
                node = nodes[node.left_id if goes_left(node, row) else node.right_id]
            votes[node.tree_no] = node.class_counts
        votes[-1] = [sum(counts) for counts in zip(*votes.values())]
        for model, counts in votes.items():
            prediction = forest.classes[counts.index(max(counts))]
            expected.append((row.inspection_id, model, row.outcome, counts, prediction))
    assert_same_rows(actual, expected)
    errors = [
        outcome != pred
        for _, model, outcome, _, pred in actual
        if model == -1 and outcome
    ]
    assert sum(errors) < 0.3 * len(errors)


def test_trained_node_table_is_compatible_with_saved_forest(
    spark, awkward_dir, inspections
):
    nodes = forests.random_forest_nodes(spark, awkward_dir)
    assert nodes.dtypes == tables.saved_forest(spark, awkward_dir).nodes.dtypes
    votes = Forest(nodes, tables.OUTCOMES).transform(
        inspections.rows, "inspection_id", ["outcome"]
    )
    assert (
        votes.filter("prediction <> outcome").count() < 0.1 * inspections.rows.count()
    )


def test_forest_votes_by_raw_counts_not_probabilities(spark):
    leaf_counts = [[60.0, 40.0], [1.0, 9.0], [2.0, 8.0]]
    rows = [(i, i, 0, *[None] * 5, counts) for i, counts in enumerate(leaf_counts)]
    forest = Forest(
        spark.createDataFrame(rows, tables.NODE_SCHEMA), ["first", "second"]
    )
    assert collect_sorted_rows(forest.transform(spark.range(1), "id")) == [
        (0, -1, [63.0, 57.0], "first")
    ]


def test_out_of_fold_predictions_match_mllib_trees(inspections):
    def score_trees_and_ensemble(model, validation_df):
        votes = vector_to_array(F.col("rawPrediction")).alias("votes")
        tree_votes = reduce(
            DataFrame.unionByName,
            [
                tree.transform(validation_df).select(
                    "id", "label", F.lit(i).alias("model"), votes
                )
                for i, tree in enumerate(model.trees)
            ],
        )
        total_votes = tree_votes.groupBy("id", "label").agg(
            F.lit(-1).alias("model"), sum_by_class(F.col("votes"), 4).alias("votes")
        )
        return tree_votes.unionByName(total_votes).withColumn(
            "prediction", argmax(F.col("votes"))
        )

    def collect_first_split(learner):
        histories = learner.cross_validate(
            inspections, RepeatedKFold((1,), 2), parallelism=2
        )
        return collect_sorted_rows(histories.filter("folds[0] = 0"))

    mllib_forest = RandomForestClassifier(
        numTrees=3, maxDepth=4, minInfoGain=1e-12, seed=5
    )
    forest = RandomForest(n_trees=3, max_depth=4, seed=5)
    reference = SparkClassifier(mllib_forest, score_trees_and_ensemble, forest.encoding)
    assert collect_first_split(forest) == collect_first_split(reference)


def test_truncated_tree_matches_shallow_tree_regardless_of_row_order(inspections):
    sweep = TreeDepthSweep(max_depth=5, depths=(2,)).cross_validate(
        inspections, FEW_SPLITS, 4
    )
    shuffled = inspections.with_rows(inspections.rows.repartition(5, "site"))
    shallow = DecisionTree(max_depth=2).cross_validate(shuffled, FEW_SPLITS, 1)
    assert collect_sorted_rows(
        sweep.filter("model = 2").drop("model")
    ) == collect_sorted_rows(shallow.drop("model"))


def test_tree_handles_single_class_with_more_categories_than_training_rows(spark):
    df = spark.range(70).selectExpr(
        "id", "string(id) AS name", "'c' AS constant", "'a' AS y"
    )
    summary = bias_variance(
        Dataset.of(df, "id"), DecisionTree(), FEW_SPLITS, parallelism=4
    )
    assert collect_sorted_rows(summary) == [(-1, 70, 0.0, 0.0, 0.0)]


def test_each_training_category_gets_a_unique_code(spark):
    df = spark.range(120).selectExpr(
        "id", "string(id % 100) AS name", "id % 100 % 3 AS y"
    )
    instances = VectorInstances.of(
        Dataset.of(df, "id"), FEW_SPLITS, DecisionTree().encoding
    )
    assert max(instances.training_sizes) < 100
    for split in range(FEW_SPLITS.n_splits):
        vectors, is_validation = instances.vectors(split), FEW_SPLITS.validates(split)
        codes = {
            row.id % 100: row.features[0]
            for row in vectors.filter(~is_validation).collect()
        }
        assert sorted(codes.values()) == list(range(len(codes)))
        for row in vectors.filter(is_validation).collect():
            assert row.features[0] == codes.get(row.id % 100, len(codes))

    histories = DecisionTree(max_depth=30).cross_validate(
        Dataset.of(df, "id"), FEW_SPLITS, 4
    )
    assert histories.count() == 120


def test_high_cardinality_string_does_not_add_numeric_thresholds(spark):
    df = spark.range(1200).selectExpr(
        "if(id < 3, -double('inf'), id) AS x",
        "string(id % 300) AS name",
        "id DIV 70 % 2 AS y",
    )
    instances = VectorInstances.of(
        Dataset.of(df), None, DecisionTree(max_bins=8).encoding
    )
    ranks, codes = map(set, zip(*(row.features for row in instances.rows.collect())))
    assert (ranks, codes) == (set(range(8)), set(range(300)))

    nodes = RandomForest(max_bins=8, max_depth=8, n_trees=3).fit(Dataset.of(df)).nodes
    thresholds = {node.threshold for node in nodes.filter("feature = 'x'").collect()}
    assert set() < thresholds <= set(range(149, 1199, 150))


def test_default_vector_encoding_replaces_only_infinities(spark):
    values = [-1e300, 1e295, 1e299, float("inf")]
    dataset = Dataset.of(
        spark.createDataFrame([(x, "a") for x in values], "x double, y string")
    )
    vectors = VectorInstances.of(dataset, None, VectorEncoding()).vectors().collect()
    assert sorted(row.features[0] for row in vectors) == [
        *values[:3],
        sys.float_info.max,
    ]


def test_rejects_duplicate_keys(spark):
    df = spark.range(40).selectExpr("id DIV 2 AS id", "double(id) AS x", "'a' AS y")
    with pytest.raises(ValueError, match="the same key"):
        bias_variance(Dataset.of(df, "id"), DecisionTree(), FEW_SPLITS, parallelism=4)


def test_custom_classifier_scores_cached_binned_features_and_resumes(
    inspections, tmp_path, capsys
):
    features_per_call = []

    def score_with_interruption(model, validation_df):
        validation_df.explain()
        features_per_call.append(
            {row.id: list(row.features) for row in validation_df.collect()}
        )
        if len(features_per_call) == 2:
            raise InterruptedError
        return model.transform(validation_df).withColumn("model", F.lit(-1))

    def run_bias_variance(max_iter):
        pipeline = Pipeline(stages=[LogisticRegression(maxIter=max_iter)])
        learner = SparkClassifier(
            pipeline, score_with_interruption, VectorEncoding(n_bins=4)
        )
        return bias_variance(
            inspections, learner, RepeatedKFold((1,), 2), 1, str(tmp_path)
        )

    with pytest.raises(InterruptedError):
        run_bias_variance(max_iter=2)
    binned = BinnedEncoder.fit(inspections).transform(
        inspections.rows, ["inspection_id"], False
    )
    assert run_bias_variance(max_iter=2).first().n_instances == binned.count()
    assert len(features_per_call) == 3 and features_per_call[0] | features_per_call[
        2
    ] == dict(binned.collect())
    assert capsys.readouterr().out.count("InMemoryTableScan") == 3
    with pytest.raises(ValueError, match="another job"):
        run_bias_variance(max_iter=3)


def test_decision_tree_experiment_beats_majority_baseline(
    spark, awkward_dir, inspections
):
    (result,) = experiments.experiment_decision_tree(spark, awkward_dir).collect()
    assert result.error == pytest.approx(result.bias + result.variance)
    assert 0.05 < result.error < 0.4 * majority_baseline_error(inspections)


def test_deeper_trees_have_less_bias(spark, awkward_dir):
    shallow, *deeper = (
        studies.tree_depth_sweep(spark, awkward_dir).orderBy("max_depth").collect()
    )
    assert [row.max_depth for row in (shallow, *deeper)] == [2, 4, 8]
    assert all(row.bias < shallow.bias and row.error < 0.15 for row in deeper)


def test_logistic_regression_handles_class_missing_from_split(spark, awkward_dir):
    dataset = tables.spectra(spark, awkward_dir).usable()
    (result,) = studies.bias_variance_custom_classifier(spark, awkward_dir).collect()
    assert result.n_instances == dataset.rows.filter("band_00 < double('inf')").count()
    assert 0 < result.error < 0.1 * majority_baseline_error(dataset)

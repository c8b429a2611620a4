"""Tests that jobs scale to large or skewed tables."""

import re
import uuid
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from foldwise import (
    A2de,
    Aode,
    RandomForest,
    RepeatedKFold,
    TreeDepthSweep,
    bias_variance,
)
from foldwise.learners.networks import required_feature_sets
from foldwise.operators import quantiles
from foldwise.operators.encoding import BinnedEncoder
from foldwise.operators.partitioning import join_lookup_table
from foldwise.operators.ranking import with_preceding_total, with_tolerant_rank
from foldwise.queries import forests, logs, tables
from foldwise.sources.workspace import measure, get_shared_folder
from tests.comparing import collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so tests can measure skew across tiny partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def max_partition_share(df):
    sizes = [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_large_lookup_join_avoids_broadcast_and_splits_hot_key(
    spark, size_limit, uncoalesced, plan_of
):
    df = spark.range(4000, numPartitions=40).selectExpr(
        "id", "CASE WHEN id % 10 < 8 THEN 0 WHEN id % 10 = 8 THEN id END AS key"
    )
    lookup = measure(spark.range(2000).selectExpr("id AS key", "string(id) AS found"))
    expected = collect_sorted_rows(df.join(lookup.rows, "key", "left"))
    assert collect_sorted_rows(join_lookup_table(df, lookup, ["key"])) == expected

    size_limit(lookup.n_bytes - 1)
    joined_df = join_lookup_table(df, lookup, ["key"])
    assert collect_sorted_rows(joined_df) == expected
    assert "Broadcast" not in plan_of(joined_df)
    assert max_partition_share(joined_df) < 0.5


def test_large_group_is_ranked_across_partitions(spark, size_limit, uncoalesced):
    size_limit(0)
    df = spark.range(1000).selectExpr("id", "id >= 990 AS rare")
    ranked_df = with_preceding_total(
        df, "rank", F.lit(1), by=["rare"], order=[F.col("id")], group_bytes=1
    ).checkpoint()
    assert ranked_df.filter("rank <> id % 990").isEmpty()
    assert max_partition_share(ranked_df) < 0.8


def test_narrow_range_quartiles_avoid_full_sort(spark, size_limit, monkeypatch):
    size_limit(0)
    ranking_spy = Mock(wraps=with_preceding_total)
    monkeypatch.setattr(quantiles, "with_preceding_total", ranking_spy)
    df = spark.range(1, 60_001).selectExpr(
        "1.7e15 + id AS micros", "id DIV 50000 AS tied"
    )
    (bins,) = quantiles.fit_bins(df, ["micros", "tied"])
    assert bins["micros"].cuts == [1.7e15 + rank for rank in (15_000, 30_000, 45_000)]
    assert bins["tied"].cuts == [0]
    assert ranking_spy.call_args.args[0].count() < 1000


def test_scores_within_tolerance_tie_across_rounding_boundary(spark):
    scores = [
        (0, 0, 0.4999999999999),
        (0, 1, 0.5000000000001),
        (0, 2, 0.6),
        (0, 3, 0.49),
    ]
    df = spark.createDataFrame(scores, "group int, feature int, score double")
    ranked_df = with_tolerant_rank(
        df, "rank", "score", by=["group"], tie_break="feature", tolerance=1e-12
    )
    assert [row.feature for row in ranked_df.orderBy("rank").collect()] == [2, 0, 1, 3]


def test_size_estimate_counts_bytes_of_long_strings(spark):
    df = spark.range(10).selectExpr(
        "repeat('é', 500) AS a", "array(repeat('a', 1000)) AS b"
    )
    assert 20_000 < measure(df).n_bytes < 21_000


def test_task_retries_do_not_change_results(
    spark, awkward_dir, size_limit, monkeypatch
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    def predict():
        dataset = tables.inspections(spark, awkward_dir)
        return collect_sorted_rows(
            Aode().cross_validate(dataset, RepeatedKFold(seeds=(1,)))
        )

    expected = predict()
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: original_checkpoint(df.mapInArrow(fail_on_first_attempt, df.schema)),
    )
    size_limit(3000)
    assert predict() == expected


def test_spark_job_count_does_not_grow_with_repeats(spark, awkward_dir):
    def count_jobs(splits):
        sc = spark.sparkContext
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        bias_variance(tables.inspections(spark, awkward_dir), Aode(), splits).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert (
        0
        < count_jobs(RepeatedKFold())
        <= count_jobs(RepeatedKFold(seeds=(1,), n_folds=2))
    )


@pytest.mark.parametrize("table", [tables.inspections, tables.spectra])
def test_encoding_codegen_stays_below_jit_method_size_limit(
    spark, awkward_dir, plan_of, table
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    dataset = table(session, awkward_dir).usable()
    splits = RepeatedKFold()
    df = splits.with_folds(dataset).rows
    code = plan_of(
        BinnedEncoder.fit(dataset).transform(df, [splits.validating_splits()]),
        "codegen",
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_log_scans_prune_columns_and_push_down_filters(spark, awkward_dir, plan_of):
    plan = plan_of(logs.class_decomposition(spark, awkward_dir))
    assert "EqualTo(model,-1)" in plan
    assert "scored_at" not in plan and "fold_no" not in plan


def test_forest_vote_shuffles_once_and_stays_in_jvm(spark, awkward_dir, plan_of):
    plan = plan_of(forests.forest_count_vote(spark, awkward_dir))
    assert plan.count("hashpartitioning") == 1
    assert not any(
        node in plan for node in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_trees_score_large_scan_without_shuffle(spark, awkward_dir, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    plan = plan_of(forests.forest_member_predictions(session, awkward_dir))
    assert "BroadcastHashJoin" in plan and " Exchange" not in plan


@pytest.mark.parametrize(
    "learner",
    [RandomForest(n_trees=2, max_depth=3), TreeDepthSweep(max_depth=3, depths=(1, 2))],
)
def test_cross_validation_traverses_each_tree_once(
    spark, awkward_dir, plan_of, learner
):
    dataset = tables.inspections(spark, awkward_dir)
    plan = plan_of(learner.cross_validate(dataset, RepeatedKFold((1,), 2), 2), "simple")
    assert (plan.count("Join"), plan.count("hashpartitioning")) == (3 + 1, 1)


def test_forest_and_member_predictions_share_one_traversal(spark, awkward_dir, plan_of):
    plan = plan_of(forests.random_forest(spark, awkward_dir), "simple")
    assert (plan.count("Join"), plan.count("FileScan")) == (8 + 1, 1)


def test_size_estimate_bounds_task_memory_usage(spark, awkward_dir):
    dataset = tables.specimens(spark, awkward_dir)
    model_counts = A2de().fit(dataset).counted
    scorer = model_counts.scorer("predictions", with_members=False)
    cells = model_counts.cells.rows.toArrow()
    cell_index = scorer.index_cells(
        cells, dict(enumerate(required_feature_sets(model_counts.networks)))
    )
    null_features = pa.array(
        [[None] * len(dataset.roles.features)], pa.list_(pa.int32())
    )
    list(
        scorer.score(
            pa.record_batch({"features": null_features, "splits": [[0]]}), cell_index
        )
    )
    actual_bytes = cells.nbytes + sum(counts.n_bytes for counts in cell_index.values())
    assert (
        actual_bytes <= sum(model_counts.bytes_by_set().values()) < 1.5 * actual_bytes
    )


def test_only_hot_values_are_split_across_blocks(
    spark, awkward_dir, size_limit, plan_of
):
    model_counts = Aode().fit(tables.specimens(spark, awkward_dir)).counted
    size_limit(0)
    df = spark.range(6000).selectExpr(
        "array(int(if(id < 4000, 0, id % 200 + 1))) AS features"
    )
    blocks_df = model_counts.cut_into_blocks(df)
    assert "rangepartitioning" not in plan_of(blocks_df)
    n_blocks = dict(
        blocks_df.groupBy(F.col("features")[0])
        .agg(F.count_distinct("_block"))
        .collect()
    )
    assert n_blocks.pop(0) > 10 and set(n_blocks.values()) == {1}
    assert max(n for _, n in blocks_df.groupBy("_block").count().collect()) < 1000


def test_rejects_cluster_without_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))

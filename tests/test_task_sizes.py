"""Tests that jobs use more tasks, not larger ones, as the number of groups grows."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from foldwise import Dataset, RandomForest, RepeatedKFold
from foldwise.operators.diagnostics import member_diversity
from tests.comparing import assert_same_rows, collect_sorted_rows

FOREST = RandomForest(n_trees=3, max_depth=2)
SPLITS = RepeatedKFold((1,), 2)


@pytest.fixture
def group_limit(spark):
    """Yield a function that sets the groups-per-task limit for the current test."""
    yield lambda n_groups: spark.conf.set("spark.foldwise.groupsPerTask", str(n_groups))
    spark.conf.unset("spark.foldwise.groupsPerTask")


def make_labelled_dataset(spark):
    df = spark.range(600).selectExpr("id", "id % 50 AS x", "id % 50 DIV 20 AS y")
    return Dataset.of(df, "id")


def max_partition_size(df, partition_col):
    return max(
        n
        for _, n in df.select(partition_col.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    )


def test_forest_limits_prediction_histories_per_task(spark, tmp_path, group_limit):
    expected = collect_sorted_rows(
        FOREST.cross_validate(make_labelled_dataset(spark), SPLITS, 2, str(tmp_path))
    )
    group_limit(250)
    histories_df = FOREST.cross_validate(
        make_labelled_dataset(spark), SPLITS, 2, str(tmp_path)
    ).checkpoint()
    assert max_partition_size(histories_df, F.spark_partition_id()) < 1.5 * 250
    assert collect_sorted_rows(histories_df) == expected


def test_scoring_shuffle_excludes_per_split_encodings(
    spark, tmp_path, size_limit, capsys
):
    df = spark.range(600).selectExpr(
        "id",
        "string(if(id < 9, -id, id % 7)) AS a",
        "string(id % 599 % 300) AS b",
        "id % 7 AS y",
    )
    histories_df = FOREST.cross_validate(Dataset.of(df, "id"), SPLITS, 2, str(tmp_path))
    histories_df.explain("formatted")
    plan = capsys.readouterr().out
    (shuffle_input,) = re.findall(
        r"Exchange\nInput (.*)\nArguments: hashpartitioning", plan
    )
    assert sorted(re.findall(r"(\w+)#", shuffle_input)) == [
        "_folds",
        "features",
        "id",
        "label",
    ]

    size_limit(0)
    no_broadcast_df = FOREST.cross_validate(Dataset.of(df, "id"), SPLITS, 2)
    assert collect_sorted_rows(histories_df) == collect_sorted_rows(no_broadcast_df)


@pytest.mark.parametrize(
    ("key", "is_sound"), [("id", True), ("id % 599", False), ("nullif(id, 7)", False)]
)
def test_key_validation_respects_groups_per_task(spark, group_limit, key, is_sound):
    dataset = Dataset.of(
        spark.range(600).selectExpr(f"{key} AS `a.key`", "1 AS x", "1 AS y"), "a.key"
    )
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    group_limit(50)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    is_valid = dataset.has_sound_key()
    sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert (is_valid, max(stage.numTasks for stage in stages if stage)) == (
        is_sound,
        600 // 50,
    )


def make_duplicated_log(spark):
    """Build a duplicated log for 400 instances and three members, two of them always wrong."""
    return spark.range(2400).selectExpr(
        "1L AS run_id",
        "id % 1200 DIV 3 AS instance_id",
        "int(id % 3) AS model",
        "0 AS repeat_no",
        "0 AS fold_no",
        "0d AS label",
        "int(id % 3 > 0) AS prediction",
        "timestamp(null) AS scored_at",
    )


def test_diversity_shuffles_votes_once_into_small_partitions(
    spark, group_limit, capsys
):
    group_limit(100)
    diversity_df = member_diversity(make_duplicated_log(spark).checkpoint())
    diversity_df.explain()
    plan = capsys.readouterr().out
    assert re.findall(r"hashpartitioning\([^)]*instance_id[^)]*, (\d+)\)", plan) == [
        "24"
    ]
    assert_same_rows(collect_sorted_rows(diversity_df), [(1, 1200, 2 / 3, 1 / 3)])

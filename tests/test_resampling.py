"""Tests for cross-validation fold assignment and storage."""

import pytest
from pyspark.errors import PySparkException

from foldwise import Dataset, RepeatedKFold
from foldwise.operators.resampling import (
    fold_assignments,
    training_counts_agg,
    write_folds,
)
from tests.comparing import collect_sorted_rows


def make_range_dataset(spark, n_rows):
    return Dataset.of(
        spark.range(n_rows).selectExpr("id", "1.0d AS x", "'a' AS y"), "id"
    )


def test_folds_depend_only_on_seed_and_key(spark):
    folds_df = fold_assignments(
        make_range_dataset(spark, 10), RepeatedKFold(seeds=(3592,))
    )
    assert [row[-1] for row in collect_sorted_rows(folds_df)] == [
        1,
        1,
        0,
        2,
        1,
        2,
        0,
        2,
        2,
        2,
    ]


@pytest.mark.parametrize("n_folds", [2, 5])
def test_training_counts_agg_matches_per_split_counts(spark, n_folds):
    splits = RepeatedKFold(seeds=(1, 2), n_folds=n_folds)
    df = splits.with_stored_folds(make_range_dataset(spark, 200)).rows
    expected = [
        df.filter(~splits.validates(split)).count() for split in range(splits.n_splits)
    ]
    assert df.agg(training_counts_agg(splits)).first()[0] == expected


def test_written_folds_are_disjoint_and_cover_all_rows(spark, tmp_path):
    validation_ids = []
    for train_df, validation_df in write_folds(
        make_range_dataset(spark, 90), str(tmp_path / "folds")
    ):
        ids = [row.id for row in validation_df.collect()]
        assert sorted(ids + [row.id for row in train_df.collect()]) == list(range(90))
        validation_ids += ids
    assert sorted(validation_ids) == list(range(90))


def test_duplicate_rows_without_key_are_assigned_folds_independently(spark):
    dataset = Dataset.of(make_range_dataset(spark, 300).rows.drop("id"))
    sizes_df = (
        fold_assignments(dataset, RepeatedKFold(seeds=(1,))).groupBy("fold_no").count()
    )
    assert [70 < n < 130 for _, n in collect_sorted_rows(sizes_df)] == [True] * 3


def test_rejects_null_key(spark):
    df = spark.createDataFrame([(None, 1.0, "a")], "id int, x double, y string")
    with pytest.raises(PySparkException, match="key must not be null"):
        fold_assignments(Dataset.of(df, "id"), RepeatedKFold()).collect()


@pytest.mark.parametrize("settings", [{"seeds": ()}, {"n_folds": 1}])
def test_rejects_invalid_split_settings(settings):
    with pytest.raises(ValueError):
        RepeatedKFold(**settings)

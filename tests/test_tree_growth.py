"""Compare trees trained for all splits at once with MLlib trees fitted per split."""

import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from foldwise import Dataset, DecisionTree, RepeatedKFold, TreeDepthSweep
from tests.comparing import collect_sorted_rows

SPLITS = RepeatedKFold((1,), 3)


def make_mixed_table(spark, n_classes):
    """Build a dataset with numeric, duplicate, constant and categorical features.

    The categorical features cover low cardinality, higher cardinality and rare values.
    """
    df = spark.range(400).selectExpr(
        "id",
        "pmod(hash(id, 1), 90) AS x",
        "x AS copy",
        "7 AS constant",
        "string(pmod(hash(id, 2), 4)) AS few",
        "string(if(id < 5, 20 + id, pmod(hash(id, 3), 9))) AS many",
        f"(x DIV 25 + int(few) % 3 + int(many) % 2 + int(id % 9 = 0)) % {n_classes} AS y",
    )
    return Dataset.of(df, "id")


@pytest.mark.parametrize("n_classes", [2, 4])
def test_depth_sweep_matches_mllib_without_fitting_per_split(
    spark, tmp_path, monkeypatch, n_classes
):
    dataset = make_mixed_table(spark, n_classes)
    sweep = TreeDepthSweep(max_depth=5, depths=())
    expected = collect_sorted_rows(
        DecisionTree(max_depth=5).cross_validate(dataset, SPLITS, 3).drop("model")
    )
    monkeypatch.setattr(DecisionTreeClassifier, "fit", None)
    assert (
        collect_sorted_rows(
            sweep.cross_validate(dataset, SPLITS, 1, str(tmp_path)).drop("model")
        )
        == expected
    )

    completed_level_files = set(tmp_path.glob("level-[0-3]/part-*"))
    (tmp_path / "level-4" / "_SUCCESS").unlink()
    assert (
        collect_sorted_rows(
            sweep.cross_validate(dataset, SPLITS, 1, str(tmp_path)).drop("model")
        )
        == expected
    )
    assert set(tmp_path.glob("level-[0-3]/part-*")) == completed_level_files

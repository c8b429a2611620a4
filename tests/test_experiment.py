"""End-to-end tests for experiments: naming, CLI arguments, output directories and resuming."""

import csv
import os
import random
import shutil
import subprocess
import sys
from collections import Counter
from math import ceil, prod
from pathlib import Path
from statistics import mean

import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from foldwise import (
    RepeatedKFold,
    run_batch,
    run_experiment,
)
from foldwise.cli import main
from foldwise.plans import experiment
from foldwise.queries import experiments, studies, tables
from foldwise.sources.datasets import read_dataset, with_file_positions
from foldwise.sources.results import read_results
from tests.comparing import collect_sorted_rows

TOY_FILE_NAME = "toy [1].v2.parquet"


@pytest.fixture
def input_folder(spark, tmp_path):
    """Write a 90-row dataset (10 unusable) whose only feature determines the label."""
    df = spark.range(90).selectExpr(
        "id", "string(nullif(id % 9, 0)) AS x", "id % 3 AS y"
    )
    df.write.parquet(str(tmp_path / "in" / TOY_FILE_NAME))
    return str(tmp_path / "in")


@pytest.fixture
def two_splits(monkeypatch):
    """Limit cross-validation to two splits so tree experiments need fewer fits."""
    monkeypatch.setattr(experiment, "RepeatedKFold", lambda: RepeatedKFold((1,), 2))


def get_modification_times(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


@pytest.mark.parametrize(
    "arguments",
    [
        ["aode"],
        ["aode", "1", "extra"],
        ["aode", "0"],
        ["NaiveBayes", "1"],
        ["kdb", "1"],
        ["kdb-k.two", "1"],
        ["kdb-k.1-k.2", "1"],
        ["aode-k.1", "1"],
        ["decisiontree-depth.31", "1"],
    ],
    ids=" ".join,
)
def test_cli_rejects_invalid_arguments_before_starting_spark(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(["in", "out", "data.parquet", *arguments])
    assert exc_info.value.code == 2


def test_cli_writes_headerless_csv_and_does_not_overwrite(input_folder, tmp_path):
    arguments = [input_folder, str(tmp_path / "out"), TOY_FILE_NAME, "kdb-k.1", "2"]
    main(arguments)
    (part_file,) = (tmp_path / "out" / "kdb-k.1-toy [1].csv").glob("part-*")
    (row,) = csv.reader(part_file.read_text().splitlines())
    assert (row[0], row[4:]) == ("-1", ["kdb-k.1", "toy [1]"])
    assert float(row[1]) < 0.02

    mtimes_before = get_modification_times(tmp_path / "out")
    with pytest.raises(FileExistsError):
        main(arguments)
    assert get_modification_times(tmp_path / "out") == mtimes_before


def test_unusable_rows_are_quarantined_and_counted(spark, input_folder, tmp_path):
    report = run_experiment(
        spark, input_folder, str(tmp_path), TOY_FILE_NAME, "naivebayes"
    )
    rejected_df = spark.read.parquet(report.rejected_folder)
    assert report.n_rejected == rejected_df.filter("bad_columns = 'x'").count() == 10


def test_id_column_is_a_feature_when_key_is_disabled(spark, input_folder, tmp_path):
    report = run_experiment(
        spark, input_folder, str(tmp_path), TOY_FILE_NAME, "aode", key=""
    )
    assert collect_sorted_rows(
        read_results(spark, report.result_folder).select("model")
    ) == [(-1,), (0,), (1,)]


def test_resumed_run_reuses_completed_fits(
    spark, input_folder, tmp_path, two_splits, monkeypatch
):
    original_fit = DecisionTreeClassifier.fit
    seeds = []

    def interrupt_second_fit(estimator, df):
        seeds.append(estimator.getSeed())
        if len(seeds) == 2:
            raise InterruptedError
        return original_fit(estimator, df)

    monkeypatch.setattr(DecisionTreeClassifier, "fit", interrupt_second_fit)
    arguments = (
        spark,
        input_folder,
        str(tmp_path / "out"),
        TOY_FILE_NAME,
        "decisiontree-depth.2",
    )
    with pytest.raises(InterruptedError):
        run_experiment(*arguments)
    assert read_results(spark, run_experiment(*arguments).result_folder).count() == 1
    assert seeds == [1, 2, 2]


def test_cli_uses_work_dir_under_output_and_cleans_up_checkpoints(
    input_folder, tmp_path
):
    arguments = input_folder, str(tmp_path), TOY_FILE_NAME, "naivebayes", "1"
    command = [sys.executable, "-m", "foldwise", *arguments]
    spark_conf = [
        "spark.master local[2]",
        "spark.ui.enabled false",
        "spark.sql.shuffle.partitions 2",
    ]
    (tmp_path / "spark-defaults.conf").write_text("\n".join(spark_conf))
    environment = os.environ | {"SPARK_CONF_DIR": str(tmp_path)}
    subprocess.run(
        command, cwd=Path(__file__).parents[1], env=environment, check=True, timeout=300
    )
    assert list(tmp_path.glob("_work/*/foldwise/rejected-*"))
    assert not list(tmp_path.glob("_work/*/rdd-*"))


def test_batch_resumes_without_rerunning_completed_experiments(
    spark, input_folder, tmp_path
):
    def run_toy_batch(**kwargs):
        algorithms = ["naivebayes", "aode"]
        output_dir = str(tmp_path / "out")
        return run_batch(
            spark, input_folder, output_dir, [TOY_FILE_NAME], algorithms, **kwargs
        )

    assert run_toy_batch(max_experiments=1).count() == 1
    mtimes_before = get_modification_times(tmp_path / "out" / "naivebayes-toy [1].csv")
    # Simulate a partially written result.
    (tmp_path / "out" / "aode-toy [1].csv").mkdir()
    (tmp_path / "out" / "aode-toy [1].csv" / "part-0.csv").write_text("7,0.9,0.")

    expected = [(-1, "aode"), (-1, "naivebayes"), (0, "aode")]
    assert collect_sorted_rows(run_toy_batch().select("model", "algorithm")) == expected
    assert (
        get_modification_times(tmp_path / "out" / "naivebayes-toy [1].csv")
        == mtimes_before
    )
    assert len(list((tmp_path / "out").glob(".unfinished-*/part-0.csv"))) == 1


@pytest.mark.parametrize(
    ("file_names", "algorithms", "message"),
    [
        ([TOY_FILE_NAME], ["aode", "kdb"], "kdb-k.N"),
        ([TOY_FILE_NAME, "absent.parquet"], ["aode"], "absent.parquet"),
        ([TOY_FILE_NAME], ["aode", "aode"], "share a result folder"),
    ],
)
def test_batch_is_validated_before_running(
    spark, input_folder, tmp_path, file_names, algorithms, message
):
    with pytest.raises(Exception, match=message):
        run_batch(spark, input_folder, str(tmp_path / "out"), file_names, algorithms)
    assert not (tmp_path / "out").exists()


def test_keyless_table_error_is_close_to_reference_on_different_folds(
    spark, awkward_dir
):
    questionnaires_df = tables.questionnaires(spark, awkward_dir).drop(
        "rooms", "renewed"
    )
    columns = list(zip(*questionnaires_df.dropna().collect()))
    for col_idx in (0, 1, 3, 4):
        sorted_values = sorted(columns[col_idx])
        cuts = {
            sorted_values[ceil(len(sorted_values) * quartile / 4) - 1]
            for quartile in (1, 2, 3)
        }
        columns[col_idx] = [
            sum(cut <= value for cut in cuts) for value in columns[col_idx]
        ]
    rows = list(zip(*columns))
    cardinalities = [len(set(values)) for values in columns]

    def score_class(row, label, counts):
        n = counts[5, label, label]
        return (n + 1) * prod(
            (counts[i, row[i], label] + 1) / (n + cardinalities[i]) for i in range(5)
        )

    errors = []
    folds = random.Random(0).choices(range(3), k=len(rows))
    for held_out in range(3):
        training_rows = [row for row, fold in zip(rows, folds) if fold != held_out]
        counts = Counter(
            (i, value, row[5]) for row in training_rows for i, value in enumerate(row)
        )
        for row in [row for row, fold in zip(rows, folds) if fold == held_out]:
            _, prediction = max(
                (score_class(row, label, counts), label) for label in (1, 2, 10)
            )
            errors.append(prediction != row[5])

    (result,) = experiments.experiment_keyless_table(spark, awkward_dir).collect()
    assert result.error == pytest.approx(mean(errors), abs=0.01)
    assert experiments.experiment_keyless_table(spark, awkward_dir).collect() == [
        result
    ]


def test_file_positions_are_unique_and_stable_across_paths_and_partitioning(
    spark, tmp_path
):
    duplicates_df = spark.range(60, numPartitions=3).selectExpr(
        "'a' AS x", "id % 2 AS part"
    )
    duplicates_df.write.partitionBy("part").parquet(str(tmp_path / "first"))
    shutil.copytree(tmp_path / "first", tmp_path / "copy")

    def read_with_positions(name):
        return collect_sorted_rows(
            with_file_positions(read_dataset(spark, str(tmp_path), name), "place")
        )

    expected = read_with_positions("first")
    assert len({position for position, *_ in expected}) == 60
    spark.conf.set("spark.sql.files.maxPartitionBytes", 100)
    try:
        assert read_with_positions("copy") == expected
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_rare_value_is_lost_by_binning_but_preserved_by_discrete_encoding(
    spark, tmp_path
):
    spark.range(200).selectExpr(
        "int(id % 8 = 0) AS complaints",
        "nullif(id > 0, false) AS renewed",
        "complaints AS rating",
    ).write.parquet(str(tmp_path / "survey_forms.parquet"))
    errors_df = studies.bias_variance_discrete_features(spark, str(tmp_path))
    assert dict(errors_df.select("encoding", "error").collect()) == {
        "binned": pytest.approx(24 / 199),
        "discrete": 0,
    }

"""Tests for quantile binning, dictionary encoding and the encoders built on them."""

import random
from bisect import bisect_left, bisect_right
from math import ceil, inf, isnan, nan

import pytest

from foldwise import Dataset, RepeatedKFold
from foldwise.operators.dictionaries import Dictionary, numeric_categories
from foldwise.operators.encoding import BinnedEncoder, PerSplitEncoder, RawEncoder
from foldwise.operators.quantiles import Bins, describe_bins, exact_quantiles, fit_bins
from foldwise.queries import preparation, tables
from tests.comparing import assert_same_rows, collect_sorted_rows


def make_single_column_df(spark, values, data_type):
    return spark.createDataFrame([(value,) for value in values], f"x {data_type}")


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        (range(1, 9), Bins([2, 4, 6], first_occupied=0)),
        ([5, 5, 5], Bins([5], first_occupied=1)),
        ([0] * 7 + [1], Bins([0], first_occupied=1)),
        ([None], Bins([], first_occupied=1)),
    ],
)
def test_cut_points_are_distinct_quartiles(spark, values, bins):
    assert fit_bins(make_single_column_df(spark, values, "int"), ["x"]) == [{"x": bins}]


def test_quantiles_are_exact_for_any_distribution(spark, either_path):
    rng = random.Random(0)
    samplers = {
        "crowded": lambda: 1.7e12 + rng.random(),
        "scattered": lambda: rng.choice([-1, 1]) * 10 ** rng.uniform(-320, 308),
        "hot": lambda: rng.choice([0.0, -0.0, rng.gauss(0, 1)]),
        "extreme": lambda: rng.choice(
            [inf, -inf, 1.7e308, -1.7e308, 5e-324, nan, None]
        ),
    }
    columns = {
        name: [sampler() for _ in range(501)] for name, sampler in samplers.items()
    }
    schema = ", ".join(f"{name} double" for name in columns)
    df = spark.createDataFrame(list(zip(*columns.values())), schema)

    expected = set()
    for name, values in columns.items():
        sorted_values = sorted(
            value for value in values if value is not None and not isnan(value)
        )
        for quantile in range(1, 7):
            cut = sorted_values[ceil(len(sorted_values) * quantile / 7) - 1]
            expected.add(
                (
                    0,
                    name,
                    quantile,
                    cut,
                    bisect_left(sorted_values, cut),
                    len(sorted_values),
                )
            )
    assert (
        set(collect_sorted_rows(exact_quantiles(df, list(columns), n_bins=7)))
        == expected
    )


def test_constant_column_reports_empty_first_bin(spark):
    report_df = describe_bins(
        exact_quantiles(make_single_column_df(spark, [5, 5, None], "int"), ["x"])
    )
    assert collect_sorted_rows(report_df.drop("split", "feature")) == [
        (0, None, 5.0, 0),
        (1, 5.0, None, 2),
    ]


def test_written_bin_counts_match_report(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "binned")
    report_df = preparation.quantile_discretize(spark, awkward_dir, output_dir)
    binned_df = spark.read.parquet(output_dir)
    unpivoted_df = binned_df.unpivot(
        [], binned_df.columns[1:-1], "feature", "bin"
    ).dropna()
    assert collect_sorted_rows(
        unpivoted_df.groupBy("feature", "bin").count()
    ) == collect_sorted_rows(report_df.filter("n > 0").select("feature", "bin", "n"))


def test_approximate_cut_points_are_within_rank_error_bound(spark, awkward_dir):
    source = tables.spectra(spark, awkward_dir).rows.toArrow().to_pydict()
    cuts = preparation.quantile_cuts_approx(spark, awkward_dir).collect()
    assert len(cuts) == 3 * 24
    for feature, quartile, n, cut in cuts:
        values = sorted(x for x in source[feature] if x is not None and not isnan(x))
        assert n == len(values) and cut in values
        assert bisect_left(values, cut) <= (quartile / 4 + 0.001) * n + 1
        assert bisect_right(values, cut) >= (quartile / 4 - 0.001) * n - 1


@pytest.mark.parametrize(
    ("values", "kind", "by_code"),
    [
        (["b", "a", "c", "c", None], "string", ["c", "a", "b"]),
        ([2, 10, 1], "int", ["1", "10", "2"]),
        (["\U0001f40c", "～", ""], "string", ["", "～", "\U0001f40c"]),
    ],
)
def test_strings_are_encoded_by_frequency_then_code_point(
    spark, either_path, values, kind, by_code
):
    assert (
        Dictionary.fit(make_single_column_df(spark, values, kind), ["x"]).values_of("x")
        == by_code
    )


def test_zero_is_the_first_numeric_category(spark):
    df = make_single_column_df(spark, [-1.0, -0.0, 0.0, 3.0, -5.0, nan], "double")
    categories_df = numeric_categories(df, ["x"]).select("code", "value", "n")
    assert collect_sorted_rows(categories_df) == [
        (0, 0, 2),
        (1, -5, 1),
        (2, -1, 1),
        (3, 3, 1),
    ]


def test_column_with_sixteen_distinct_values_stays_continuous(spark):
    df = spark.range(1000).selectExpr("id % 15 AS few", "id % 16 AS more", "id")
    assert {row.feature for row in numeric_categories(df, df.columns).collect()} == {
        "few"
    }


def test_encoded_questionnaires_match_dictionary_codes(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "coded")
    entries = preparation.discrete_passthrough(spark, awkward_dir, output_dir).collect()
    codes = {(entry.feature, entry.value): entry.code for entry in entries}
    expected = [
        tuple(
            codes.get((name, str(value).lower()), value)
            for name, value in row.asDict().items()
        )
        for row in tables.questionnaires(spark, awkward_dir).collect()
    ]
    assert_same_rows(collect_sorted_rows(spark.read.parquet(output_dir)), expected)


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            BinnedEncoder,
            [(1, 0, [0, 0]), (2, None, [None, None]), (3, None, [1, None])],
        ),
        (
            RawEncoder,
            [(1, 0, [0.0, 0.0]), (2, None, [None, None]), (3, None, [None, None])],
        ),
    ],
)
def test_reloaded_encoder_maps_unseen_values_to_null(spark, tmp_path, kind, expected):
    schema = "id int, x double, s string, y string"
    training_rows = [(1, 1.0, "a", "p"), (2, 1.0, "a", "p"), (3, 2.0, "b", "q")]
    kind.fit(Dataset.of(spark.createDataFrame(training_rows, schema), "id")).save(
        str(tmp_path / "saved")
    )

    new_rows = [(1, 1.0, "a", "p"), (2, 0.5, "A", "r"), (3, 99.0, None, None)]
    encoder = kind.load(spark, str(tmp_path / "saved"))
    assert encoder.cardinalities == [2, 2]
    assert (
        collect_sorted_rows(
            encoder.transform(spark.createDataFrame(new_rows, schema), ["id"])
        )
        == expected
    )


def test_validation_rows_do_not_leak_into_split_encoding(spark):
    splits = RepeatedKFold(seeds=(1,), n_folds=2)
    df = spark.range(60).selectExpr(
        "id", "double(id) AS x", "string(id % 4) AS s", "'a' AS y"
    )
    data_with_folds = splits.with_stored_folds(Dataset.of(df, "id"))
    modified_df = data_with_folds.rows.selectExpr(
        "id",
        "if(_folds[0] = 0, -x, x) AS x",
        "if(_folds[0] = 0, 'new', s) AS s",
        "y",
        "_folds",
    )
    before = PerSplitEncoder.fit(data_with_folds, splits)
    after = PerSplitEncoder.fit(data_with_folds.with_rows(modified_df), splits)
    assert (after.bins[0], after.cardinalities[0]) == (
        before.bins[0],
        before.cardinalities[0],
    )
    assert after.bins[1] != before.bins[1]

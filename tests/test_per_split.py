"""Tests for cross-validation with per-split encoding against independent fits of each split."""

import random
from bisect import bisect_right
from math import ceil, inf, nan

import pyarrow as pa
import pytest

from foldwise import BayesNetwork, Dataset, NaiveBayes, RepeatedKFold
from foldwise.kernels.partial_counts import count_partition
from tests.comparing import assert_same_rows, collect_sorted_rows

SPLITS = RepeatedKFold((1, 2), 3)
CLASSES = "pq"


def make_edge_case_table(spark):
    """Build a dataset with nulls, NaN, infinities, tied cuts, empty strings and many unseen categories."""
    rng = random.Random(5)
    rows = [
        (
            key,
            (
                rng.choice([None, nan, inf, -inf, -0.0])
                if key % 6 == 0
                else rng.gauss(0, 1)
            ),
            rng.choice([0, 0, 1, 2]),
            rng.choice([None, "", *"aaaabbbbcccc"]),
            rng.choice(["x", "y", str(key), str(key), str(key)]),
            rng.choice([None, *"pppppppqqqq"]),
        )
        for key in range(120)
    ]
    schema = "id long, x double, n int, s string, t string, y string"
    return Dataset.of(spark.createDataFrame(rows, schema), "id")


def reference_posterior(row, training_rows):
    """Return class probabilities for a Bayesian network in which ``t`` depends on ``s``."""

    def fit_binner(column):
        values = sorted(other[column] for other in training_rows)
        cuts = sorted(
            {values[ceil(len(values) * quartile / 4) - 1] for quartile in (1, 2, 3)}
        )
        return lambda other: bisect_right(cuts, other[column])

    def likelihood(get_value, matching_rows):
        n_values = len(set(map(get_value, training_rows)))
        return (
            sum(get_value(other) == get_value(row) for other in matching_rows) + 1
        ) / (len(matching_rows) + n_values)

    joints = []
    for label in CLASSES:
        class_rows = [other for other in training_rows if other.y == label]
        joint = (
            (len(class_rows) + 1)
            * likelihood(fit_binner("x"), class_rows)
            * likelihood(fit_binner("n"), class_rows)
        )
        joint *= likelihood(lambda other: other.s, class_rows)
        joint *= likelihood(
            lambda other: other.t, [other for other in class_rows if other.s == row.s]
        )
        joints.append(joint)
    return [joint / sum(joints) for joint in joints]


def test_per_split_scores_match_independent_fits_on_edge_cases(spark, either_path):
    data = make_edge_case_table(spark)
    learner = BayesNetwork(parents={"t": ["s"]}, encode_per_split=True)
    rows = SPLITS.with_folds(data.usable()).rows.collect()
    expected_histories = []
    expected_probabilities = []
    for row in rows:
        row_prefix, folds = (row.id, -1, CLASSES.index(row.y)), row["_folds"]
        scores = [
            reference_posterior(
                row, [other for other in rows if other["_folds"][repeat] != fold]
            )
            for repeat, fold in enumerate(folds)
        ]
        expected_histories.append(
            (*row_prefix, folds, [int(q > p + 1e-9) for p, q in scores])
        )
        expected_probabilities += [(*row_prefix, posterior) for posterior in scores]
    assert_same_rows(
        collect_sorted_rows(learner.cross_validate(data, SPLITS)), expected_histories
    )
    assert_same_rows(
        collect_sorted_rows(learner.cross_validate_probabilities(data, SPLITS)),
        expected_probabilities,
    )


def test_only_rows_with_split_dependent_bins_are_encoded_multiple_times(spark):
    df = spark.range(4000).selectExpr(
        "id", "double(id) AS x", "string(id % 40) AS s", "1 AS y"
    )
    encoded = NaiveBayes(encode_per_split=True).encode(Dataset.of(df, "id"), SPLITS)
    n_borderline = 4000 - encoded.validation.count()
    assert 0 < n_borderline < 400
    assert encoded.borderline.count() == 2 * n_borderline
    assert encoded.training.instances.count() == 4000 + 3 * n_borderline


@pytest.mark.parametrize("feature", ["double(id % 2)", "string(id % 2)"])
def test_supports_all_numeric_or_all_string_features(spark, feature):
    data = Dataset.of(
        spark.range(60).selectExpr("id", f"{feature} AS x", "id % 2 AS y"), "id"
    )
    histories_df = NaiveBayes(encode_per_split=True).cross_validate(data, SPLITS)
    expected = [(key, [key % 2] * 2) for key in range(60)]
    assert sorted(histories_df.select("id", "predictions").collect()) == expected


@pytest.mark.parametrize(
    ("n_rows", "key", "message"),
    [(9, "id % 8", "same key"), (9, "nullif(id, 7)", "key"), (0, "id", "no row")],
)
def test_rejects_duplicate_keys_null_keys_and_empty_tables(spark, n_rows, key, message):
    data = Dataset.of(
        spark.range(n_rows).selectExpr(f"{key} AS id", "1d AS x", "1 AS y"), "id"
    )
    with pytest.raises(Exception, match=message):
        NaiveBayes(encode_per_split=True).cross_validate(data, SPLITS).collect()


def test_counts_batch_with_single_split_and_multi_split_rows():
    batch = pa.record_batch(
        {"features": [[0], [0]], "label": [0, 0], "splits": [[0, 2], [2]]}
    )
    counts = [
        output_batch["n"][0].as_py()
        for output_batch in count_partition(iter([batch]), [(0,)], 3, False)
    ]
    assert list(map(sum, zip(*counts))) == [1, 0, 2]

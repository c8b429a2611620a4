"""Tests for bias-variance decomposition of prediction logs and for ensemble voting."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.operators import prediction_log, voting
from foldwise.operators.decomposition import decompose
from foldwise.queries import logs
from tests.comparing import assert_same_rows, collect_sorted_rows

LOG_SCHEMA = "run_id long, instance_id long, model int, repeat_no int, label double, prediction int"
SCORE_SCHEMA = "id int, n_classes int, label int, members array<struct<scores: array<double>, model: int>>"


def make_prediction_log(spark, histories, repeat_step=1):
    rows = [
        (1, instance_id, -1, repeat * repeat_step, float(label), int(prediction))
        for instance_id, (label, predictions) in enumerate(histories)
        for repeat, prediction in enumerate(predictions)
    ]
    return spark.createDataFrame(rows + rows[::3], LOG_SCHEMA)


@pytest.mark.parametrize("repeat_step", [1, -1, 10**8])
def test_error_decomposes_into_bias_and_variance(spark, repeat_step):
    predictions = ["0000000000", "0000000111", "1111110000", "0000011122", "1111100000"]
    log_df = make_prediction_log(spark, zip([0, 0, 0, 2, 1], predictions), repeat_step)
    instances_df = decompose(prediction_log.build_histories(log_df))
    assert_same_rows(
        collect_sorted_rows(
            instances_df.select("instance_id", "central", "error", "bias", "variance")
        ),
        [
            (0, 0, 0.0, 0.0, 0.0),
            (1, 0, 0.3, 0.0, 0.3),
            (2, 1, 0.6, 0.6, 0.0),
            (3, 0, 0.8, 0.8, 0.0),
            (4, 0, 0.5, 0.5, 0.0),
        ],
    )
    assert_same_rows(
        collect_sorted_rows(prediction_log.summarize_models(log_df)),
        [(1, -1, 5, 0.44, 0.38, 0.06)],
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3), st.lists(st.integers(0, 3), min_size=1, max_size=10)
        ),
        min_size=20,
    )
)
def test_summaries_match_reference_implementation(spark, histories):
    totals = Counter()
    for label, predictions in histories:
        central = min(
            predictions,
            key=lambda prediction: (-predictions.count(prediction), prediction),
        )
        totals[central == label] += (
            1 - predictions.count(label) / len(predictions)
        ) / len(histories)
    expected = (
        1,
        -1,
        len(histories),
        totals.total(),
        totals[False] + 0.0,
        totals[True] + 0.0,
    )
    assert_same_rows(
        collect_sorted_rows(
            prediction_log.summarize_models(make_prediction_log(spark, histories))
        ),
        [expected],
    )


def test_empty_log_returns_empty_summary(spark):
    assert prediction_log.summarize_models(make_prediction_log(spark, [])).isEmpty()


def test_sampled_summary_samples_by_instance_and_includes_every_model(spark, tmp_path):
    spark.sql(
        """SELECT if(instance_id = 0, 2L, 1L) AS run_id, instance_id, int(model), int(repeat_no),
                  0d AS label, int(instance_id % 2 * (repeat_no % 2)) AS prediction
           FROM range(3000) AS instances(instance_id), range(-1, 1) AS models(model),
                range(4) AS repeats(repeat_no), range(2) AS copies"""
    ).write.parquet(str(tmp_path / "eval_predictions.parquet"))
    summary_rows = collect_sorted_rows(logs.sampled_model_summary(spark, str(tmp_path)))
    assert summary_rows == collect_sorted_rows(
        logs.sampled_model_summary(spark, str(tmp_path))
    )

    ensemble, member, *unsampled = summary_rows
    _, _, n_sampled, error, bias, variance = ensemble
    assert member[2:] == ensemble[2:]
    assert 240 < n_sampled < 360
    assert (bias, variance) == (0, error) and error == pytest.approx(0.25, abs=0.05)
    assert unsampled == [(2, -1, 0, None, None, None), (2, 0, 0, None, None, None)]


def test_confident_member_wins_soft_vote_but_not_hard_vote(spark):
    members = [([0.4, 0.6], 2), ([0.9, 0.1], 0), ([0.4, 0.6], 1), ([0.0, 0.0], 3)]
    scores_df = spark.createDataFrame([(1, 2, 0, members)], SCORE_SCHEMA)
    assert_same_rows(
        collect_sorted_rows(voting.soft_vote(scores_df, ["id"])), [(1, 3, 0, 1.7)]
    )
    assert collect_sorted_rows(voting.hard_vote(scores_df, ["id"])) == [(1, 3, 1, 2)]
    assert collect_sorted_rows(voting.member_predictions(scores_df, [])) == [
        (-1, 0),
        (0, 0),
        (1, 1),
        (2, 1),
    ]
    assert_same_rows(
        collect_sorted_rows(voting.member_brier_scores(scores_df, [])),
        [(-1, 1, 2 * (1.3 / 3) ** 2), (0, 1, 0.02), (1, 1, 0.72), (2, 1, 0.72)],
    )

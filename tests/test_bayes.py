"""Tests for the Bayesian learners, using the textbook weather dataset and equivalence checks."""

from dataclasses import replace
from itertools import combinations

import pytest

from foldwise import (
    A2de,
    Aode,
    BayesModel,
    BayesNetwork,
    Dataset,
    Kdb,
    NaiveBayes,
    RandomKdb,
    RepeatedKFold,
    SelectiveA2de,
    bias_variance,
)
from foldwise.operators.counting import TextTrainingSet
from foldwise.operators.information import (
    choose_parents,
    class_mutual_information,
    feature_dependence,
)
from foldwise.queries import statistics, tables
from tests.comparing import assert_same_rows, collect_sorted_rows

WEATHER_SCHEMA = "outlook string, temperature string, humidity string, wind string"
WEATHER = """
    sunny hot high weak no
    sunny hot high strong no
    overcast hot high weak yes
    rain mild high weak yes
    rain cool normal weak yes
    rain cool normal strong no
    overcast cool normal strong yes
    sunny mild high weak no
    sunny cool normal weak yes
    rain mild normal weak yes
    sunny mild normal strong yes
    overcast mild high strong yes
    overcast hot normal weak yes
    rain mild high strong no"""
FEW_SPLITS = RepeatedKFold(seeds=(1, 2, 3), n_folds=2)


@pytest.fixture(scope="module")
def weather(spark):
    rows = [line.split() for line in WEATHER.strip().splitlines()]
    return Dataset.of(spark.createDataFrame(rows, f"{WEATHER_SCHEMA}, play string"))


@pytest.fixture(scope="module")
def new_day(spark):
    return spark.createDataFrame([("sunny", "cool", "high", "strong")], WEATHER_SCHEMA)


@pytest.fixture(scope="module")
def inspections(spark, awkward_dir):
    return tables.inspections(spark, awkward_dir)


@pytest.mark.parametrize(
    ("learner", "probability"),
    [
        (NaiveBayes(), 0.735314),
        (Kdb(k=1), 0.561404),
        (Kdb(k=2), 0.605678),
        (Aode(), 0.629632),
        (Aode(combine="joint"), 0.627275),
        (A2de(), 0.578166),
        (A2de(combine="joint"), 0.588020),
        # Two of the six members have tied scores, and ties resolve to the majority class.
        (A2de(combine="vote"), 4 / 6),
    ],
    ids=repr,
)
def test_posteriors_match_exact_fractions(weather, new_day, learner, probability):
    result = learner.fit(weather).transform(new_day, ["outlook"]).first()
    assert (result.prediction, result.probability) == (
        "no",
        pytest.approx(probability, abs=1e-6),
    )


def test_reloaded_model_scores_each_member(spark, weather, new_day, tmp_path):
    Aode().fit(weather).save(str(tmp_path / "model"))
    scores_df = BayesModel.load(spark, str(tmp_path / "model")).transform_by_members(
        new_day, ["wind"]
    )
    member_scores = [0.587156, 0.510204, 0.821168, 0.600000]
    actual = [
        row.score for row in scores_df.filter("label = 'no'").orderBy("model").collect()
    ]
    assert actual == pytest.approx([sum(member_scores), *member_scores], abs=2e-6)


@pytest.mark.parametrize(
    "learner", [NaiveBayes(), Aode(), A2de(combine="joint")], ids=repr
)
def test_falls_back_to_prior_when_all_feature_values_are_unknown(
    spark, weather, learner
):
    unknown_df = spark.createDataFrame([(None, "freezing", None, "")], WEATHER_SCHEMA)
    result_df = learner.fit(weather).transform(unknown_df, ["wind"])
    assert_same_rows(collect_sorted_rows(result_df), [("", -1, 0, "yes", 10 / 16)])


@pytest.mark.parametrize("learner", [NaiveBayes(), Aode(combine="joint")], ids=repr)
def test_unseen_value_is_equivalent_to_dropping_feature(spark, weather, learner):
    input_df = spark.createDataFrame(
        [("sunny", "cool", "high", "gusty")], WEATHER_SCHEMA
    )
    without_wind = Dataset.of(weather.rows.drop("wind"))
    expected = collect_sorted_rows(
        learner.fit(without_wind).transform(input_df, ["outlook"])
    )
    assert_same_rows(
        collect_sorted_rows(learner.fit(weather).transform(input_df, ["outlook"])),
        expected,
    )


def test_mutual_information_values_and_tie_breaking(weather):
    training = TextTrainingSet.of(weather)
    feature_mi = class_mutual_information(training, 1).orderBy("members").collect()
    assert [row.mi_rank for row in feature_mi] == [1, 4, 2, 3]
    assert [row.mi for row in feature_mi] == pytest.approx(
        [0.171034, 0.020256, 0.105244, 0.033359], abs=1e-6
    )
    pair_cmi = feature_dependence(training).orderBy("feature_a", "feature_b").collect()
    assert [row.cmi for row in pair_cmi] == pytest.approx(
        [0.290840, 0.154444, 0.216090, 0.290840, 0.117069, 0.042319], abs=1e-6
    )
    best_pairs = class_mutual_information(training, 2).orderBy("mi_rank").take(2)
    assert [row.members for row in best_pairs] == [[0, 2], [0, 3]]
    edges_df = (
        choose_parents(training, k=1)
        .filter("parent_rank = 1")
        .select("feature", "candidate")
    )
    assert collect_sorted_rows(edges_df) == [(1, 0), (2, 0), (3, 0)]


@pytest.mark.parametrize(
    ("learner", "equivalent"),
    [
        (Kdb(k=0), NaiveBayes()),
        (RandomKdb(k=1, n_models=2, rate=1), Kdb(k=1)),
        (SelectiveA2de(n_models=21), A2de()),
    ],
    ids=lambda learner: type(learner).__name__,
)
def test_special_cases_match_simpler_learner(inspections, learner, equivalent):
    def collect_ensemble_predictions(estimator):
        return collect_sorted_rows(
            estimator.cross_validate(inspections, FEW_SPLITS).filter("model = -1")
        )

    assert collect_ensemble_predictions(learner) == collect_ensemble_predictions(
        equivalent
    )


def test_results_are_invariant_to_partitioning_and_partial_broadcast(
    inspections, size_limit
):
    expected = collect_sorted_rows(Aode().cross_validate(inspections, FEW_SPLITS))
    size_limit(30_000)
    repartitioned = inspections.with_rows(inspections.rows.repartition(5, "site"))
    assert (
        collect_sorted_rows(Aode().cross_validate(repartitioned, FEW_SPLITS))
        == expected
    )


@pytest.mark.parametrize(
    ("learner", "n_bias", "n_variance"),
    [
        (NaiveBayes(), 5454, 1080),
        (Aode(), 2607, 694),
        (A2de(), 1487, 374),
        (Kdb(k=2), 1076, 674),
    ],
    ids=repr,
)
def test_modeling_dependence_reduces_error_on_synthetic_interaction(
    spark, data_dir, learner, n_bias, n_variance
):
    risk_expr = """CASE WHEN o_orderkey % 10 = 0 THEN o_orderkey % 3
                   ELSE int((o_totalprice >= 250000) <> (o_orderpriority < '3'))
                      + int(year(o_orderdate) >= 1998) END AS risk"""
    features = (
        "o_totalprice year(o_orderdate) o_custkey o_orderpriority o_orderstatus".split()
    )
    orders_df = spark.read.parquet(f"{data_dir}/orders.parquet")
    data = Dataset.of(
        orders_df.selectExpr("o_orderkey", *features, risk_expr), "o_orderkey"
    )
    expected_metrics = [
        count / 15_000 for count in (n_bias + n_variance, n_bias, n_variance)
    ]
    summary_df = bias_variance(data, learner).filter("model = -1")
    assert_same_rows(collect_sorted_rows(summary_df), [(-1, 1500, *expected_metrics)])


@pytest.mark.parametrize("per_split", [False, True])
def test_handles_special_column_names_and_nearly_empty_folds(spark, per_split):
    schema = "features double, `a.b` string, id int, `i``s` string, label double, prediction string"
    rows = [(1.0, "a", 1, "x", 1.0, "p"), (2.0, "b", 2, "y", 1.0, "p")]
    data = Dataset.of(spark.createDataFrame(rows, schema))
    summary_df = bias_variance(data, replace(Kdb(), encode_per_split=per_split))
    assert collect_sorted_rows(summary_df) == [(-1, 2, 0.0, 0.0, 0.0)]


def test_handles_family_cell_count_exceeding_64_bits(spark):
    names = list("abcdefghi")
    df = spark.range(200).selectExpr(
        "id", *[f"string(id) {name}" for name in names], "id % 2 y"
    )
    model = BayesNetwork(parents={"a": names[1:]}).fit(Dataset.of(df, "id"))
    assert model.transform(df, ["y"]).filter("prediction = y").count() == 200


def test_small_joint_probabilities_do_not_underflow(spark):
    schema = "a string, b string, c string, d string, y string"
    training = Dataset.of(spark.createDataFrame([["p"] * 5, ["q"] * 5], schema))
    # Both classes get a joint probability of about 1e-400.
    input_df = spark.createDataFrame([("p", "p", "q", "q", None)], schema)
    result = (
        NaiveBayes(smoothing=1e-200).fit(training).transform(input_df, ["a"]).first()
    )
    assert (result.prediction, result.probability) == ("p", pytest.approx(0.5))


def test_cell_estimates_are_close_to_exact_counts(spark, awkward_dir):
    data = tables.specimens(spark, awkward_dir).usable()
    rows = data.rows.select(*data.roles.features, "species").collect()
    estimate_rows = statistics.model_size_estimate(spark, awkward_dir).collect()
    estimates = {row.algorithm: row for row in estimate_rows}
    for size, algorithm in enumerate(["naivebayes", "aode", "a2de"], start=1):
        families = list(combinations(range(6), size))
        cells = {
            (family, *[row[i] for i in (*family, 6)])
            for family in families
            for row in rows
        }
        assert estimates[algorithm].n_families == len(families)
        assert estimates[algorithm].n_cells == pytest.approx(len(cells), rel=0.05)


@pytest.mark.parametrize(
    "create",
    [
        lambda: Kdb(k=-1),
        lambda: Aode(combine="mean"),
        lambda: NaiveBayes(smoothing=0),
        lambda: RandomKdb(n_models=0),
        lambda: BayesNetwork(parents={"a": ["b"], "b": ["a"]}),
    ],
)
def test_rejects_invalid_hyperparameters(create):
    with pytest.raises(ValueError):
        create()


def test_rejects_invalid_training_data(weather):
    with pytest.raises(ValueError, match="at least 2 features"):
        bias_variance(Dataset.of(weather.rows.select("wind", "play")), A2de())
    with pytest.raises(ValueError, match="no feature rain"):
        BayesNetwork(parents={"wind": ["rain"]}).fit(weather)
    with pytest.raises(ValueError, match="no row with all features"):
        bias_variance(weather.with_rows(weather.rows.limit(0)), NaiveBayes())

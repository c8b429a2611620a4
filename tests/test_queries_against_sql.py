"""Check each query that can be expressed in SQL against a brute-force DuckDB reference."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from foldwise.queries import (
    bayes,
    bayes_sql,
    experiments,
    experiments_sql,
    forests,
    forests_sql,
    logs,
    logs_sql,
    preparation,
    preparation_sql,
    statistics,
    statistics_sql,
    streams,
    streams_sql,
    studies,
    studies_sql,
    voting,
    voting_sql,
)
from foldwise.sources.workspace import SMALL_TABLE_SETTING
from tests.comparing import assert_same_table, open_database

SQL = {
    experiments.experiment_naive_bayes: experiments_sql.NAIVE_BAYES_RESULT,
    experiments.experiment_kdb: experiments_sql.KDB_RESULT,
    experiments.experiment_aode: experiments_sql.AODE_RESULT,
    experiments.experiment_aode_voting: experiments_sql.VOTING_AODE_RESULT,
    experiments.experiment_a2de: experiments_sql.A2DE_RESULT,
    experiments.experiment_selective_a2de: experiments_sql.SELECTIVE_A2DE_RESULT,
    experiments.experiment_random_kdb: experiments_sql.RANDOM_KDB_RESULT,
    experiments.experiment_wide_table: experiments_sql.WIDE_TABLE_RESULT,
    experiments.experiment_batch_resume: experiments_sql.BATCH_RESULTS,
    studies.bias_variance: studies_sql.SPECIMEN_A2DE_ERROR,
    studies.learning_curve: studies_sql.ERROR_BY_TRAINING_SHARE,
    studies.kdb_k_sweep: studies_sql.ERROR_BY_K,
    studies.bias_variance_leak_free: studies_sql.ERROR_BY_ENCODING,
    studies.cross_val_brier: studies_sql.OUT_OF_FOLD_BRIER,
    studies.bias_variance_embeddings: studies_sql.EMBEDDING_ERROR,
    preparation.select_features: preparation_sql.COLUMN_ROLES,
    preparation.validate_dataset: preparation_sql.UNUSABLE_ROWS,
    preparation.index_label: preparation_sql.LABEL_CODES,
    preparation.index_strings: preparation_sql.STRING_CODES,
    preparation.index_categorical: preparation_sql.NUMERIC_CATEGORIES,
    preparation.quantile_discretize: preparation_sql.QUARTILE_BINS,
    preparation.discrete_passthrough: preparation_sql.DISCRETE_CODES,
    preparation.preprocess_binned: preparation_sql.BINNED_INSTANCES,
    preparation.preprocess_raw: preparation_sql.RAW_INSTANCES,
    preparation.preprocess_per_fold: preparation_sql.INSTANCES_ENCODED_PER_SPLIT,
    preparation.encode_new_rows: preparation_sql.ENCODED_FEED,
    statistics.contingency_counts: statistics_sql.PAIR_COUNTS,
    statistics.contingency_triple_counts: statistics_sql.TRIPLE_COUNTS,
    statistics.class_priors: statistics_sql.CLASS_PRIORS,
    statistics.conditional_probabilities: statistics_sql.PROBABILITIES_GIVEN_HABITAT,
    statistics.mutual_information: statistics_sql.BAND_INFORMATION,
    statistics.pair_class_information: statistics_sql.PAIR_INFORMATION,
    statistics.conditional_mutual_information: statistics_sql.BAND_DEPENDENCE,
    statistics.kdb_structure: statistics_sql.BAND_PARENTS,
    statistics.kdb_structure_stability: statistics_sql.LINK_STABILITY,
    statistics.random_kdb_structure: statistics_sql.RANDOM_LINKS,
    bayes.naive_bayes: bayes_sql.NAIVE_BAYES_PREDICTIONS,
    bayes.kdb: bayes_sql.KDB_PREDICTIONS,
    bayes.aode: bayes_sql.AODE_PREDICTIONS,
    bayes.aode_joint: bayes_sql.JOINT_AODE_PREDICTIONS,
    bayes.a2de: bayes_sql.A2DE_PREDICTIONS,
    bayes.selective_a2de: bayes_sql.SELECTIVE_A2DE_PREDICTIONS,
    bayes.random_kdb: bayes_sql.RANDOM_KDB_PREDICTIONS,
    bayes.class_posterior: bayes_sql.SHELL_NETWORK_POSTERIORS,
    bayes.member_posteriors: bayes_sql.AODE_MEMBER_POSTERIORS,
    bayes.bayes_predict: bayes_sql.FEED_PREDICTIONS,
    bayes.merge_model_counts: bayes_sql.MERGED_COUNTS,
    forests.tree_predict: forests_sql.FIRST_TREE_PREDICTIONS,
    forests.forest_member_predictions: forests_sql.TREE_PREDICTIONS,
    forests.forest_count_vote: forests_sql.COUNT_VOTES,
    forests.forest_size_curve: forests_sql.ERROR_BY_FOREST_SIZE,
    forests.greedy_member_selection: forests_sql.GREEDY_TREE_SELECTION,
    voting.ensemble_soft_vote: voting_sql.SOFT_VOTES,
    voting.ensemble_hard_vote: voting_sql.HARD_VOTES,
    voting.member_predictions: voting_sql.MEMBER_PREDICTIONS,
    voting.vote_rule_comparison: voting_sql.MISTAKES_BY_VOTE_RULE,
    voting.calibration_curve: voting_sql.ACCURACY_BY_CONFIDENCE,
    voting.brier_score: voting_sql.BRIER_SCORES,
    logs.union_predictions: logs_sql.DELIVERY_REPORT,
    logs.audit_prediction_log: logs_sql.LOG_AUDIT,
    logs.prediction_history: logs_sql.PREDICTION_HISTORIES,
    logs.instance_decomposition: logs_sql.INSTANCE_ERRORS,
    logs.model_summary: logs_sql.MODEL_SUMMARY,
    logs.class_decomposition: logs_sql.ERROR_BY_CLASS,
    logs.confusion_matrix: logs_sql.CONFUSION_COUNTS,
    logs.kohavi_wolpert_summary: logs_sql.KOHAVI_WOLPERT_SUMMARY,
    logs.member_diversity: logs_sql.MEMBER_DIVERSITY,
    logs.repeat_convergence: logs_sql.ERROR_BY_REPEATS,
    logs.ensemble_gain: logs_sql.ENSEMBLE_GAIN,
    logs.algorithm_ranking: logs_sql.ALGORITHM_RANKS,
    logs.always_biased_instances: logs_sql.ALWAYS_BIASED,
    logs.write_results_csv: logs_sql.TAGGED_RESULTS,
    logs.merge_latest_results: logs_sql.LATEST_RESULTS,
    streams.stream_bayes_predict: streams_sql.TIMED_FEED_PREDICTIONS,
    streams.stream_forest_daily_error: streams_sql.DAILY_FOREST_MISTAKES,
    streams.stream_model_counts: streams_sql.CLASS_CONDITIONAL_PROBABILITIES,
    streams.stream_model_summary: logs_sql.MODEL_SUMMARY,
}

# One query per code path that handles edge-case rows; the other queries share these paths.
EDGE_CASE_QUERIES = [
    experiments.experiment_selective_a2de,
    studies.bias_variance_leak_free,
    preparation.select_features,
    preparation.validate_dataset,
    preparation.index_label,
    preparation.index_categorical,
    preparation.preprocess_raw,
    statistics.contingency_triple_counts,
    statistics.kdb_structure,
    bayes.kdb,
    bayes.merge_model_counts,
    forests.forest_size_curve,
    forests.greedy_member_selection,
    *[query for query in SQL if query.__module__ in (voting.__name__, logs.__name__)],
    streams.stream_forest_daily_error,
    streams.stream_model_summary,
]

# One query per table that is broadcast, or ranked in a single task, only below the size threshold.
SIZE_SENSITIVE_QUERIES = [
    experiments.experiment_aode,
    preparation.index_strings,
    preparation.quantile_discretize,
    preparation.discrete_passthrough,
    preparation.preprocess_per_fold,
    statistics.conditional_probabilities,
    bayes.bayes_predict,
    forests.forest_member_predictions,
    logs.always_biased_instances,
    streams.stream_bayes_predict,
    streams.stream_model_counts,
]


def run_queries_concurrently(spark, input_dir, queries):
    """Return a completed future per query. Tiny jobs mostly wait, so they run concurrently."""

    def run_query(query):
        return query(spark, input_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(run_query, query) for query in queries}


def get_selected_queries(request):
    """Return the queries of the selected tests that use the requesting fixture."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    return [test.callspec.params["query"] for test in tests]


@pytest.fixture(scope="module")
def usual_results(request, spark, data_dir):
    return run_queries_concurrently(spark, data_dir, get_selected_queries(request))


@pytest.fixture(scope="module")
def odd_results(request, spark, awkward_dir):
    return run_queries_concurrently(spark, awkward_dir, get_selected_queries(request))


@pytest.fixture(scope="module")
def large_path_results(request, spark, awkward_dir):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_SETTING, "0")
    return run_queries_concurrently(session, awkward_dir, get_selected_queries(request))


@pytest.mark.parametrize("query", SQL)
def test_matches_sql_on_project_tables(usual_results, data_dir, query):
    assert_same_table(
        usual_results[query].result(), open_database(data_dir).sql(SQL[query])
    )


@pytest.mark.parametrize("query", EDGE_CASE_QUERIES)
def test_matches_sql_on_edge_cases(odd_results, awkward_dir, query):
    assert_same_table(
        odd_results[query].result(), open_database(awkward_dir).sql(SQL[query])
    )


@pytest.mark.parametrize("query", SIZE_SENSITIVE_QUERIES)
def test_large_table_path_matches_sql_on_edge_cases(
    large_path_results, awkward_dir, query
):
    expected = open_database(awkward_dir).sql(SQL[query])
    assert_same_table(large_path_results[query].result(), expected)

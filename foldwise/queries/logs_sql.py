"""DuckDB reference queries for :mod:`foldwise.queries.logs`."""

_DEDUPLICATED_LOG = "(SELECT DISTINCT * FROM eval_predictions)"
_MEAN_METRICS = "avg(error) AS error, avg(bias) AS bias, avg(variance) AS variance"


def _instance_errors_sql(
    log: str = _DEDUPLICATED_LOG, keys: str = "run_id, instance_id, model"
) -> str:
    return f"""
SELECT {keys}, label, central, error, if(central <> label, error, 0) AS bias,
       if(central = label, error, 0) AS variance
FROM (SELECT {keys}, lowest AS label, first(prediction ORDER BY n DESC, prediction) AS central,
             avg((prediction <> lowest)::INT) AS error
      FROM (SELECT *, min(label) OVER (PARTITION BY {keys}) AS lowest,
                   count(*) OVER (PARTITION BY {keys}, prediction) AS n FROM {log})
      GROUP BY {keys}, lowest)"""


INSTANCE_ERRORS = _instance_errors_sql()

MODEL_SUMMARY = f"""
SELECT run_id, model, count(*) AS n_instances, {_MEAN_METRICS} FROM ({INSTANCE_ERRORS}) GROUP BY ALL"""

PREDICTION_HISTORIES = f"""
SELECT run_id, instance_id, model, min(label) AS label,
       list(prediction ORDER BY repeat_no) AS predictions, count(*)::INT AS n_predictions
FROM {_DEDUPLICATED_LOG} GROUP BY ALL"""

DELIVERY_REPORT = """
SELECT run_id, repeat_no, count(*) AS n_delivered,
       count(DISTINCT (instance_id, model)) AS n_kept,
       count(DISTINCT (instance_id, model)) FILTER (prediction <> label) AS n_wrong
FROM eval_predictions GROUP BY run_id, repeat_no"""

LOG_AUDIT = f"""
WITH log AS (
    SELECT *, count(DISTINCT label) OVER (PARTITION BY run_id, instance_id) AS n_labels
    FROM {_DEDUPLICATED_LOG} WHERE repeat_no BETWEEN 0 AND 9)
SELECT run_id, count(DISTINCT instance_id) AS n_instances, count(DISTINCT model)::INT AS n_models,
       count(prediction) AS n_predictions, 10 * n_instances * n_models - n_predictions AS n_missing,
       count(DISTINCT instance_id) FILTER (n_labels > 1) AS n_label_conflicts,
       n_predictions > 0 AND n_missing = 0 AND n_label_conflicts = 0 AS complete
FROM eval_runs LEFT JOIN log USING (run_id) GROUP BY run_id"""

ERROR_BY_CLASS = f"""
SELECT run_id, judged.label::INT AS label, count(*) AS n_instances,
       count(*) FILTER (central <> judged.label) AS n_biased, {_MEAN_METRICS}
FROM ({INSTANCE_ERRORS}) judged WHERE model = -1 GROUP BY run_id, judged.label"""

CONFUSION_COUNTS = f"""
SELECT run_id, label::INT AS label, central, count(*) AS n_instances
FROM ({INSTANCE_ERRORS}) WHERE model = -1 GROUP BY ALL"""

KOHAVI_WOLPERT_SUMMARY = f"""
WITH shares AS (
    SELECT run_id, instance_id, model, prediction, min(min(label)) OVER history AS truth,
           count(*) / sum(count(*)) OVER history AS p
    FROM {_DEDUPLICATED_LOG} GROUP BY run_id, instance_id, model, prediction
    WINDOW history AS (PARTITION BY run_id, instance_id, model))
SELECT run_id, model, count(*) AS n_instances, avg(1 - hit) AS error,
       avg((1 - 2 * hit + squares) / 2) AS squared_bias, avg((1 - squares) / 2) AS variance
FROM (SELECT run_id, model, sum(if(prediction = truth, p, 0)) AS hit, sum(p * p) AS squares
      FROM shares GROUP BY run_id, instance_id, model)
GROUP BY ALL"""

MEMBER_DIVERSITY = f"""
SELECT run_id, count(*) AS n_pairs, avg((a.prediction <> b.prediction)::INT) AS disagreement,
       avg((a.prediction <> a.label AND b.prediction <> b.label)::INT) AS double_fault
FROM {_DEDUPLICATED_LOG} a JOIN {_DEDUPLICATED_LOG} b USING (run_id, instance_id, repeat_no)
WHERE 0 <= a.model AND a.model < b.model GROUP BY run_id"""

_LOG_BY_REPEAT_LIMIT = f"{_DEDUPLICATED_LOG} JOIN range(1, 11) limits(n_repeats) ON repeat_no < n_repeats AND model = -1"

ERROR_BY_REPEATS = f"""
SELECT run_id, n_repeats::INT AS n_repeats, count(*) AS n_instances, {_MEAN_METRICS}
FROM ({_instance_errors_sql(_LOG_BY_REPEAT_LIMIT, "run_id, instance_id, n_repeats")}) GROUP BY ALL"""

ENSEMBLE_GAIN = f"""
WITH summary AS ({MODEL_SUMMARY}),
members AS (
    SELECT run_id, count(*)::INT AS n_members, avg(error) AS member_error, avg(bias) AS member_bias,
           avg(variance) AS member_variance, min(model) FILTER (is_best) AS best_model,
           arg_min(error, model) FILTER (is_best) AS best_error
    FROM (SELECT *, error <= min(error) OVER (PARTITION BY run_id) + 1e-9 AS is_best
          FROM summary WHERE model >= 0)
    GROUP BY run_id)
SELECT run_id, n_members, error, bias, variance, member_error, member_bias, member_variance,
       best_model, best_error
FROM summary JOIN members USING (run_id) WHERE model = -1"""

ALGORITHM_RANKS = f"""
WITH counted AS (
    FROM ({MODEL_SUMMARY}) JOIN eval_runs USING (run_id) WHERE model = -1
    QUALIFY rank() OVER (PARTITION BY file_name, algorithm
                         ORDER BY submitted_at DESC, run_id DESC) = 1)
SELECT algorithm, count(*)::INT AS n_datasets, count_if(place = 1)::INT AS n_wins,
       avg(place) AS mean_rank, {_MEAN_METRICS}
FROM (SELECT *, (SELECT 1 + count(*) FROM counted rival
                 WHERE rival.file_name = own.file_name AND rival.error < own.error - 1e-9) AS place
      FROM counted own)
GROUP BY algorithm"""

ALWAYS_BIASED = f"""
SELECT file_name, instance_id, count(*)::INT AS n_runs, avg(error) AS error
FROM ({INSTANCE_ERRORS}) JOIN eval_runs USING (run_id) WHERE model = -1
GROUP BY file_name, instance_id HAVING count(*) >= 2 AND bool_and(central <> label)"""

TAGGED_RESULTS = f"""
SELECT model, error, bias, variance, algorithm, split_part(file_name, '.', 1) AS database
FROM ({MODEL_SUMMARY}) JOIN eval_runs USING (run_id)"""

LATEST_RESULTS = f"""
SELECT algorithm, split_part(file_name, '.', 1) AS database, model, run_id, error, bias, variance
FROM ({MODEL_SUMMARY}) JOIN eval_runs USING (run_id)
QUALIFY rank() OVER (PARTITION BY algorithm, database
                     ORDER BY submitted_at DESC, run_id DESC) = 1"""

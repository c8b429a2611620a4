"""DuckDB reference queries for :mod:`foldwise.queries.experiments`."""

from foldwise.queries.bayes_sql import (
    A2DE,
    AODE,
    NAIVE_BAYES,
    POSTERIORS,
    PREDICTIONS,
    RANDOM_KDB,
    SELECTIVE_A2DE,
    kdb_factors_sql,
)
from foldwise.queries.tables_sql import (
    CROSS_VALIDATION,
    INSPECTIONS,
    SPECIMENS,
    SPECTRA,
    TableSpec,
    encode_table_sql,
)

# Strategies for deriving member and ensemble scores from the members' posteriors.
MEMBER_SCORES = "SELECT split, model, id, label, c, p FROM posteriors"
SOFT_VOTE_SCORES = f"""{MEMBER_SCORES}
    UNION ALL SELECT split, -1, id, label, c, sum(p) FROM posteriors GROUP BY split, id, label, c"""
HARD_VOTE_SCORES = f"""{MEMBER_SCORES}
    UNION ALL SELECT split, -1, id, label, vote, count(*)
    FROM (SELECT split, model, id, label, min(c) AS vote
          FROM (FROM posteriors QUALIFY p >= max(p) OVER (PARTITION BY split, model, id) - 1e-9)
          GROUP BY ALL)
    GROUP BY split, id, label, vote"""


def predicted(
    table: TableSpec,
    factor_ctes: str,
    scores_query: str,
    samples: str = CROSS_VALIDATION,
) -> str:
    """Build the CTEs that compute the out-of-fold ``predictions``."""
    ctes = [
        encode_table_sql(table),
        samples,
        factor_ctes,
        POSTERIORS,
        f"scores AS ({scores_query})",
        PREDICTIONS,
    ]
    return ",".join(ctes)


def bias_variance_sql(
    table: TableSpec,
    factor_ctes: str,
    scores_query: str = MEMBER_SCORES,
    samples: str = CROSS_VALIDATION,
) -> str:
    """Build a query that returns ``model, n_instances, error, bias, variance``."""
    return f"""
WITH {predicted(table, factor_ctes, scores_query, samples)},
judged AS (
    SELECT model, sum(n * (prediction <> label)::INT) / sum(n) AS share,
           first(prediction ORDER BY n DESC, prediction) <> label AS biased
    FROM (SELECT model, id, label, prediction, count(*) AS n FROM predictions GROUP BY ALL)
    GROUP BY model, id, label)
SELECT model, count(*) AS n_instances, avg(share) AS error, avg(if(biased, share, 0)) AS bias,
       avg(if(biased, 0, share)) AS variance
FROM judged GROUP BY model"""


def _experiment_sql(
    algorithm: str,
    table: TableSpec,
    factor_ctes: str,
    scores_query: str = MEMBER_SCORES,
) -> str:
    return f"""
SELECT model, error, bias, variance, '{algorithm}' AS algorithm, '{table.source}' AS database
FROM ({bias_variance_sql(table, factor_ctes, scores_query)})"""


NAIVE_BAYES_RESULT = _experiment_sql("naivebayes", INSPECTIONS, NAIVE_BAYES)
KDB_RESULT = _experiment_sql("kdb-k.2", INSPECTIONS, kdb_factors_sql("2"))
AODE_RESULT = _experiment_sql("aode", INSPECTIONS, AODE, SOFT_VOTE_SCORES)
VOTING_AODE_RESULT = _experiment_sql("aodeVoting", INSPECTIONS, AODE, HARD_VOTE_SCORES)
A2DE_RESULT = _experiment_sql("a2de", INSPECTIONS, A2DE, SOFT_VOTE_SCORES)
SELECTIVE_A2DE_RESULT = _experiment_sql(
    "sa2de", INSPECTIONS, SELECTIVE_A2DE, SOFT_VOTE_SCORES
)
RANDOM_KDB_RESULT = _experiment_sql(
    "rkdb-numModels.10-k.2", INSPECTIONS, RANDOM_KDB, SOFT_VOTE_SCORES
)
WIDE_TABLE_RESULT = _experiment_sql("kdb-k.1", SPECTRA, kdb_factors_sql("1"))

BATCH_RESULTS = " UNION ALL ".join(
    [
        NAIVE_BAYES_RESULT,
        AODE_RESULT,
        _experiment_sql("naivebayes", SPECIMENS, NAIVE_BAYES),
        _experiment_sql("aode", SPECIMENS, AODE, SOFT_VOTE_SCORES),
    ]
)

"""DuckDB reference queries for :mod:`foldwise.queries.bayes`.

Each learner is defined by a ``factors(split, model, child, parents)`` CTE, where child 0 denotes
the network's root factor.
"""

from foldwise.queries.preparation_sql import ENCODED_FEED
from foldwise.queries.statistics_sql import (
    INFORMATION,
    RANDOM_PARENT_FILTER,
    parent_links_sql,
)
from foldwise.queries.tables_sql import (
    BIN_INDEX,
    FEED,
    INSPECTIONS,
    SPECIMENS,
    WHOLE_TABLE,
    unpivot_features_sql,
    encode_table_sql,
)


def _root_factors_sql(members_query: str) -> str:
    """Build factor CTEs for members ``(split, model, roots)`` whose features depend on the roots."""
    return f"""
members AS ({members_query}),
factors AS (
    SELECT split, model::INT AS model, 0 AS child, roots::BIGINT[] AS parents FROM members
    UNION ALL
    SELECT split, model::INT, f, roots FROM members JOIN sizes USING (split)
    WHERE NOT list_contains(roots, f))"""


def kdb_factors_sql(
    k: str, model_ids: str = "[-1]", parent_filter: str = "true"
) -> str:
    """Build factor CTEs that give each feature its top ``k`` eligible candidates as parents."""
    return f"""{parent_links_sql(model_ids, parent_filter)},
factors AS (
    SELECT split, model, child, coalesce(parents, []) AS parents
    FROM models, (SELECT split, f AS child FROM sizes UNION SELECT split, 0 FROM sizes) nodes
    LEFT JOIN LATERAL (SELECT list(candidate) AS parents FROM links
                       WHERE links.split = nodes.split AND links.model = models.model
                         AND links.child = nodes.child AND allowed AND place <= {k}) ON true)"""


NAIVE_BAYES = _root_factors_sql(
    "SELECT DISTINCT split, -1 AS model, [] AS roots FROM sizes"
)
AODE = _root_factors_sql("SELECT split, f - 1 AS model, [f] AS roots FROM sizes")
A2DE = _root_factors_sql(
    """SELECT split, row_number() OVER (PARTITION BY split ORDER BY a.f, b.f) - 1 AS model,
              [a.f, b.f] AS roots
       FROM sizes a JOIN sizes b USING (split) WHERE a.f < b.f"""
)
SELECTIVE_A2DE = f"{INFORMATION}," + _root_factors_sql(
    """SELECT split, mi_rank - 1 AS model, pair AS roots FROM pair_ranks
       WHERE mi_rank <= (SELECT max(f) FROM sizes)"""
)
RANDOM_KDB = kdb_factors_sql("2", "range(10)", RANDOM_PARENT_FILTER)

# Compute each model's posterior ``p`` per class ``c``. Requires ``samples`` and ``factors``.
POSTERIORS = """
met AS NOT MATERIALIZED (
    SELECT split, model, child, id, label, trains, scored, coalesce(x[child], 0) AS value,
           coalesce(x[parents[1]], 0) AS first, coalesce(x[parents[2]], 0) AS second,
           coalesce(x[parents[3]], 0) AS third
    FROM samples JOIN factors USING (split)),
numerators AS (
    SELECT split, model, child, first, second, third, value, label AS c, count(*) AS seen
    FROM met WHERE trains GROUP BY ALL),
denominators AS (
    SELECT split, model, child, first, second, third, c, sum(seen) AS total
    FROM numerators GROUP BY ALL),
joints AS (
    SELECT split, model, id, label, c,
           product((coalesce(seen, 0) + 1) / if(child = 0, 1, coalesce(total, 0) + v)) AS joint
    FROM (SELECT met.*, classes.label AS c FROM met, classes WHERE scored)
    LEFT JOIN numerators USING (split, model, child, first, second, third, value, c)
    LEFT JOIN denominators USING (split, model, child, first, second, third, c)
    LEFT JOIN (SELECT split, f AS child, v FROM sizes) USING (split, child)
    GROUP BY ALL),
posteriors AS (
    SELECT *, joint / sum(joint) OVER (PARTITION BY split, model, id) AS p FROM joints)"""

# Pick the top class from ``scores``, breaking ties within the tolerance by lowest class index.
PREDICTIONS = """
predictions AS (
    SELECT split, model, id, label, min(c) AS prediction, arg_min(p, c) AS probability
    FROM (FROM scores QUALIFY p >= max(p) OVER (PARTITION BY split, model, id) - 1e-9)
    GROUP BY ALL)"""

_SPECIMEN_CTES = f"{encode_table_sql(SPECIMENS, SPECIMENS.is_complete)}, {WHOLE_TABLE}"
_MEAN_POSTERIORS = (
    "SELECT split, -1 AS model, id, label, c, avg(p) AS p FROM posteriors GROUP BY ALL"
)


def _classification_sql(
    factor_ctes: str, scores_query: str = _MEAN_POSTERIORS, keep: str = ""
) -> str:
    return f"""
WITH {_SPECIMEN_CTES}, {factor_ctes}, {POSTERIORS}, scores AS ({scores_query}), {PREDICTIONS}
SELECT specimen_id, {keep} y AS prediction, probability
FROM predictions JOIN classes ON classes.label = predictions.prediction
JOIN specimens ON specimen_id = id"""


NAIVE_BAYES_PREDICTIONS = _classification_sql(NAIVE_BAYES)
KDB_PREDICTIONS = _classification_sql(kdb_factors_sql("2"))
AODE_PREDICTIONS = _classification_sql(AODE)
A2DE_PREDICTIONS = _classification_sql(A2DE)
SELECTIVE_A2DE_PREDICTIONS = _classification_sql(SELECTIVE_A2DE)
RANDOM_KDB_PREDICTIONS = _classification_sql(RANDOM_KDB, keep="species,")
JOINT_AODE_PREDICTIONS = _classification_sql(
    AODE,
    """SELECT split, -1 AS model, id, label, c, summed / sum(summed) OVER (PARTITION BY id) AS p
       FROM (SELECT split, id, label, c, sum(joint / (n_rows + n_classes * v)) AS summed
             FROM posteriors JOIN sizes USING (split),
                  (SELECT sum(n) AS n_rows, count(*) AS n_classes FROM classes)
             WHERE f = model + 1 GROUP BY ALL)""",
)

SHELL_NETWORK_POSTERIORS = f"""
WITH {_SPECIMEN_CTES},
factors AS (
    SELECT 0 AS split, -1 AS model, unnest(range(7)) AS child,
           unnest([[], [], [1], [2], [3], [3, 4], []]) AS parents),
{POSTERIORS}
SELECT id AS specimen_id, y AS species, p AS probability
FROM posteriors JOIN classes ON classes.label = c"""

AODE_MEMBER_POSTERIORS = f"""
WITH {_SPECIMEN_CTES}, {AODE}, {POSTERIORS}
SELECT id AS specimen_id, coalesce(posteriors.model, -1) AS model, y AS species, sum(p) AS score
FROM posteriors JOIN classes ON classes.label = c GROUP BY id, y, ROLLUP (posteriors.model)"""

FEED_PREDICTIONS = f"""
WITH {encode_table_sql(INSPECTIONS)}, {WHOLE_TABLE},
counts AS (
    SELECT f, code, label AS c, count(*) AS seen
    FROM valued JOIN codes USING (f, value) JOIN classes USING (y) GROUP BY ALL),
arrived AS ({ENCODED_FEED}),
joints AS (
    SELECT id, c, (n + 1) * product(if(code IS NULL, 1, (coalesce(seen, 0) + 1) / (n + v))) AS joint
    FROM (SELECT inspection_id AS id, classes.label AS c, n, unnest(features) AS code,
                 generate_subscripts(features, 1) AS f FROM arrived, classes)
    JOIN sizes USING (f) LEFT JOIN counts USING (f, code, c) GROUP BY id, c, n),
scores AS (
    SELECT 0 AS split, -1 AS model, id, NULL AS label, c,
           joint / sum(joint) OVER (PARTITION BY id) AS p FROM joints),
{PREDICTIONS}
SELECT inspection_id, model, 7 - n_uncoded AS n_used, y AS prediction, probability
FROM predictions JOIN classes ON classes.label = predictions.prediction
JOIN arrived ON inspection_id = id"""

MERGED_COUNTS = f"""
WITH {encode_table_sql(INSPECTIONS)}
SELECT {INSPECTIONS.features}[f] AS feature, coalesce(text, ({BIN_INDEX})::VARCHAR) AS value,
       y AS outcome, count(*) FILTER (stored) AS n_before,
       count(*) FILTER (NOT stored) AS n_added, count(*) AS n
FROM (SELECT *, true AS stored FROM cells
      UNION ALL SELECT *, false FROM ({unpivot_features_sql(FEED, FEED.is_usable)}))
LEFT JOIN cuts USING (f) GROUP BY ALL"""

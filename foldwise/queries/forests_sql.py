"""DuckDB reference queries for the saved-forest jobs in :mod:`foldwise.queries.forests`."""

from foldwise.queries.tables_sql import INSPECTIONS

_NUMERIC_VALUE = (
    f"[{', '.join(INSPECTIONS.numbers)}][list_position({INSPECTIONS.numbers}, feature)]"
)
_STRING_VALUE = (
    f"[{', '.join(INSPECTIONS.texts)}][list_position({INSPECTIONS.texts}, feature)]"
)


def tree_traversal_sql(table: str, condition: str) -> str:
    """Build CTEs that produce ``reached(inspection_id, outcome, tree_no, leaf_id, class_counts)``.

    Must be used in a WITH RECURSIVE clause.
    """
    return f"""
scored AS (FROM {table} WHERE {condition}),
walk AS (
    SELECT inspection_id, node_id FROM scored, forest_nodes WHERE node_depth = 0
    UNION ALL
    SELECT inspection_id, if(goes_left, left_id, right_id)
    FROM (SELECT *, coalesce({_NUMERIC_VALUE} <= threshold,
                             list_contains(left_values, {_STRING_VALUE})) AS goes_left
          FROM walk JOIN scored USING (inspection_id) JOIN forest_nodes USING (node_id))
    WHERE goes_left IS NOT NULL AND left_id IS NOT NULL AND right_id IS NOT NULL),
reached AS (
    SELECT inspection_id, outcome, tree_no, node_id AS leaf_id, class_counts
    FROM walk JOIN scored USING (inspection_id) JOIN forest_nodes USING (node_id)
    QUALIFY node_depth = max(node_depth) OVER (PARTITION BY inspection_id, tree_no))"""


def argmax_outcome_sql(counts: str, tolerance: float = 0) -> str:
    """Build an expression for the class name with the highest of four counts (first on ties)."""
    max_mask = f"[n >= list_max({counts}) - {tolerance} FOR n IN {counts}]"
    return (
        f"['sound', 'worn', 'misaligned', 'cracked'][list_position({max_mask}, true)]"
    )


def weighted_counts_sql(weight: str = "1") -> str:
    """Build an aggregate expression for the per-class weighted sum of ``class_counts``."""
    return f"[{', '.join(f'sum(class_counts[{i}] * {weight})' for i in range(1, 5))}]"


_SCORABLE_LEAVES = tree_traversal_sql("inspections", INSPECTIONS.is_complete)
_USABLE_LEAVES = tree_traversal_sql("inspections", INSPECTIONS.is_usable)

FIRST_TREE_PREDICTIONS = f"""
WITH RECURSIVE {_SCORABLE_LEAVES}
SELECT inspection_id, -1 AS model, leaf_id, {argmax_outcome_sql("class_counts")} AS prediction
FROM reached WHERE tree_no = 0"""

TREE_PREDICTIONS = f"""
WITH RECURSIVE {_SCORABLE_LEAVES}
SELECT inspection_id, tree_no AS model, leaf_id, class_counts,
       {argmax_outcome_sql("class_counts")} AS prediction
FROM reached"""

COUNT_VOTES = f"""
WITH RECURSIVE {_SCORABLE_LEAVES}
SELECT inspection_id, -1 AS model, {argmax_outcome_sql("sums")} AS prediction, list_max(sums) AS votes,
       list_sum(sums) AS total_votes
FROM (SELECT inspection_id, {weighted_counts_sql()} AS sums FROM reached GROUP BY inspection_id)"""

ERROR_BY_FOREST_SIZE = f"""
WITH RECURSIVE {_USABLE_LEAVES},
sizes AS (
    SELECT tree_no AS last_tree, (row_number() OVER (ORDER BY tree_no))::INT AS n_trees
    FROM forest_nodes WHERE node_depth = 0),
votes AS (
    SELECT n_trees, outcome, {weighted_counts_sql()} AS counts, {weighted_counts_sql("1 / list_sum(class_counts)")} AS shares
    FROM reached JOIN sizes ON tree_no <= last_tree GROUP BY n_trees, inspection_id, outcome)
SELECT n_trees, count(*) AS n, count(*) FILTER (by_counts <> outcome) AS n_wrong_counts,
       count(*) FILTER (by_shares <> outcome) AS n_wrong_shares,
       count(*) FILTER (by_counts <> by_shares) AS n_disagree
FROM (SELECT *, {argmax_outcome_sql("counts")} AS by_counts, {argmax_outcome_sql("shares", 1e-9)} AS by_shares
      FROM votes)
GROUP BY n_trees"""

GREEDY_TREE_SELECTION = f"""
WITH RECURSIVE {_USABLE_LEAVES},
selection AS (
    SELECT []::INT[] AS chosen, NULL::BIGINT AS n_wrong
    UNION ALL
    SELECT tried, mistakes
    FROM (SELECT tried, so_far, count(*) FILTER ({argmax_outcome_sql("sums")} <> outcome) AS mistakes
          FROM (SELECT tried, so_far, outcome, {weighted_counts_sql()} AS sums
                FROM (SELECT list_append(chosen, tree_no) AS tried, n_wrong AS so_far
                      FROM selection, forest_nodes
                      WHERE node_depth = 0 AND NOT list_contains(chosen, tree_no))
                JOIN reached ON list_contains(tried, tree_no)
                GROUP BY tried, so_far, inspection_id, outcome)
          GROUP BY tried, so_far ORDER BY mistakes, tried LIMIT 1)
    WHERE so_far IS NULL OR mistakes < so_far)
SELECT len(chosen)::INT AS round_no, chosen[-1] AS tree_no, n_wrong
FROM selection WHERE n_wrong IS NOT NULL"""

"""DuckDB reference SQL for the final results of :mod:`foldwise.queries.streams`."""

from foldwise.queries.bayes_sql import FEED_PREDICTIONS
from foldwise.queries.forests_sql import (
    argmax_outcome_sql,
    tree_traversal_sql,
    weighted_counts_sql,
)
from foldwise.queries.tables_sql import FEED, SPECIMENS, unpivot_features_sql

TIMED_FEED_PREDICTIONS = f"""
SELECT inspection_id, inspected_at, n_used, prediction, probability
FROM ({FEED_PREDICTIONS}) JOIN {FEED.source} USING (inspection_id)"""

DAILY_FOREST_MISTAKES = f"""
WITH RECURSIVE {tree_traversal_sql(FEED.source, f"{FEED.is_complete} AND inspected_at IS NOT NULL")}
SELECT make_timestamp(epoch_us(inspected_at))::DATE AS day, count(*) AS n_scored,
       count(outcome) AS n_labelled, count(*) FILTER ({argmax_outcome_sql("sums")} <> outcome) AS n_wrong
FROM (SELECT inspection_id, {weighted_counts_sql()} AS sums FROM reached GROUP BY inspection_id)
JOIN scored USING (inspection_id) GROUP BY day"""

CLASS_CONDITIONAL_PROBABILITIES = f"""
SELECT {SPECIMENS.features}[f] AS feature, text AS value, y AS species, n,
       (n + 1) / (sum(n) OVER (PARTITION BY f, y) + count(DISTINCT text) OVER (PARTITION BY f))
           AS probability
FROM (SELECT f, text, y, count(*) AS n FROM ({unpivot_features_sql(SPECIMENS, SPECIMENS.is_usable)})
      GROUP BY ALL)"""

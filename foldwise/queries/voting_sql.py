"""DuckDB reference SQL for :mod:`foldwise.queries.voting`."""

from foldwise.queries.tables_sql import has_value_sql

_VOTES = f"""
usable AS (
    SELECT score_id, member.model, unnest(member.scores) AS score,
           (generate_subscripts(member.scores, 1) - 1)::INT AS c
    FROM (SELECT score_id, n_classes, unnest(members) AS member FROM ensemble_scores)
    WHERE member.model IS NOT NULL AND len(member.scores) = n_classes
      AND len([s FOR s IN member.scores IF {has_value_sql("s")} AND isfinite(s) AND s >= 0]) = n_classes
      AND list_sum(member.scores) > 0),
scores AS (
    SELECT score_id, coalesce(usable.model, -1) AS model, c, sum(score) AS score
    FROM usable GROUP BY score_id, c, ROLLUP (usable.model)),
best AS (
    SELECT score_id, model, min(c) AS prediction, arg_min(score, c) AS score
    FROM (FROM scores QUALIFY score >= max(score) OVER (PARTITION BY score_id, model) - 1e-9)
    GROUP BY ALL),
soft AS (SELECT score_id, prediction, score FROM best WHERE model = -1),
hard AS (
    SELECT score_id, sum(n)::INT AS n_members, max(n)::INT AS n_votes,
           first(prediction ORDER BY n DESC, prediction) AS prediction
    FROM (SELECT score_id, prediction, count(*) AS n FROM best WHERE model >= 0 GROUP BY ALL)
    GROUP BY score_id),
labelled AS (FROM ensemble_scores WHERE label BETWEEN 0 AND n_classes - 1)"""

SOFT_VOTES = f"""
WITH {_VOTES}
SELECT score_id, coalesce(n_members, 0) AS n_members, soft.prediction, score
FROM ensemble_scores LEFT JOIN soft USING (score_id) LEFT JOIN hard USING (score_id)"""

HARD_VOTES = f"""
WITH {_VOTES}
SELECT score_id, coalesce(n_members, 0) AS n_members, prediction, coalesce(n_votes, 0) AS n_votes
FROM ensemble_scores LEFT JOIN hard USING (score_id)"""

MEMBER_PREDICTIONS = f"""
WITH {_VOTES}
SELECT score_id, model, label, prediction FROM ensemble_scores JOIN best USING (score_id)"""

MISTAKES_BY_VOTE_RULE = f"""
WITH {_VOTES}
SELECT ensemble, count(*) AS n, count(*) FILTER (soft.prediction <> label) AS n_soft_wrong,
       count(*) FILTER (hard.prediction <> label) AS n_hard_wrong,
       count(*) FILTER (label NOT IN (soft.prediction, hard.prediction)) AS n_both_wrong,
       count(*) FILTER (soft.prediction <> hard.prediction) AS n_disagree
FROM labelled JOIN soft USING (score_id) JOIN hard USING (score_id) GROUP BY ensemble"""

BRIER_SCORES = f"""
WITH {_VOTES}
SELECT ensemble, model, count(*) AS n, avg(loss) AS brier
FROM (SELECT ensemble, model, sum((p - (c = label)::INT) ** 2) AS loss
      FROM (SELECT *, score / sum(score) OVER (PARTITION BY score_id, model) AS p FROM scores)
      JOIN labelled USING (score_id) GROUP BY ensemble, model, score_id)
GROUP BY ALL"""

ACCURACY_BY_CONFIDENCE = f"""
WITH {_VOTES}
SELECT ensemble, least(floor((share + 1e-9) * 10), 9)::INT AS band, count(*) AS n,
       avg(share) AS confidence, avg((prediction = label)::INT) AS accuracy
FROM (SELECT score_id, max(score) / sum(score) AS share FROM scores WHERE model = -1 GROUP BY ALL)
JOIN soft USING (score_id) JOIN labelled USING (score_id) GROUP BY ALL"""

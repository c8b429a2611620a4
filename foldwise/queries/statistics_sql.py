"""DuckDB reference SQL for :mod:`foldwise.queries.statistics`."""

from foldwise.queries.tables_sql import (
    CROSS_VALIDATION,
    INSPECTIONS,
    SPECIMENS,
    SPECTRA,
    WHOLE_TABLE,
    unpivot_features_sql,
    encode_table_sql,
    hash_sql,
)


def _outranked_by_sql(score_col: str, tie_break_col: str) -> str:
    return (
        f"(rival.{score_col} > own.{score_col} + 1e-12 OR "
        f"(rival.{score_col} >= own.{score_col} - 1e-12 AND rival.{tie_break_col} < own.{tie_break_col}))"
    )


# CTEs that derive ``feature_ranks``, ``pair_ranks`` and pairwise ``dependence`` from ``samples``.
INFORMATION = f"""
trained AS (
    SELECT split, id, label, unnest(x) AS value, generate_subscripts(x, 1) AS f
    FROM samples WHERE trains),
single_counts AS (SELECT split, f, value, label, count(*)::DOUBLE AS n FROM trained GROUP BY ALL),
pair_counts AS (
    SELECT split, [a.f, b.f] AS pair, a.value AS a, b.value AS b, label, count(*)::DOUBLE AS n
    FROM trained a JOIN trained b USING (split, id, label) WHERE a.f < b.f GROUP BY ALL),
feature_information AS (
    SELECT split, f, if(fsum(term) < 1e-12, 0, fsum(term)) AS mi
    FROM (SELECT split, f, sum(n) OVER (PARTITION BY split, f) AS total,
                 n / total * ln(n * total / sum(n) OVER (PARTITION BY split, f, value)
                                          / sum(n) OVER (PARTITION BY split, f, label)) AS term
          FROM single_counts) GROUP BY split, f),
dependence AS (
    SELECT split, pair, if(fsum(joint) < 1e-12, 0, fsum(joint)) AS mi,
           if(fsum(given) < 1e-12, 0, fsum(given)) AS cmi
    FROM (SELECT split, pair, sum(n) OVER (PARTITION BY split, pair) AS total,
                 sum(n) OVER (PARTITION BY split, pair, label) AS of_class,
                 n / total * ln(n * total / of_class
                                / sum(n) OVER (PARTITION BY split, pair, a, b)) AS joint,
                 n / total * ln(n * of_class
                                / sum(n) OVER (PARTITION BY split, pair, a, label)
                                / sum(n) OVER (PARTITION BY split, pair, b, label)) AS given
          FROM pair_counts) GROUP BY split, pair),
feature_ranks AS (
    SELECT split, own.f, own.mi, 1 + count_if({_outranked_by_sql("mi", "f")})::INT AS mi_rank
    FROM feature_information own JOIN feature_information rival USING (split) GROUP BY ALL),
pair_ranks AS (
    SELECT split, own.pair, own.mi, 1 + count_if({_outranked_by_sql("mi", "pair")})::INT AS mi_rank
    FROM dependence own JOIN dependence rival USING (split) GROUP BY ALL)"""

RANDOM_PARENT_FILTER = (
    hash_sql("0, model, later.f - 1, earlier.f - 1") + " < 0.6 * 2 ** 32"
)


def parent_links_sql(model_ids: str = "[-1]", parent_filter: str = "true") -> str:
    """Build the ``links`` CTE: each model's candidate parents, ranked among the allowed ones."""
    return f"""{INFORMATION},
models AS (SELECT unnest({model_ids})::INT AS model),
candidates AS (
    SELECT split, model, later.f AS child, later.mi_rank AS feature_rank, earlier.f AS candidate,
           cmi, {parent_filter} AS allowed
    FROM models, feature_ranks later
    JOIN feature_ranks earlier USING (split) JOIN dependence USING (split)
    WHERE earlier.mi_rank < later.mi_rank AND pair = list_sort([earlier.f, later.f])),
links AS (
    SELECT own.*, 1 + count_if(rival.allowed AND {_outranked_by_sql("cmi", "candidate")})::INT AS place
    FROM candidates own JOIN candidates rival USING (split, model, child) GROUP BY ALL)"""


_SHELL_FEATURE = SPECIMENS.features
_BAND = SPECTRA.features
_SPECIMEN_CELLS = f"cells AS ({unpivot_features_sql(SPECIMENS, SPECIMENS.is_usable)})"

PAIR_COUNTS = f"""
WITH {_SPECIMEN_CELLS}
SELECT {_SHELL_FEATURE}[a.f] AS feature_a, {_SHELL_FEATURE}[b.f] AS feature_b,
       a.text AS value_a, b.text AS value_b, y AS species, count(*) AS n
FROM cells a JOIN cells b USING (id, y) WHERE a.f < b.f GROUP BY ALL"""

TRIPLE_COUNTS = f"""
WITH {_SPECIMEN_CELLS}
SELECT {_SHELL_FEATURE}[a.f] AS feature_a, {_SHELL_FEATURE}[b.f] AS feature_b,
       {_SHELL_FEATURE}[c.f] AS feature_c, a.text AS value_a, b.text AS value_b, c.text AS value_c,
       y AS species, count(*) AS n
FROM cells a JOIN cells b USING (id, y) JOIN cells c USING (id, y)
WHERE a.f < b.f AND b.f < c.f GROUP BY ALL"""

CLASS_PRIORS = f"""
SELECT species, count(*) AS n, (count(*) + 1) / sum(count(*) + 1) OVER () AS prior
FROM specimens WHERE {SPECIMENS.is_usable} GROUP BY species"""

PROBABILITIES_GIVEN_HABITAT = f"""
WITH counts AS (
    SELECT feature, habitat AS parent_value, species, value, count(*) AS n
    FROM (UNPIVOT (FROM specimens WHERE {SPECIMENS.is_usable})
          ON locality, shell_shape, colour, texture, season INTO NAME feature VALUE value)
    GROUP BY ALL)
SELECT feature, parent_value, species, value, coalesce(counts.n, 0) AS n,
       (coalesce(counts.n, 0) + 1)
           / sum(coalesce(counts.n, 0) + 1) OVER (PARTITION BY feature, parent_value, species)
           AS probability
FROM (SELECT DISTINCT feature, parent_value, species FROM counts)
JOIN (SELECT DISTINCT feature, value FROM counts) USING (feature)
LEFT JOIN counts USING (feature, parent_value, species, value)"""

BAND_INFORMATION = f"""
WITH {encode_table_sql(SPECTRA)}, {WHOLE_TABLE}, {INFORMATION}
SELECT {_BAND}[f] AS feature, mi, mi_rank FROM feature_ranks"""

BAND_DEPENDENCE = f"""
WITH {encode_table_sql(SPECTRA)}, {WHOLE_TABLE}, {INFORMATION}
SELECT {_BAND}[pair[1]] AS feature_a, {_BAND}[pair[2]] AS feature_b, cmi FROM dependence"""

PAIR_INFORMATION = f"""
WITH {encode_table_sql(SPECIMENS)}, {WHOLE_TABLE}, {INFORMATION}
SELECT {_SHELL_FEATURE}[pair[1]] AS feature_a, {_SHELL_FEATURE}[pair[2]] AS feature_b, mi, mi_rank
FROM pair_ranks"""

BAND_PARENTS = f"""
WITH {encode_table_sql(SPECTRA)}, {WHOLE_TABLE}, {parent_links_sql()}
SELECT {_BAND}[child] AS feature, feature_rank, place AS parent_rank,
       {_BAND}[candidate] AS parent, cmi
FROM links WHERE place <= 2"""

LINK_STABILITY = f"""
WITH {encode_table_sql(INSPECTIONS)}, {CROSS_VALIDATION}, {parent_links_sql()}
SELECT {INSPECTIONS.features}[child] AS feature, {INSPECTIONS.features}[candidate] AS parent,
       count(*)::INT AS n_splits, count_if(place = 1)::INT AS n_first
FROM links WHERE place <= 2 GROUP BY ALL"""

RANDOM_LINKS = f"""
WITH {encode_table_sql(SPECIMENS)}, {WHOLE_TABLE}, {parent_links_sql("range(10)", RANDOM_PARENT_FILTER)}
SELECT model, {_SHELL_FEATURE}[child] AS feature, {_SHELL_FEATURE}[links.candidate] AS candidate,
       cmi, allowed, CASE WHEN allowed AND place <= 2 THEN place END AS parent_rank
FROM links"""

"""DuckDB reference SQL for :mod:`foldwise.queries.studies`."""

from foldwise.queries.bayes_sql import A2DE, AODE, NAIVE_BAYES, kdb_factors_sql
from foldwise.queries.experiments_sql import (
    SOFT_VOTE_SCORES,
    bias_variance_sql,
    predicted,
)
from foldwise.queries.tables_sql import (
    CROSS_VALIDATION_ENCODED_PER_SPLIT,
    EMBEDDINGS,
    INSPECTIONS,
    SPECIMENS,
    cross_validation_sql,
)

SPECIMEN_A2DE_ERROR = bias_variance_sql(SPECIMENS, A2DE, SOFT_VOTE_SCORES)

ERROR_BY_TRAINING_SHARE = " UNION ALL ".join(
    f"""
SELECT {fraction}::DOUBLE AS share, error, bias, variance
FROM ({bias_variance_sql(INSPECTIONS, kdb_factors_sql("2"), samples=cross_validation_sql(fraction))})"""
    for fraction in (0.0625, 0.25, 1.0)
)

ERROR_BY_K = f"""
SELECT model AS k, error, bias, variance
FROM ({bias_variance_sql(INSPECTIONS, kdb_factors_sql("models.model", "range(4)"))})"""

ERROR_BY_ENCODING = f"""
SELECT 'whole_table' AS encoding, error, bias, variance
FROM ({bias_variance_sql(INSPECTIONS, NAIVE_BAYES)})
UNION ALL
SELECT 'per_split', error, bias, variance
FROM ({bias_variance_sql(INSPECTIONS, NAIVE_BAYES, samples=CROSS_VALIDATION_ENCODED_PER_SPLIT)})"""

OUT_OF_FOLD_BRIER = f"""
WITH {predicted(INSPECTIONS, AODE, SOFT_VOTE_SCORES)}
SELECT model, count(*) AS n, avg(loss) AS brier
FROM (SELECT model, sum((p / if(model = -1, 7, 1) - (c = label)::INT) ** 2) AS loss
      FROM scores GROUP BY split, model, id)
GROUP BY model"""

EMBEDDING_ERROR = bias_variance_sql(EMBEDDINGS, NAIVE_BAYES)

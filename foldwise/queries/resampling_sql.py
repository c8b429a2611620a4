"""DuckDB reference SQL for :mod:`foldwise.queries.resampling`."""

from foldwise.queries.bayes_sql import AODE
from foldwise.queries.experiments_sql import SOFT_VOTE_SCORES, predicted
from foldwise.queries.tables_sql import INSPECTIONS, SPECIMENS, SPLITS, fold_of

SPECIMEN_FOLDS = f"""
SELECT specimen_id, species, ({fold_of("specimen_id")})::INT AS fold_no
FROM (SELECT *, 3592 AS seed FROM specimens)"""

INSPECTION_FOLDS = f"""
WITH {SPLITS}
SELECT inspection_id, repeat_no, seed, fold_no
FROM inspections JOIN splits ON {fold_of("inspection_id")} = fold_no"""

CLASS_COUNTS_BY_SPLIT = f"""
WITH {SPLITS}
SELECT repeat_no, fold_no, species,
       count(*) FILTER ({fold_of("specimen_id")} <> fold_no) AS n_training,
       count(*) FILTER ({fold_of("specimen_id")} = fold_no) AS n_validation
FROM specimens, splits WHERE {SPECIMENS.is_usable} GROUP BY repeat_no, fold_no, species"""

OUT_OF_FOLD_PREDICTIONS = f"""
WITH {predicted(INSPECTIONS, AODE, SOFT_VOTE_SCORES)}
SELECT id AS inspection_id, repeat_no, fold_no, model, label, prediction
FROM predictions JOIN splits USING (split)"""

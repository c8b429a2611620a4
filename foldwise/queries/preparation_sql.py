"""DuckDB reference SQL for :mod:`foldwise.queries.preparation`."""

from foldwise.queries.tables_sql import (
    BIN_INDEX,
    CROSS_VALIDATION_ENCODED_PER_SPLIT,
    FEED,
    INSPECTIONS,
    SPECIMENS,
    SPECTRA,
    unpivot_features_sql,
    encode_table_sql,
    has_value_sql,
    quartile_cuts_sql,
)

COLUMN_ROLES = f"""
WITH missing AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*))
             FROM (SELECT * REPLACE (
                       if({has_value_sql("temperature")}, temperature, NULL) AS temperature,
                       if({has_value_sql("vibration")}, vibration, NULL) AS vibration)
                   FROM inspections))
    ON COLUMNS(*) INTO NAME column_name VALUE n_missing)
SELECT column_name, (ordinal_position - 1)::INT AS column_no,
       CASE WHEN column_name = 'inspection_id' THEN 'key'
            WHEN ordinal_position = max(ordinal_position) OVER () THEN 'label'
            WHEN data_type IN ('DOUBLE', 'FLOAT', 'INTEGER', 'BIGINT') THEN 'continuous'
            WHEN data_type = 'VARCHAR' THEN 'categorical'
            ELSE 'ignored' END AS role,
       list_position({INSPECTIONS.features}, column_name) - 1 AS feature_no, n_missing
FROM information_schema.columns JOIN missing USING (column_name)
WHERE table_name = 'inspections'"""

_REQUIRED_COLUMNS = "site, temperature, material, vibration, load_step, crew_shift, cycle_count, outcome"

UNUSABLE_ROWS = f"""
SELECT inspection_id, string_agg(column_name, ',' ORDER BY place) AS bad_columns,
       count_if(text IS NULL)::INT AS n_null, count(text)::INT AS n_nan
FROM (SELECT inspection_id, unnest(range(8)) AS place,
             unnest(split('{_REQUIRED_COLUMNS}', ', ')) AS column_name, unnest([{_REQUIRED_COLUMNS}]) AS text
      FROM (SELECT inspection_id, COLUMNS(* EXCLUDE inspection_id)::VARCHAR FROM inspections))
WHERE text IS NULL OR (column_name IN ('temperature', 'vibration') AND text LIKE '%nan')
GROUP BY inspection_id"""

LABEL_CODES = """
SELECT mineral::VARCHAR AS label,
       (row_number() OVER (ORDER BY count(*) DESC, mineral::VARCHAR) - 1)::INT AS code,
       count(*) AS n
FROM spectra WHERE mineral IS NOT NULL GROUP BY mineral"""


def _frequency_codes_sql(table: str, columns: list[str]) -> str:
    return f"""
SELECT feature, value,
       (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) - 1)::INT AS code,
       count(*) AS n
FROM (UNPIVOT (SELECT COLUMNS({columns})::VARCHAR FROM {table})
      ON COLUMNS(*) INTO NAME feature VALUE value)
GROUP BY feature, value"""


STRING_CODES = _frequency_codes_sql("specimens", SPECIMENS.texts)

DISCRETE_CODES = _frequency_codes_sql(
    "survey_forms", ["age_band", "district_code", "complaints", "rooms", "renewed"]
)

_CATEGORIES = """
categories AS (
    SELECT f, number, count(*) AS n,
           (row_number() OVER (PARTITION BY f ORDER BY number <> 0, number) - 1)::INT AS category
    FROM cells WHERE number IS NOT NULL GROUP BY f, number
    QUALIFY count(*) OVER (PARTITION BY f) <= 15)"""

NUMERIC_CATEGORIES = f"""
WITH cells AS ({unpivot_features_sql(SPECTRA)}), {_CATEGORIES}
SELECT {SPECTRA.features}[f] AS feature, category AS code, number AS value, n FROM categories"""

QUARTILE_BINS = f"""
WITH cells AS ({unpivot_features_sql(SPECTRA)}),
cuts AS ({quartile_cuts_sql("cells", "f")}),
counts AS (SELECT f, {BIN_INDEX} AS bin, count(*) AS n FROM cells JOIN cuts USING (f) GROUP BY ALL)
SELECT {SPECTRA.features}[f] AS feature, bin::INT AS bin, cuts[bin] AS lower_cut,
       cuts[bin + 1] AS upper_cut, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(len(cuts) + 1)) AS bin FROM cuts) LEFT JOIN counts USING (f, bin)"""

BINNED_INSTANCES = f"""
WITH {encode_table_sql(INSPECTIONS)}
SELECT id AS inspection_id, label, x AS features FROM instances"""

RAW_INSTANCES = f"""
WITH {encode_table_sql(INSPECTIONS)}, {_CATEGORIES}
SELECT id AS inspection_id, label, list(coalesce(category, number, x[f]) ORDER BY f) AS features
FROM cells JOIN instances USING (id) LEFT JOIN categories USING (f, number) GROUP BY ALL"""

INSTANCES_ENCODED_PER_SPLIT = f"""
WITH {encode_table_sql(INSPECTIONS)}, {CROSS_VALIDATION_ENCODED_PER_SPLIT}
SELECT id AS inspection_id, repeat_no, fold_no, label, x AS features
FROM samples JOIN splits USING (split) WHERE scored"""

ENCODED_FEED = f"""
WITH {encode_table_sql(INSPECTIONS)},
fed AS (
    SELECT id, y, f, coalesce(text, ({BIN_INDEX})::VARCHAR) AS value
    FROM ({unpivot_features_sql(FEED)}) LEFT JOIN cuts USING (f))
SELECT id AS inspection_id, label, list(code ORDER BY f) AS features,
       count_if(code IS NULL)::INT AS n_uncoded
FROM fed LEFT JOIN codes USING (f, value) LEFT JOIN classes USING (y) GROUP BY ALL"""

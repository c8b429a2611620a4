"""DuckDB CTEs and SQL fragments shared by the ``*_sql`` modules.

The SQL is written to be easy to verify rather than fast: it refits every split from its own
training rows, and shares no logic with the Spark jobs. Feature indices are 1-based here.
"""

from typing import NamedTuple


def has_value_sql(column: str) -> str:
    """Return a SQL predicate that checks a numeric column is neither null nor NaN.

    Casts to text because DuckDB evaluates ``isnan`` from Parquet statistics, which exclude NaN.
    """
    return f"{column}::VARCHAR NOT LIKE '%nan'"


class TableSpec(NamedTuple):
    """The source and column roles of a labelled table or subquery."""

    source: str
    key: str
    numbers: list[str]
    texts: list[str]
    label: str

    @property
    def features(self) -> list[str]:
        return self.numbers + self.texts

    @property
    def is_complete(self) -> str:
        """SQL predicate for rows with no missing features."""
        numeric_checks = [has_value_sql(name) for name in self.numbers]
        return " AND ".join(
            numeric_checks + [f"{name} IS NOT NULL" for name in self.texts]
        )

    @property
    def is_usable(self) -> str:
        """SQL predicate for labelled rows with no missing features."""
        return f"{self.is_complete} AND {self.label} IS NOT NULL"


INSPECTIONS = TableSpec(
    "inspections",
    "inspection_id",
    ["temperature", "vibration", "load_step", "cycle_count"],
    ["site", "material", "crew_shift"],
    "outcome",
)
FEED = INSPECTIONS._replace(
    source="(SELECT DISTINCT ON (inspection_id) * FROM inspection_feed)"
)
SPECIMENS = TableSpec(
    "specimens",
    "specimen_id",
    [],
    ["locality", "habitat", "shell_shape", "colour", "texture", "season"],
    "species",
)
SPECTRA = TableSpec(
    "spectra", "spectrum_id", [f"band_{i:02d}" for i in range(24)], [], "mineral"
)
EMBEDDINGS = TableSpec(
    "(SELECT * FROM embeddings WHERE len(embedding) = 64)",
    "vec_id",
    [f"embedding[{i}]" for i in range(1, 65)],
    [],
    "label",
)

SPLITS = """
splits AS (
    SELECT (repeat_no * 3 + fold_no)::INT AS split, repeat_no::INT AS repeat_no,
           fold_no::INT AS fold_no,
           [3592, 9806, 4240, 8439, 1594, 3098, 1187, 5893, 5712, 7573][repeat_no + 1] AS seed
    FROM range(10) repeats(repeat_no), range(3) folds(fold_no))"""


def hash_sql(values: str) -> str:
    """Return SQL for the first 32 bits of the MD5 of the colon-joined values, as an integer."""
    return f"('0x' || md5(concat_ws(':', {values}))[:8])::BIGINT"


def fold_of(key: str) -> str:
    """Return SQL that assigns a key to a fold by hashing it with the ``seed`` column."""
    return hash_sql(f"seed, {key}") + " % 3"


def unpivot_features_sql(table: TableSpec, condition: str = "true") -> str:
    """Build a query that unpivots the features to long format: ``id, y, f, number, text``."""
    numeric_exprs = [
        f"if({has_value_sql(name)}, {name}::DOUBLE + 0, NULL)" for name in table.numbers
    ]
    return f"""
    SELECT {table.key} AS id, {table.label}::VARCHAR AS y,
           unnest(range(1, {len(table.features) + 1})) AS f,
           unnest([{", ".join(numeric_exprs + ["NULL"] * len(table.texts))}]::DOUBLE[]) AS number,
           unnest([{", ".join(["NULL"] * len(numeric_exprs) + table.texts)}]::VARCHAR[]) AS text
    FROM {table.source} WHERE {condition}"""


def quartile_cuts_sql(source: str, group_by: str) -> str:
    """Build a query for each group's distinct quartile cut points, as ``cuts``."""
    return f"""
    SELECT {group_by}, list_sort(list_distinct([sorted[ceil(len(sorted) * q / 4)::INT]
                                          FOR q IN [1, 2, 3]])) AS cuts
    FROM (SELECT {group_by}, list(number ORDER BY number) AS sorted
          FROM {source} WHERE number IS NOT NULL GROUP BY ALL)"""


BIN_INDEX = (
    "CASE WHEN number IS NOT NULL THEN len([cut FOR cut IN cuts IF cut <= number]) END"
)


def encode_table_sql(table: TableSpec, condition: str | None = None) -> str:
    """Build CTEs for ``instances(id, label, x)`` and its ``cuts``, ``codes`` and ``classes``."""
    return f"""
cells AS ({unpivot_features_sql(table, condition or table.is_usable)}),
cuts AS ({quartile_cuts_sql("cells", "f")}),
valued AS (
    SELECT id, y, f, {BIN_INDEX} AS bin, coalesce(text, bin::VARCHAR) AS value
    FROM cells LEFT JOIN cuts USING (f)),
codes AS (
    SELECT f, value,
           (row_number() OVER (PARTITION BY f ORDER BY bin, count(*) DESC, value) - 1)::INT AS code
    FROM valued GROUP BY f, bin, value),
classes AS (
    SELECT y, count(*) AS n, (row_number() OVER (ORDER BY count(*) DESC, y) - 1)::INT AS label
    FROM cells WHERE f = 1 AND y IS NOT NULL GROUP BY y),
instances AS (
    SELECT id, label, list(code ORDER BY f) AS x
    FROM valued JOIN codes USING (f, value) LEFT JOIN classes USING (y) GROUP BY ALL)"""


# ``samples`` flags each split's training and scoring rows; ``sizes.v`` is the feature cardinality.
WHOLE_TABLE = """
samples AS (SELECT 0 AS split, *, label IS NOT NULL AS trains, true AS scored FROM instances),
sizes AS (SELECT 0 AS split, f, count(*) AS v FROM codes GROUP BY f)"""


def cross_validation_sql(train_fraction: float) -> str:
    """Build ``samples`` and ``sizes`` CTEs for 30 splits, sampling a fraction of training rows."""
    return f"""{SPLITS},
samples AS (
    SELECT split, instances.*, {fold_of("id")} = fold_no AS scored,
           NOT scored AND {hash_sql("0, id")} < {train_fraction} * 2 ** 32 AS trains
    FROM instances, splits),
sizes AS (SELECT split, f, count(*) AS v FROM codes, splits GROUP BY ALL)"""


CROSS_VALIDATION = cross_validation_sql(1.0)

CROSS_VALIDATION_ENCODED_PER_SPLIT = f"""{SPLITS},
split_cells AS (SELECT split, cells.*, {fold_of("id")} <> fold_no AS trains FROM cells, splits),
split_cuts AS ({quartile_cuts_sql("(FROM split_cells WHERE trains)", "split, f")}),
split_codes AS (
    SELECT split, f, text,
           row_number() OVER (PARTITION BY split, f ORDER BY count(*) DESC, text) - 1 AS code
    FROM split_cells WHERE trains AND text IS NOT NULL GROUP BY split, f, text),
split_coded AS (
    SELECT split, id, y, f, trains, coalesce({BIN_INDEX}, code, free)::INT AS value
    FROM split_cells
    LEFT JOIN split_cuts USING (split, f)
    LEFT JOIN split_codes USING (split, f, text)
    LEFT JOIN (SELECT split, f, count(*) AS free FROM split_codes GROUP BY ALL) USING (split, f)),
samples AS (
    SELECT split, id, label, list(value ORDER BY f) AS x, trains, NOT trains AS scored
    FROM split_coded JOIN classes USING (y) GROUP BY split, id, label, trains),
sizes AS (SELECT split, f, count(DISTINCT value) AS v FROM split_coded WHERE trains GROUP BY ALL)"""

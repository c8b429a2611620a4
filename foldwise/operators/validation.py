"""Data quality checks for missing values and rows that no learner can use."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from foldwise.functions.arrays import array_literal, name_at_index
from foldwise.functions.columns import (
    all_non_missing,
    array_from_sql,
    present_sql,
    quote_identifier,
)
from foldwise.operators.dataset import Dataset
from foldwise.sources.files import write_table


class UnusableRowsError(ValueError):
    """Strict validation found rows with a null or NaN feature or label."""


def profile_columns(data: Dataset) -> DataFrame:
    """Return ``column_name, column_no, role, feature_no, n_missing`` per column, in one scan."""
    schema, roles = data.rows.schema, data.roles
    feature_indices = {name: index for index, name in enumerate(roles.features)}
    n_missing = array_from_sql(
        f"count_if(NOT {present_sql(field)})" for field in schema
    )
    counts = data.rows.agg(n_missing.alias("n"))
    index = F.col("column_no")
    return counts.select(F.posexplode("n").alias("column_no", "n_missing")).select(
        name_at_index(index, schema.names).alias("column_name"),
        "column_no",
        name_at_index(index, map(roles.role_of, schema.names)).alias("role"),
        array_literal(map(feature_indices.get, schema.names), "int")[index].alias(
            "feature_no"
        ),
        "n_missing",
    )


def find_unusable_rows(data: Dataset) -> DataFrame:
    """Return the rows that :meth:`Dataset.usable` filters out, each wrapped in a ``row`` struct.

    ``bad_columns`` lists the required columns with missing values, in schema order; ``n_null`` and
    ``n_nan`` count those values.
    """
    required_columns = {*data.roles.features, data.roles.label}
    fields = [field for field in data.rows.schema if field.name in required_columns]
    is_present = array_from_sql(map(present_sql, fields))
    names = array_literal([field.name for field in fields], "string")
    bad_columns = F.array_compact(
        F.zip_with(names, is_present, lambda name, ok: F.when(~ok, name))
    )
    nulls = F.array_remove(
        array_from_sql(f"{quote_identifier(field.name)} IS NULL" for field in fields),
        False,
    )
    # Avoid filter(): with many aliased columns, Catalyst infers exponentially many constraints.
    unusable = data.rows.select(
        F.inline(F.when(~all_non_missing(fields), F.array(F.struct("*"))))
    )
    annotated = unusable.select(
        F.struct("*").alias("row"),
        bad_columns.alias("names"),
        F.size(nulls).alias("n_null"),
    )
    return annotated.select(
        "row",
        F.array_join("names", ",").alias("bad_columns"),
        "n_null",
        (F.size("names") - F.col("n_null")).alias("n_nan"),
    )


def quarantine_unusable_rows(
    data: Dataset, folder: str, strict: bool = False
) -> tuple[DataFrame, int]:
    """Write the output of :func:`find_unusable_rows` to a new table; return it and its row count.

    With ``strict``, raises :class:`UnusableRowsError` after the write if any rows were rejected.
    """
    observation = Observation()
    rejected = find_unusable_rows(data).observe(observation, F.count("*").alias("n"))
    stored = write_table(rejected, folder)
    n_rejected = observation.get["n"]
    if strict and n_rejected:
        raise UnusableRowsError(
            f"{n_rejected} rows lack a feature or the label; see {folder}"
        )
    return stored, n_rejected

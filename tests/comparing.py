"""Helpers for comparing Spark results with DuckDB results or hard-coded expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = 1e-10


def open_database(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        file_glob = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_glob}')")
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for doubles."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row
        ), f"{actual_row}, expected {expected_row}"


def assert_same_table(actual: pa.Table, relation: duckdb.DuckDBPyRelation) -> None:
    """Assert that a Spark result has the same columns, types and rows as a DuckDB query."""
    expected = pa.table(relation)
    assert actual.column_names == expected.column_names
    assert _get_type_names(actual) == _get_type_names(
        expected
    ), f"{_get_type_names(actual)}, expected {_get_type_names(expected)}"
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def _get_type_names(table: pa.Table) -> list[str]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {format_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [format_type(field.type) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first, so that floating-point noise cannot change the order."""
    exact = [
        repr(value) for value in row if isinstance(value, (int, str)) or value is None
    ]
    doubles = [f"{value:.7f}" for value in row if isinstance(value, float)]
    return exact, doubles, [str(value) for value in row]


def _close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-13, abs_tol=TOLERANCE)
    return got == wanted

"""Tests for column role inference, row validation and row IDs."""

from math import inf, nan

import pytest
from pyspark.sql.types import StructType

from foldwise import Dataset
from foldwise.operators.dataset import (
    ColumnRoles,
    infer_key_column,
    infer_discrete_columns,
    unpack_vector,
)
from foldwise.operators.validation import UnusableRowsError, find_unusable_rows
from foldwise.queries import preparation, tables
from tests.comparing import assert_same_rows, collect_sorted_rows

MIXED_SCHEMA = "id bigint, s string, d double, b boolean, i int, t smallint, m decimal, f float, y int"


def test_infers_roles_from_position_and_type(spark):
    roles = ColumnRoles.infer(StructType.fromDDL(MIXED_SCHEMA), key="id")
    assert (roles.label, roles.features) == ("y", ["d", "i", "f", "s"])
    assert {roles.role_of(name) for name in "btm"} == {"ignored"}


def test_discrete_columns_are_categorical(spark):
    schema = StructType.fromDDL(MIXED_SCHEMA)
    roles = ColumnRoles.infer(schema, key="id", discrete=infer_discrete_columns(schema))
    assert (roles.continuous, roles.categorical) == (
        ["d", "f"],
        ["s", "b", "i", "t", "m"],
    )


@pytest.mark.parametrize(
    ("schema", "settings", "message"),
    [
        ("id bigint, b boolean, y string", {"key": "id"}, "no string, double"),
        ("x double, y string", {"key": "id"}, "no column id"),
        ("x double, y string", {"key": "y"}, "both the key and the label"),
    ],
)
def test_rejects_invalid_schemas(spark, schema, settings, message):
    with pytest.raises(ValueError, match=message):
        ColumnRoles.infer(StructType.fromDDL(schema), **settings)


@pytest.mark.parametrize(
    ("first", "key"),
    [
        ("id int", "id"),
        ("part_id bigint", "part_id"),
        ("acid int", None),
        ("id string", None),
    ],
)
def test_infers_key_only_from_leading_integer_id_column(spark, first, key):
    assert infer_key_column(StructType.fromDDL(f"{first}, x double, y string")) == key


def test_only_null_and_nan_make_a_row_unusable(spark):
    rows = [(1, "", inf, "?"), (2, None, nan, "a"), (3, "a", -999.0, None)]
    data = Dataset.of(
        spark.createDataFrame(rows, "id int, s string, x double, y string"), "id"
    )
    assert [row.id for row in data.usable().rows.collect()] == [1]
    assert collect_sorted_rows(
        find_unusable_rows(data).select("row.id", "bad_columns", "n_null", "n_nan")
    ) == [
        (2, "s,x", 1, 1),
        (3, "y", 1, 0),
    ]


@pytest.mark.parametrize("n_columns", [70, 800])
def test_validates_wide_table_of_computed_columns(spark, n_columns):
    columns = [f"ln(id + {i}) AS x{i}" for i in range(n_columns)]
    data = Dataset.of(spark.range(3).selectExpr(*columns, "'a' AS y"))
    assert collect_sorted_rows(find_unusable_rows(data).select("bad_columns")) == [
        ("x0",)
    ]
    assert data.usable().rows.count() == 2


def test_validation_writes_every_row_exactly_once(spark, awkward_dir, tmp_path):
    preparation.validate_dataset(spark, awkward_dir, str(tmp_path))
    source_df = tables.inspections(spark, awkward_dir).rows
    usable_df = spark.read.parquet(str(tmp_path / "usable"))
    rejected_df = spark.read.parquet(str(tmp_path / "quarantine")).select("row.*")
    assert usable_df.schema == source_df.schema
    assert_same_rows(
        collect_sorted_rows(usable_df) + collect_sorted_rows(rejected_df),
        collect_sorted_rows(source_df),
    )


def test_strict_validation_fails_before_writing_usable_rows(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(UnusableRowsError):
        preparation.validate_dataset(spark, awkward_dir, str(tmp_path), strict=True)
    assert not (tmp_path / "usable").exists()


def test_row_ids_are_unique_and_stable_and_preserve_data(spark, awkward_dir):
    with_ids_df = preparation.assign_row_id(spark, awkward_dir)
    rows = collect_sorted_rows(with_ids_df)
    assert len({row[0] for row in rows} - {None}) == len(rows)
    assert_same_rows(
        [row[1:] for row in rows],
        collect_sorted_rows(tables.questionnaires(spark, awkward_dir)),
    )
    assert_same_rows(collect_sorted_rows(with_ids_df.repartition(7)), rows)


def test_unpacks_only_vectors_of_expected_length(spark):
    rows = [(1, [1.0, None]), (2, [1.0]), (3, None), (4, [1.0, 2.0, 3.0])]
    unpacked_df = unpack_vector(
        spark.createDataFrame(rows, "id int, v array<double>"), "v", 2
    )
    assert unpacked_df.columns == ["id", "v_0", "v_1"]
    assert collect_sorted_rows(unpacked_df) == [(1, 1.0, None)]

"""A labelled dataset and the roles of its columns."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from foldwise.functions.columns import (
    all_non_missing,
    column,
    is_floating,
    quote_identifier,
)
from foldwise.operators.partitioning import partition_for_grouping, spread
from foldwise.sources.files import write_table
from foldwise.sources.workspace import new_scratch_path

# Name of the surrogate key column added to datasets that have no key.
GENERATED_KEY = "_row_id"

_CONTINUOUS_TYPES = (DoubleType, FloatType, IntegerType, LongType)


@dataclass(frozen=True)
class ColumnRoles:
    """The names of a dataset's key, label and feature columns."""

    key: str | None
    label: str
    continuous: list[str]
    categorical: list[str]

    @classmethod
    def infer(
        cls,
        schema: StructType,
        key: str | None = None,
        label: str | None = None,
        discrete: Collection[str] = (),
    ) -> ColumnRoles:
        """Infer column roles from column position and data type.

        The label defaults to the last column. Among the other columns, doubles, floats, ints and
        bigints are continuous; strings and the columns listed in ``discrete`` are categorical;
        the rest are ignored. Raises ``ValueError`` if there are no feature columns.
        """
        label = label or schema.names[-1]
        missing = {label, *discrete, *([key] if key else [])} - set(schema.names)
        if missing:
            raise ValueError(f"the data set has no column {', '.join(sorted(missing))}")
        if key == label:
            raise ValueError(f"{key} cannot be both the key and the label")

        continuous, categorical = [], []
        for field in schema:
            if field.name in (key, label):
                continue
            if field.name in discrete or isinstance(field.dataType, StringType):
                categorical.append(field.name)
            elif isinstance(field.dataType, _CONTINUOUS_TYPES):
                continuous.append(field.name)
        if not continuous and not categorical:
            raise ValueError(
                "the data set has no string, double, float, int or bigint feature"
            )
        return cls(key, label, continuous, categorical)

    @property
    def features(self) -> list[str]:
        """The feature names in index order: continuous first, then categorical."""
        return self.continuous + self.categorical

    def role_of(self, name: str) -> str:
        """Return a column's role: key, label, continuous, categorical or ignored."""
        if name == self.key:
            return "key"
        if name == self.label:
            return "label"
        if name in self.continuous:
            return "continuous"
        return "categorical" if name in self.categorical else "ignored"


@dataclass(frozen=True)
class Dataset:
    """A DataFrame together with its column roles."""

    rows: DataFrame
    roles: ColumnRoles

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str | None = None,
        label: str | None = None,
        discrete: Collection[str] = (),
    ) -> Dataset:
        """Wrap a DataFrame; see :meth:`ColumnRoles.infer`. A key must be unique and non-null."""
        return cls(df, ColumnRoles.infer(df.schema, key, label, discrete))

    def with_rows(self, df: DataFrame) -> Dataset:
        """Return a dataset that wraps ``df`` with the same column roles."""
        return Dataset(df, self.roles)

    def without_ignored(self) -> Dataset:
        """Select only the key, feature and label columns."""
        names = [
            name for name in self.rows.columns if self.roles.role_of(name) != "ignored"
        ]
        return self.with_rows(self.rows.select(*map(column, names)))

    def complete(self) -> Dataset:
        """Drop rows with a missing feature value. The label may be missing."""
        return self._having(self.roles.features)

    def usable(self) -> Dataset:
        """Drop rows with a missing feature value or label."""
        return self._having([*self.roles.features, self.roles.label])

    def spread(self) -> Dataset:
        """Repartition across all cores if the scan would leave some idle."""
        return self.with_rows(spread(self.rows, self.roles.key))

    def has_sound_key(self) -> bool:
        """Return whether the key, if any, is unique and non-null. Reads only the key column."""
        if not self.roles.key:
            return True
        key = column(self.roles.key)
        keys_df = partition_for_grouping(
            self.rows.select(key), [self.roles.key], self.rows.count()
        )
        return keys_df.agg(F.count_distinct(key) == F.count("*")).first()[0]

    def require_sound_key(self) -> None:
        """Raise ``ValueError`` on duplicate or null keys, which would merge distinct histories."""
        if not self.has_sound_key():
            raise ValueError(
                f"two rows have the same key {self.roles.key}, or one has none"
            )

    def keyed(self) -> Dataset:
        """Return this dataset if it has a key, else a materialized copy with a surrogate key."""
        if self.roles.key:
            return self
        path = new_scratch_path(self.rows.sparkSession, "keyed")
        keyed_df = assign_row_ids(self.without_ignored().rows, GENERATED_KEY, path)
        return Dataset(keyed_df, replace(self.roles, key=GENERATED_KEY))

    def _having(self, names: Sequence[str]) -> Dataset:
        schema = self.rows.schema
        return self.with_rows(
            self.rows.filter(all_non_missing(schema[name] for name in names))
        )


def explode_non_null(df: DataFrame, values: Column) -> DataFrame:
    """Explode an array's non-null elements into a ``_feature`` index and a ``_value``."""
    exploded_df = df.select("*", F.posexplode(values).alias("_feature", "_value"))
    return exploded_df.filter("_value IS NOT NULL")


def unpack_vector(df: DataFrame, name: str, length: int) -> DataFrame:
    """Expand an array column into ``<name>_0, ...``, keeping rows where its size is ``length``."""
    vector = quote_identifier(name)
    fields = ", ".join(
        f"whole[{i}] AS {quote_identifier(f'{name}_{i}')}" for i in range(length)
    )
    # A generator is evaluated once, whereas a projection would be inlined into every later filter.
    unpack_sql = (
        f"inline(transform(filter(array({vector}), whole -> size(whole) = {length}), "
        f"whole -> struct({fields})))"
    )
    return df.selectExpr(
        *[unpack_sql if c == name else quote_identifier(c) for c in df.columns]
    )


def assign_row_ids(df: DataFrame, name: str, path: str) -> DataFrame:
    """Prepend a column with a unique ID for every row, including duplicate rows.

    Generated IDs depend on how the input is read, so the result is written to ``path`` and read
    back to keep each row's ID stable.
    """
    if name in df.columns:
        raise ValueError(f"the table has a column {name} already")
    return write_table(
        df.select(F.monotonically_increasing_id().alias(name), "*"), path
    )


def infer_key_column(schema: StructType) -> str | None:
    """Return the first column's name if it is an int or bigint named ``id`` or ``<prefix>_id``."""
    first_field = schema[0]
    has_id_name = first_field.name.lower().rpartition("_")[2] == "id"
    is_integer = isinstance(first_field.dataType, (IntegerType, LongType))
    return first_field.name if has_id_name and is_integer and len(schema) > 1 else None


def infer_discrete_columns(schema: StructType) -> list[str]:
    """Return the columns that are neither floating-point nor string, excluding the last column.

    Pass them as ``discrete`` so that binning does not merge distinct codes or rare count values.
    """
    return [
        field.name
        for field in schema.fields[:-1]
        if not is_floating(field) and not isinstance(field.dataType, StringType)
    ]

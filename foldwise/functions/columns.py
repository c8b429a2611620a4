"""Helpers for accessing input columns with arbitrary names and types.

Expressions over many columns are built as SQL strings: every ``Column`` operation makes a dozen
JVM calls, which add up to seconds on a wide table.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

# A binning, encoding or fold assignment expression generates about as much code as this many casts.
CODE_TERMS = 4

_MAX_INLINED_TERMS = 32
_MAX_CONJUNCTS = 100
_GROUP_SIZE = 4


def quote_identifier(name: str) -> str:
    """Quote a top-level column name for SQL, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.expr(quote_identifier(name))


def array_from_sql(exprs: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return F.expr(f"array({', '.join(exprs)})")


def codegen_safe_array(
    exprs: Iterable[Column | str], terms_per_expr: int = 1
) -> Column:
    """Like :func:`array_from_sql`, for an array evaluated on every row of a possibly wide table.

    Whole-stage codegen inlines many terms into one method too large to JIT-compile, which then runs
    several times slower. Any higher-order function disables it for that operator, and Spark
    generates many small methods instead, so a no-op ``transform`` is appended to long arrays.
    """
    columns = [F.expr(expr) if isinstance(expr, str) else expr for expr in exprs]
    if len(columns) * terms_per_expr <= _MAX_INLINED_TERMS:
        return F.array(columns)
    return F.concat(F.array(columns), F.expr("transform(array(), nothing -> nothing)"))


def number_sql(name: str) -> str:
    """Build SQL to cast a numeric column to double. NaN becomes null; adding 0 maps -0.0 to 0.0."""
    return f"nanvl(double({quote_identifier(name)}) + 0d, null)"


def to_numeric_array(names: Iterable[str]) -> Column:
    """Combine numeric columns into an array of doubles; see :func:`number_sql`."""
    return codegen_safe_array(map(number_sql, names)).cast("array<double>")


def bin_sql(name: str, cut_points: Iterable[float | str]) -> str:
    """Build SQL for a bin index: the count of cut points (numbers or SQL) at or below the value."""
    bounds = [cut if isinstance(cut, str) else f"double('{cut}')" for cut in cut_points]
    index_sql = " + ".join(f"int({number_sql(name)} >= {bound})" for bound in bounds)
    return f"({index_sql or 0})"


def cast_to_string(name: str) -> Column:
    """Cast a column of any type to the string used to compare and sort its categories."""
    return F.expr(f"string({quote_identifier(name)})")


def to_string_array(names: Iterable[str]) -> Column:
    """Combine columns of any type into an array of strings."""
    return codegen_safe_array(
        f"string({quote_identifier(name)})" for name in names
    ).cast("array<string>")


def is_floating(field: StructField) -> bool:
    """Return whether the field has a floating-point type."""
    return isinstance(field.dataType, (FloatType, DoubleType))


def present_sql(field: StructField) -> str:
    """Build a SQL predicate that rejects null and NaN. Empty strings and infinities pass."""
    name = quote_identifier(field.name)
    not_nan_clause = f" AND NOT isnan({name})" if is_floating(field) else ""
    return f"({name} IS NOT NULL{not_nan_clause})"


def all_non_missing(fields: Iterable[StructField]) -> Column:
    """Return true for rows where none of the columns is null or NaN."""
    conditions = [present_sql(field) for field in fields]
    if len(conditions) > _MAX_CONJUNCTS:
        # A long chain of ANDs overflows Catalyst's stack, and a single predicate on many aliased
        # columns makes it infer exponentially many constraints. Small groups avoid both.
        starts = range(0, len(conditions), _GROUP_SIZE)
        conditions = [
            f"least(true, {', '.join(conditions[i:][:_GROUP_SIZE])})" for i in starts
        ]
    return F.expr(" AND ".join(conditions))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )

"""Expressions over arrays of per-class scores."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.functions.columns import array_from_sql

# Scores within this tolerance are tied, so summation order never changes a prediction.
SCORE_TOLERANCE = 1e-9


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sent to the JVM in one call (``F.lit`` makes one per element)."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def name_at_index(index: Column, names: Iterable[str]) -> Column:
    """Return the name at the zero-based ``index``."""
    return array_literal(names, "string")[index]


def posexplode_non_empty(array_col: str) -> Column:
    """Apply ``posexplode`` to a computed array column that is never empty.

    With plain ``posexplode``, Catalyst infers a filter that evaluates the array two more times.
    """
    return F.posexplode_outer(array_col)


def argmax(scores: Column, tolerance: float = 0.0) -> Column:
    """Return the index of the first score within ``tolerance`` of the max, or null if none."""
    max_score = F.array_max(scores)
    if tolerance:
        position = F.array_position(
            F.transform(scores, lambda s: s >= max_score - tolerance), True
        )
    else:
        position = F.array_position(scores, max_score)
    return (position - 1).cast("int")


def count_non_null(values: Column) -> Column:
    """Count the non-null elements of an array."""
    return F.size(F.array_compact(values))


def array_sum(scores: Column) -> Column:
    """Sum the elements of an array."""
    return F.aggregate(scores, F.lit(0.0), lambda total, score: total + score)


def sum_by_class(scores: Column, n_classes: int) -> Column:
    """Aggregate a group's arrays into their element-wise sum."""
    return F.array(*[F.sum(scores[class_idx]) for class_idx in range(n_classes)])


def collect_by_position(position_col: str, value_col: str, positions: range) -> Column:
    """Pivot a group's ``value_col`` on ``position_col`` into an array ordered by ``positions``.

    Unlike a sorted ``collect_list``, the buffer is fixed-width, so Spark uses hash aggregation
    instead of sorting.
    """
    return array_from_sql(
        f"max(if({position_col} = {pos}, {value_col}, null))" for pos in positions
    )

"""Floating-point arithmetic whose results do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGIT_BASE = float(2**26)
_MAX_MAGNITUDE = 1e290


def clamp_finite(value: Column) -> Column:
    """Clamp to a finite range with enough headroom that later sums and products do not overflow."""
    return F.least(F.greatest(value, F.lit(-_MAX_MAGNITUDE)), F.lit(_MAX_MAGNITUDE))


def round_to_significant_bits(value: Column, bits: int) -> Column:
    """Round to the nearest number with ``bits`` significant bits (Veltkamp splitting).

    The rounding is monotonic, so it yields histogram buckets for a column of unknown range.
    """
    finite = clamp_finite(value)
    scaled = finite * float(2 ** (53 - bits) + 1)
    return scaled - (scaled - finite)


def stable_sum(value: Column) -> Column:
    """Aggregate doubles into a sum that does not depend on row order.

    Each term is split into an integer part and two 26-bit fractional digits. All three are
    integer-valued, so adding them as doubles is exact.
    """
    integer_part = F.rint(value)
    fraction = (value - integer_part) * _DIGIT_BASE
    high = F.rint(fraction)
    low = F.rint((fraction - high) * _DIGIT_BASE)
    return F.sum(integer_part) + (F.sum(high) + F.sum(low) / _DIGIT_BASE) / _DIGIT_BASE


def n_log_n(count: Column) -> Column:
    """Compute ``n * ln(n)``, defined as 0 for ``n = 0``."""
    return F.when(count > 1, count * F.log(count)).otherwise(0.0)

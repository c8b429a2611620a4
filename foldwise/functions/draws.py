"""Deterministic hash-based sampling, so recomputed tasks produce the same results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.functions.columns import quote_identifier

_HASH_RANGE = 2**32


def portable_hash_sql(seed: int, *keys: str) -> str:
    """Build SQL for the first eight hex digits of the MD5 of ``seed:key:...``, as an integer.

    Every engine supports MD5, so samples are reproducible outside Spark. A null key raises an
    error, because all such rows would get the same draw.
    """
    input_sql = " || ':' || ".join(
        [f"'{seed:d}'", *(f"string({quote_identifier(key)})" for key in keys)]
    )
    hash_sql = f"bigint(conv(substring(md5({input_sql}), 1, 8), 16, 10))"
    return f"coalesce({hash_sql}, raise_error('a key must not be null'))"


def portable_bernoulli(probability: float, seed: int, *keys: str) -> Column:
    """Return true with the given probability, independently for each distinct key."""
    return F.expr(portable_hash_sql(seed, *keys)) < probability * _HASH_RANGE


def fast_bernoulli(probability: float, seed: int, *keys: str) -> Column:
    """Like :func:`portable_bernoulli`, but much cheaper and reproducible only in Spark."""
    return (
        F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(_HASH_RANGE))
        < probability * _HASH_RANGE
    )

"""Scalar column helpers: seeded hashing, random draws, clipping and vector math."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, *cols: Column | str) -> Column:
    """A seeded hash of ``cols`` scaled to [0, 1); repeatable and independent of partitioning."""
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return F.shiftright(h, 11).bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)


def hash_long(seed: int, *cols: Column | str) -> Column:
    """A seeded 64-bit hash of ``cols``."""
    return F.xxhash64(F.lit(int(seed)), *cols)


def normal(seed: int, *cols: Column | str) -> Column:
    """A standard normal draw from ``cols`` by the Box-Muller transform."""
    u1 = uniform(seed, *cols, F.lit(1))
    u2 = uniform(seed, *cols, F.lit(2))
    return F.sqrt(-2.0 * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def clip(x: Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; null and NaN stay null instead of turning into a bound."""
    return F.when(x.isNull() | F.isnan(x), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(float(lo)), F.least(F.lit(float(hi)), x)))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def valid_rating(rating: Column, lo: float = 0.5, hi: float = 5.0) -> Column:
    """A rating is valid when present and within [lo, hi]."""
    return rating.isNotNull() & ~F.isnan(rating) & (rating >= lo) & (rating <= hi)

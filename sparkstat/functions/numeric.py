"""Missing-value rules shared by every job: NULL, NaN and +-infinity are all 'not usable'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
# Doubles in [-2^63, 2^63) fit a signed 64-bit integer.
LONG_LOW = -9.223372036854775808e18
LONG_HIGH = 9.223372036854775808e18


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True when the value is non-NULL, not NaN and not infinite (never NULL itself)."""
    c = as_col(c)
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF)), F.lit(False))


def is_missing(c) -> Column:
    """True when the value is NULL or NaN (infinity is a value here)."""
    c = as_col(c)
    return c.isNull() | F.isnan(c)


def finite_or_null(c) -> Column:
    """The value when finite, else NULL."""
    c = as_col(c)
    return F.when(is_finite(c), c)


def truncate_toward_zero(c) -> Column:
    """Drop the fraction toward zero (2.9 -> 2, -2.9 -> -2) as a 64-bit integer.

    NULL for NULL, NaN, infinite or out-of-range input instead of an ANSI cast error.
    """
    c = as_col(c)
    ok = is_finite(c) & (c >= F.lit(LONG_LOW)) & (c < F.lit(LONG_HIGH))
    return F.when(ok, c).try_cast("long")

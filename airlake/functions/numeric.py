"""Exact aggregates and half-away-from-zero rounding.

Means and shares in the reports are defined on the exact sum of the values,
so they are computed on decimals: the sum of doubles depends on the order in
which partitions are combined and can land on the wrong side of a rounding
boundary. Readings carry at most ``scale`` decimal places (the trusted zone
rounds them), which makes the decimal sums exact. A group holding a value too
large for that is answered from the sums of doubles instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal places kept when summing readings exactly.
VALUE_SCALE = 1
# Working type of ratios: 38 digits, 6 after the point.
_RATIO_TYPE = DecimalType(38, 6)
# Values up to here are summed exactly, and their squares up to the second bound: sums over
# 10**11 rows still fit 38 digits.
EXACT_VALUE, EXACT_SQUARE = 1e15, 1e6


def exact(value: Column, scale: int = VALUE_SCALE, bound: float = EXACT_VALUE) -> Column:
    """The value as a decimal; NULL when it lies beyond ``bound`` (see ``beyond``)."""
    return F.when(F.abs(value) <= bound, value.try_cast(DecimalType(28, scale)))


def beyond(value: Column, bound: float = EXACT_VALUE) -> Column:
    """Whether a group holds a value too large for exact sums (aggregate)."""
    return F.coalesce(F.max(F.abs(value)) > bound, F.lit(False))


def exact_sum(value: Column, scale: int = VALUE_SCALE) -> Column:
    """Exact decimal sum of the non-NULL values; NULL when one lies beyond EXACT_VALUE (aggregate)."""
    return F.when(~beyond(value), F.sum(exact(value, scale)))


def rounded_ratio(num: Column, den: Column, digits: int) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` places, as a double.

    ``num`` is an exact decimal or integer and ``den`` a count; a zero or NULL
    count gives NULL. The quotient is rounded with an exact remainder, never
    through an intermediate binary fraction.
    """
    d = F.when(den > 0, den).cast(DecimalType(38, 0))
    x = num.cast(_RATIO_TYPE) * F.lit(10**digits)
    rem = x % d
    whole = (x - rem) / d
    # Compare at the working scale: mixed decimal scales would be coerced to a common type that rounds the remainder.
    half_or_more = (F.abs(rem) * 2).cast(_RATIO_TYPE) >= d.cast(_RATIO_TYPE)
    step = F.when(half_or_more, F.when(x < 0, F.lit(-1)).otherwise(F.lit(1))).otherwise(F.lit(0))
    return ((whole + step) / F.lit(10**digits)).cast("double")


def exact_mean(value: Column, scale: int = VALUE_SCALE) -> Column:
    """Mean of the non-NULL values from their exact sum, unrounded (aggregate)."""
    n = F.count(value)
    return F.when(n > 0, F.coalesce(exact_sum(value, scale).cast("double"), F.sum(value)) / n)


def rounded_mean(value: Column, digits: int, scale: int = VALUE_SCALE) -> Column:
    """Exact mean of the non-NULL values rounded half away from zero (aggregate)."""
    return F.coalesce(rounded_ratio(exact_sum(value, scale), F.count(value), digits), F.round(F.avg(value), digits))


def percent(part: Column, whole: Column, digits: int = 1) -> Column:
    """``100 × part / whole`` rounded half away from zero; NULL when ``whole`` is 0."""
    return rounded_ratio(part.cast("decimal(38,0)") * F.lit(100), whole, digits)


def sample_stddev(value: Column, scale: int = VALUE_SCALE) -> Column:
    """Sample standard deviation (divisor n-1) from exact moments; NULL below two values."""
    v = exact(value, scale, EXACT_SQUARE)
    n = F.count(value)
    s1 = F.sum(v)
    s2 = F.sum(v * v)
    spread = (s2 * n - s1 * s1).cast("double")
    exactly = F.sqrt(spread / (n.cast("double") * (n - 1).cast("double")))
    return F.when(n >= 2, F.when(beyond(value, EXACT_SQUARE), F.stddev_samp(value)).otherwise(exactly))


def round_half_up(c: Column, digits: int | None) -> Column:
    """Half-away-from-zero rounding of a double; ``None`` leaves it as is."""
    return c if digits is None else F.round(c, digits)

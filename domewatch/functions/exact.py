"""Exact arithmetic on 64-bit integers, for results that would overflow a long."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SQRT_LONG_MAX = math.isqrt(2**63 - 1)
_HALF_BITS = 32
_HALF_RADIX = 1 << _HALF_BITS


def to_wide_decimal(value: Column) -> Column:
    return value.cast("decimal(38,0)")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def square(x: Column) -> Column:
    """Return ``x`` squared. The square of any 64-bit integer fits in 38 digits.

    Uses long arithmetic, which is much faster, when the result fits in a long.
    """
    x_long = x.cast("long")
    x_decimal = x.cast("decimal(19,0)")
    fits_long = x_long.between(-_SQRT_LONG_MAX, _SQRT_LONG_MAX)
    return F.when(fits_long, to_wide_decimal(x_long * x_long)).otherwise(
        x_decimal * x_decimal
    )


def exact_sum(x: Column) -> Column:
    """Aggregate ``x`` into an exact sum, or null if the sum overflows 38 digits."""
    return F.try_sum(to_wide_decimal(x))


def moment_sums(x: Column) -> Column:
    """Aggregate ``x`` into the count ``n``, the ``total`` and the sums used by :func:`variance`.

    Each value is split into two 32-bit halves. Products of halves fit in a long and their sums
    never overflow, even where the sum of squares itself would.
    """
    high, low = _split_high_low(x)
    return F.struct(
        F.count(x).alias("n"),
        exact_sum(x).alias("total"),
        exact_sum(high).alias("high"),
        exact_sum(high * high).alias("high_high"),
        exact_sum(high * low).alias("high_low"),
        exact_sum(low * low).alias("low_low"),
    )


def rounded_mean(sums: Column) -> Column:
    """Compute the mean from :func:`moment_sums`, rounded to the nearest integer."""
    n, total = sums["n"], sums["total"]
    return integer_divide(
        2 * total + F.when(total < 0, -n).otherwise(n), F.nullif(2 * n, F.lit(0))
    )


def variance(sums: Column, centre: Column) -> Column:
    """Compute the population variance from :func:`moment_sums` and their :func:`rounded_mean`.

    Squared deviations from ``centre`` are summed as integers to avoid catastrophic cancellation
    when values are large relative to their spread. Falls back to doubles only when the sum exceeds
    38 digits, where the leading term dominates.
    """
    n, total = sums["n"], sums["total"]
    centre_high, centre_low = (
        to_wide_decimal(half) for half in _split_high_low(centre)
    )
    high = sums["high"]
    low = total - sums["high"] * _HALF_RADIX
    high_offset = high - n * centre_high
    low_offset = low - n * centre_low
    a = sums["high_high"] - centre_high * (high + high_offset)
    b = 2 * (sums["high_low"] - centre_high * low - centre_low * high_offset)
    c = sums["low_low"] - centre_low * (low + low_offset)
    base = F.lit(_HALF_RADIX)
    squared_deviations = F.coalesce(
        F.try_add(F.try_multiply(F.try_add(F.try_multiply(a, base), b), base), c).cast(
            "double"
        ),
        (a.cast("double") * _HALF_RADIX + b) * _HALF_RADIX + c,
    )
    return F.try_divide(squared_deviations, n) - F.pow(mean_offset(sums, centre), 2)


def mean_offset(sums: Column, centre: Column) -> Column:
    """Compute the mean minus ``centre`` from :func:`moment_sums`."""
    return F.try_divide(
        (sums["total"] - sums["n"] * to_wide_decimal(centre)).cast("double"), sums["n"]
    )


def _split_high_low(x: Column) -> tuple[Column, Column]:
    """Return signed halves with ``x == high * 2**32 + low``, each of magnitude <= ``2**31``."""
    x = x.cast("long")
    low = F.shiftright(F.shiftleft(x, _HALF_BITS), _HALF_BITS)
    return F.shiftright(x, _HALF_BITS) + (low < 0).cast("long"), low

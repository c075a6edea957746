"""Compare, round and sort ratios without floating-point error.

With doubles, ``7 >= 0.07 * 100`` is false, and ``201 / 200`` falls just below its rounding midpoint.
These expressions use 38-digit decimals, so ratios exactly on a boundary are handled correctly.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, col, try_divide, when

# Long division in 12-digit steps supports divisors below 10^26. Two distinct ratios with such
# divisors differ within 52 decimal places, so five steps are enough.
_DIVISION_BASE = 10**12
_DIVISION_STEPS = 5


def to_wide_decimal(count: Column | str) -> Column:
    """Cast an integer to ``decimal(38,0)`` so that products of large counts do not overflow."""
    return (col(count) if isinstance(count, str) else count).cast("decimal(38,0)")


def _threshold_margin(
    numerator: Column | str, denominator: Column | str, threshold: float
) -> Column:
    fraction = Fraction(str(threshold))
    return (
        to_wide_decimal(numerator) * fraction.denominator
        - to_wide_decimal(denominator) * fraction.numerator
    )


def ratio_at_least(
    numerator: Column | str, denominator: Column | str, threshold: float
) -> Column:
    """Check ``numerator / denominator >= threshold``, treating the threshold as an exact decimal."""
    return _threshold_margin(numerator, denominator, threshold) >= 0


def ratio_above(
    numerator: Column | str, denominator: Column | str, threshold: float
) -> Column:
    """Check ``numerator / denominator > threshold``, treating the threshold as an exact decimal."""
    return _threshold_margin(numerator, denominator, threshold) > 0


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is zero.

    Dividing two wide decimals directly in Spark would keep only six decimal places.
    """
    dividend, divisor = (
        col(c) if isinstance(c, str) else c for c in (numerator, denominator)
    )
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide a decimal by a positive divisor, rounding half away from zero to ``scale`` (at most 6)."""
    divisor = denominator * 2
    dividend = F.abs(numerator) * (2 * 10**scale) + denominator
    magnitude = (dividend - dividend % divisor) / divisor / 10**scale
    return (
        when(numerator < 0, -magnitude)
        .otherwise(magnitude)
        .cast(f"decimal(38,{scale})")
    )


def ratio_sort_key(numerator: Column | str, denominator: Column | str) -> Column:
    """Build an array of digit groups that sorts by the exact ratio of two positive integers."""
    remainder = to_wide_decimal(numerator)
    divisor = to_wide_decimal(denominator)
    digit_groups = []
    for _ in range(_DIVISION_STEPS + 1):
        digit_groups.append(call_function("div", remainder, divisor))
        remainder = remainder % divisor * _DIVISION_BASE
    return array(*digit_groups)

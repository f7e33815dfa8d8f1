"""Null handling, safe division, rounding and evenly spaced grids."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A power of two, so that scaling by it is exact. Its inverse is about 1e-9.
_NOISE_SCALE = float(2**30)

_COARSE_STEPS, _FINE_STEPS = 2.0**16, 2.0**54


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it would pass `>=` comparisons."""
    return F.nanvl(value, F.lit(None))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 if `denominator` is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def deterministic_sum(value: Column) -> Column:
    """Sum floating-point values of moderate magnitude so that the result is independent of row order.

    Each value is split into coarse and fine components, both multiples of a power of two, which sum exactly.
    """
    coarse = F.rint(value * _COARSE_STEPS) / _COARSE_STEPS
    return F.sum(coarse) + F.sum(F.rint((value - coarse) * _FINE_STEPS) / _FINE_STEPS)


def exact_fraction(numerator: Column, denominator: Column) -> Column:
    """Divide two counts to 25 decimal places. Unlike a double, this can order ratios over trillions of rows."""
    return F.try_divide(
        numerator.cast("decimal(13,0)"), denominator.cast("decimal(24,0)")
    )


def wilson_interval(
    successes: Column, n: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the Wilson score interval (95% by default) for `successes` in `n` trials. Reliable for rare events."""
    center = (successes + z * z / 2) / (n + z * z)
    margin = z * F.sqrt(successes * (1 - successes / n) + z * z / 4) / (n + z * z)
    return clip(center - margin, 0.0, 1.0), clip(center + margin, 0.0, 1.0)


def round_half_even(value: Column, digits: int) -> Column:
    """Round to `digits` decimal places with ties to even (banker's rounding).

    Amounts such as 21.875 - 130.96 are exact ties in decimal arithmetic but not as doubles. Floating-point error
    of about 1e-9 of the last retained digit is removed first.
    """
    scale = 10.0**digits
    scaled = F.rint(value * (scale * _NOISE_SCALE)) / _NOISE_SCALE
    return F.rint(scaled) / scale + 0.0  # Adding zero turns -0.0 into 0.0.


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp values to the range [`low`, `high`], preserving nulls."""
    return (
        F.when(value < low, F.lit(low)).when(value > high, F.lit(high)).otherwise(value)
    )


def grid_points(n_points: int) -> Column:
    """Explode each row into one row per grid index, from 0 to `n_points` - 1."""
    return F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))


def grid_value(
    index: Column, n_points: int, low: Column | float, high: Column | float
) -> Column:
    """Return the value at `index` in an evenly spaced grid from `low` to `high`, inclusive."""
    last_index = n_points - 1
    return F.when(index == last_index, high).otherwise(
        index * ((high - low) / last_index) + low
    )

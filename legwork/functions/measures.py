"""Arithmetic helpers shared by the route metrics."""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive range of valid occupancy rates; overbooking can push a leg above 1.
OCCUPANCY_BOUNDS = (0.0, 1.2)

# Relative tolerance for comparing amounts. Decimals such as 0.1 have no exact floating-point
# representation, so sums that should equal a threshold can be slightly off.
ROUNDING_TOLERANCE = 1e-13


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for an all-null group."""
    return F.coalesce(F.sum(value), F.lit(0))


def pooled_rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Return sum(numerator) / sum(denominator), or null if the denominator sums to 0."""
    return F.try_divide(F.sum(numerator), F.sum(denominator))


def valid_occupancy_or_null() -> Column:
    """Return a cleaned leg's occupancy rate if it is within bounds, otherwise null."""
    rate = F.col("occupancy_rate")
    return F.when(rate.between(*OCCUPANCY_BOUNDS), rate)


def positive_or_null(column_name: str) -> Column:
    """Return the column value if it is positive, otherwise null."""
    value = F.col(column_name)
    return F.when(value > 0, value)


def finite_or_null(column_name: str) -> Column:
    """Replace non-finite values, such as overflowed sums, with null."""
    value = F.col(column_name)
    return F.when(F.abs(value) < math.inf, value)


def clip_to_finite(value: Column) -> Column:
    """Clip infinities to the finite double range and replace NaN with 0."""
    return clip(
        F.nanvl(value.cast("double"), F.lit(0.0)),
        -sys.float_info.max,
        sys.float_info.max,
    )


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip a value to [lower, upper], preserving nulls."""
    return (
        F.when(value < lower, float(lower))
        .when(value > upper, float(upper))
        .otherwise(value)
    )

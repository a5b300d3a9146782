"""Numeric helpers that never raise, regardless of ANSI mode.

Rounding is always HALF_UP (ties away from zero), applied to a double's shortest decimal
representation. For example, 2.675 rounds to 2.68.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check that a value is finite; null for null. NaN fails as Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def fits_bigint(value: Column) -> Column:
    """Check whether a double is within the bigint range; null for null."""
    return (value >= -(2.0**63)) & (value < 2.0**63)


def truncate_to_bigint(value: Column) -> Column:
    """Truncate a double to a bigint, returning null if it is non-finite or out of range."""
    return F.when(fits_bigint(value), value.cast("bigint"))


def int_or_zero(value: Column) -> Column:
    """Truncate a double to a bigint, returning 0 if it is null, non-finite or out of range."""
    return F.coalesce(truncate_to_bigint(value), F.lit(0))


def zero_to_null(value: Column) -> Column:
    """Replace zero with null, matching how the metric table stores it."""
    return F.when(value != 0, value)


def clamp(value: Column | str, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to ``[low, high]``. Null becomes the lower bound."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def round_to(value: Column | str, scale: int) -> Column:
    """Round the shortest decimal representation to ``scale`` places, with ties away from zero."""
    return F.round(value, scale)


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide two integers and round exactly to the nearest integer, with ties away from zero."""
    quotient = F.call_function("div", dividend, divisor)
    return quotient + F.call_function("div", dividend % divisor * 2, divisor)


def array_median(values: Column | str) -> Column:
    """Return the median of a small array (mean of the middle two if even), or null if empty."""
    ordered = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(ordered, F.shiftright(size - 1, 1))
        + F.get(ordered, F.shiftright(size, 1))
    ) / 2

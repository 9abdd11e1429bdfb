"""Sums and ratios that handle empty groups safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles. Return 0 if the denominator is 0 or null; otherwise a null numerator gives null."""
    return F.when(
        denominator != 0, numerator.cast("double") / denominator.cast("double")
    ).otherwise(0.0)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 if ``total`` is 0."""
    return safe_divide(part, total) * 100


def round_half_even(value: Column, digits: int) -> Column:
    """Round a double as NumPy does: scale it, round to the nearest integer with ties to even, and scale back.

    Spark's built-in rounding functions use the decimal string representation instead and differ at 3.125 and 1.015.
    """
    scale = 10**digits
    return F.rint(value * scale) / scale

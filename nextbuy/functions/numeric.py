"""Numeric helpers shared by metrics and scoring."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(margin: Column) -> Column:
    """Convert the log-odds ``margin`` to a probability."""
    return 1 / (1 + F.exp(-margin))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, which stays exact beyond the 53-bit precision of a double."""
    return F.call_function("div", dividend, divisor)


def deterministic_sum(value: Column, decimals: int) -> Column:
    """Sum doubles as decimals so the result doesn't depend on aggregation order."""
    return F.sum(value.cast(f"decimal(38, {decimals})")).cast("double")


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))

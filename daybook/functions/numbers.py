"""Numeric column expressions with explicit null handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return zero_if_null(F.sum(value))


def add_skipping_nulls(left: Column, right: Column) -> Column:
    """Add two partial sums with ``sum`` semantics: the result is null only if both are null."""
    return F.coalesce(left + right, left, right)


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, otherwise 0."""
    return F.when(condition, 1).otherwise(0).cast("bigint")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that is exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor))

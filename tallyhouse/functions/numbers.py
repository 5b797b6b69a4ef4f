"""Null-safe arithmetic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, log1p, signum, try_divide


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def add_ignoring_nulls(left: Column, right: Column) -> Column:
    """Add two values with SQL ``sum`` semantics: skip nulls, and return null if both are null."""
    return coalesce(left + right, left, right)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding. A zero divisor returns null, so one group cannot fail the job."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def signed_log(value: Column | str) -> Column:
    """Apply a signed ``log1p`` transform, defined for zero and negatives. Null is treated as 0."""
    number = zero_if_null(value).cast("double")
    return signum(number) * log1p(F.abs(number))

"""Null-safe arithmetic that defaults to zero, and tolerance-based comparison of amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0.0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0.0))


def sum_counts(count: Column | str) -> Column:
    """Sum partial counts, returning 0 if there are none."""
    return F.coalesce(F.sum(count), F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0.0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def log_scale(value: Column | str) -> Column:
    """Return ln(1 + value), treating null and negative values as 0."""
    return F.log1p(F.greatest(value, F.lit(0.0)))


def amounts_differ(left: Column, right: Column) -> Column:
    """Check whether two amounts differ by more than half a cent; null if either is null."""
    return F.abs(left - right) > 0.005

"""Date arithmetic for trailing windows measured in calendar months.

A window excludes its start date and includes its anchor date. Dates are clamped to the end of the
month, so a three-month window ending on 31 May starts after the last day of February.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DAYS_IN_MONTH = 31


def month_of(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def week_of(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def month_number(date_col: Column | str) -> Column:
    """Return a month index. Subtracting two indexes counts the month boundaries between them."""
    return F.year(date_col) * 12 + F.month(date_col)


def padded_day_number(date_col: Column | str) -> Column:
    """Return a day index with every month padded to 31 days.

    A window of ``m`` months then always spans ``31 * m`` units, even with month-end clamping, so
    it can be expressed as a fixed ``rangeBetween`` frame.
    """
    return month_number(date_col) * MAX_DAYS_IN_MONTH + F.dayofmonth(date_col)


def window_start(anchor: Column, months: Column | int) -> Column:
    """Return the exclusive start date of the window ending on ``anchor``."""
    return F.add_months(anchor, -months)


def in_window(date_col: Column, anchor: Column, months: Column | int) -> Column:
    """Check whether a date is in the trailing window ending on ``anchor``; null for null dates."""
    return (date_col > window_start(anchor, months)) & (date_col <= anchor)


def window_exit_date(date_col: Column, months: int) -> Column:
    """Return the first anchor date after ``date_col`` whose window no longer contains it."""
    shifted = F.add_months(date_col, months)
    return F.when(
        window_start(shifted, months) < date_col, F.date_add(shifted, 1)
    ).otherwise(shifted)

"""Parsers that convert raw strings to typed values, returning null for invalid input.

Spark's casts are too permissive: they accept ``2024`` as a date and ``NaN``, ``1d`` or ``0x1p3``
as numbers. Each parser validates the format first. Leading and trailing spaces are allowed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(?s)\A *+(?!0000)\d{4}-\d\d-\d\d(?:[T ].*)?\z"
_FLAG = r"\A *+[+-]?\d++ *+\z"
# When input is restricted to these characters, the cast succeeds only for valid decimal numbers.
_NUMBER_CHARACTERS = r"\A[-+.eE \d]++\z"


def read_text(text: Column) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return F.when(text != "", text)


def read_date(text: Column) -> Column:
    """Parse a valid yyyy-mm-dd date, ignoring any suffix that starts with ``T`` or a space."""
    return F.when(text.rlike(_DATE), F.ltrim(text).substr(1, 10).try_cast("date"))


def read_flag(text: Column) -> Column:
    """Parse a signed 32-bit integer. Decimals such as ``1.0`` are rejected."""
    return F.when(text.rlike(_FLAG), text.try_cast("int"))


def read_number(text: Column) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    number = F.when(text.rlike(_NUMBER_CHARACTERS), text.try_cast("double"))
    # Modulo infinity preserves finite values and converts overflows such as 1e999 to NaN,
    # which avoids parsing the string twice.
    return F.nanvl(number % math.inf, F.lit(None))

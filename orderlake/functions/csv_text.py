"""Column expressions for parsing raw lines from potentially malformed CSV files.

The regexes use possessive quantifiers to avoid backtracking and recursion on very long lines.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.parsing import read_text

# Comma-delimited, with quotes escaped by doubling and whitespace preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|[^",]*+)'
_WELL_QUOTED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_AND_COMMA = rf"({_QUOTED}|[^,]*+),"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, leaving accented characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def without_byte_order_mark(line: Column) -> Column:
    return F.regexp_replace(line, "\\A\ufeff", "")


def is_non_blank(line: Column) -> Column:
    """Check whether the line contains any character other than a space."""
    return F.trim(line) != ""


def occurrences(line: Column, character: str) -> Column:
    """Count the occurrences of an ASCII ``character`` in the line."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(character)))


def is_well_quoted(line: Column) -> Column:
    """Check that every field either has no quotes or is fully quoted with inner quotes doubled."""
    return line.rlike(_WELL_QUOTED_LINE)


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes and empty fields, including trailing ones."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape inner quotes in a field from :func:`split_fields`."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def field_count(line: Column) -> Column:
    """Count the fields, or return null if quoting is malformed. Unquoted lines skip the regex."""
    return F.when(~line.contains('"'), occurrences(line, ",") + 1).when(
        is_well_quoted(line), F.size(split_fields(line))
    )


def field_values(line: Column) -> Column:
    """Parse a correctly quoted line into an array of values, converting empty fields to null."""
    values = F.transform(split_fields(line), lambda field: read_text(unquote(field)))
    return F.when(line.contains('"'), values).otherwise(
        F.transform(F.split(line, ","), read_text)
    )


def header_names(header: Column) -> Column:
    """Parse a header line into unquoted, ASCII-lowercased column names."""
    return F.transform(split_fields(header), lambda name: ascii_lower(unquote(name)))


def control_totals(fields: Sequence[Column]) -> list[Column]:
    """Return row, null field and character count aggregates for detecting lost or altered data."""
    lengths = [F.length(field) for field in fields]
    null_count = sum(length.isNull().cast("long") for length in lengths)
    char_count = sum(F.zeroifnull(length).cast("long") for length in lengths)
    return [
        F.count("*").alias("row_count"),
        F.sum(null_count).alias("null_fields"),
        F.sum(char_count).alias("char_count"),
    ]

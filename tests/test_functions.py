"""Tests for column expressions, using explicit cases and independent Python implementations."""

from __future__ import annotations

import calendar
import csv
import io
import math
import re
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.functions import csv_text, dates, parsing

few_large_examples = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def apply(spark, column_fn, texts):
    df = spark.range(1).select(
        F.explode(F.lit(texts).cast("array<string>")).alias("text")
    )
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


def months_before(day: date, months: int) -> date:
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


# The malformed values below are synthetic.
PARSING_CASES = {
    parsing.read_date: {
        date(2024, 2, 29): [
            "2024-02-29",
            " 2024-02-29 ",
            "2024-02-29T23:59",
            "2024-02-29 a\nb",
        ],
        None: [
            "",
            "2023-02-29",
            "29/02/2024",
            "2024",
            "2024-2-9",
            "2024-02-29x",
            "2024-02-29\n",
        ],
    },
    parsing.read_flag: {
        1: ["1", " +1 ", "001"],
        -(2**31): ["-2147483648"],
        None: ["", " ", "1.0", "S", "2147483648", "\t1", "1\n", "1 1"],
    },
    parsing.read_number: {
        12.5: ["12.5", " +12.50 ", "1.25E+1", ".125e2"],
        -1.7e308: ["-1.7e308"],
        5.0: ["5."],
        None: [
            "",
            "12,5",
            "$1",
            "NaN",
            "Infinity",
            "1e999",
            "1d",
            "0x1p3",
            "1\n",
            "1 2",
            "e",
            ".",
        ],
    },
}


@pytest.mark.parametrize("reader", PARSING_CASES)
def test_parsers_accept_only_valid_formats(spark, reader):
    expected = {
        text: value for value, texts in PARSING_CASES[reader].items() for text in texts
    }
    assert apply(spark, reader, list(expected)) == list(expected.values())


@few_large_examples
@given(st.lists(st.text("019+-.eE \tdx", max_size=6), min_size=150, max_size=150))
def test_read_number_follows_decimal_grammar(spark, texts):
    def reference_parse(text):
        well_formed = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text)
        return float(text) if well_formed and math.isfinite(float(text)) else None

    assert apply(spark, parsing.read_number, texts) == [
        reference_parse(text) for text in texts
    ]


@few_large_examples
@given(
    st.lists(
        st.lists(st.text('a,"\\ é', max_size=4), min_size=2), min_size=20, max_size=20
    )
)
def test_csv_round_trip_preserves_fields(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()

    def parse(line):
        return F.transform(csv_text.split_fields(line), csv_text.unquote)

    assert apply(spark, parse, lines) == records
    assert all(apply(spark, csv_text.is_well_quoted, lines))


@pytest.mark.parametrize("months", [1, 3, 12])
def test_window_arithmetic_matches_brute_force(spark, months):
    days = [date(2023, 10, 1) + timedelta(offset) for offset in range(620)]

    def build_window_struct(text):
        day = text.cast("date")
        return F.struct(
            dates.window_exit_date(day, months), dates.padded_day_number(day)
        )

    exit_dates, day_numbers = zip(
        *apply(spark, build_window_struct, [str(day) for day in days])
    )
    for day, exit_date, day_number in zip(days, exit_dates, day_numbers):
        assert months_before(exit_date - timedelta(1), months) < day
        assert months_before(exit_date, months) >= day
        window_start = months_before(day, months)
        is_after_start = [other > day_number - 31 * months for other in day_numbers]
        assert is_after_start == [other > window_start for other in days]

"""Helpers for comparing Spark results with DuckDB reference SQL or hand-written expected rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from orderlake.statements import compose_query

TABLES = ("orders_header", "orders_detail", "customers", "products", "landing_lines")

SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "date": "DATE",
    "boolean": "BOOLEAN",
    "array<string>": "VARCHAR[]",
    "array<date>": "DATE[]",
}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each extract in ``folder``."""
    conn = duckdb.connect()
    for table in TABLES:
        path = Path(folder) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return conn


def sql_rows(folder: str, sql: str) -> list[tuple]:
    """Return the rows of ``sql``, which may list library statements in a ``-- needs:`` comment."""
    with connect(folder) as conn:
        return conn.sql(compose_query(sql)).fetchall()


def assert_matches_sql(actual_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of ``sql``, ignoring row order."""
    with connect(folder) as conn:
        expected = conn.sql(sql)
        actual_schema = [(name, SQL_TYPES[dtype]) for name, dtype in actual_df.dtypes]
        assert actual_schema == list(zip(expected.columns, map(str, expected.types)))
        assert_rows(actual_df, expected.fetchall())


def assert_rows(actual_df: DataFrame, expected: list[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating float rounding."""
    actual = sorted((tuple(row) for row in actual_df.collect()), key=_sort_key)
    expected = sorted((tuple(row) for row in expected), key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted

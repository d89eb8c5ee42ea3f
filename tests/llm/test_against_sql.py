"""Check corpus queries that have a SQL equivalent against that SQL run in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from orderlake.llm import queries
from orderlake.statements import load_statement
from tests.comparing import assert_rows


@pytest.mark.parametrize("query", [queries.near_duplicates, queries.benchmark_overlaps])
def test_query_matches_reference_sql(spark, medium, query):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{medium}/{table}.parquet'")
        expected = conn.sql(load_statement(query.__name__))
        result_df = query(spark, medium)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())

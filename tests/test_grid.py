"""Tests for data skipping: lookups on any grid column scan few rows and return every match."""

from __future__ import annotations

from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlake.plans import queries
from orderlake.sources.grid import DATA_FILE, GridTable
from orderlake.statements import load_statement
from tests.comparing import assert_matches_sql, assert_rows

FACT_COLUMNS = ("customer_id", "product_id", "order_date")


def mean_scan_fraction(pdf: pd.DataFrame, column: str) -> float:
    """Return the fraction of rows a lookup scans, averaged over the column's distinct values.

    A lookup scans every file whose min/max range contains the value.
    """
    non_null_pdf = pdf.dropna(subset=column)
    stats = non_null_pdf.groupby(DATA_FILE)[column].agg(["min", "max"])
    row_counts = pdf.groupby(DATA_FILE).size()[stats.index]
    values = non_null_pdf[column].unique()
    rows_scanned = sum(
        row_counts[(stats["min"] <= value) & (value <= stats["max"])].sum()
        for value in values
    )
    return rows_scanned / len(values) / len(pdf)


def test_single_fact_table_skips_files_on_all_three_columns(spark, medium, tmp_path):
    pdf = queries.fact_data_skipping(spark, medium, str(tmp_path)).toPandas()
    assert len(pdf) > 20_000 and pdf[DATA_FILE].nunique() <= 256
    assert all(mean_scan_fraction(pdf, column) < 0.2 for column in FACT_COLUMNS)

    table = GridTable(spark, str(tmp_path), FACT_COLUMNS)
    assert_matches_sql(
        table.read().drop(DATA_FILE), medium, load_statement("fact_order_line")
    )
    for column in FACT_COLUMNS:
        value = pdf[column].dropna().iloc[777]
        matched_df = table.lookup(column, value)
        assert matched_df.count() == (pdf[column] == value).sum()
        assert len(matched_df.inputFiles()) <= 36
    assert table.lookup("order_date", date(1900, 1, 1)).collect() == []


def test_data_skipping_handles_skew_nulls_and_correlated_columns(spark, tmp_path):
    df = spark.range(20_000).selectExpr(
        "id",
        "IF(id % 10 < 9, '5', string(id % 1500)) AS hot",
        "IF(id % 4 = 0, id div 100, NULL) AS sparse",
        "id div 50 AS related",
    )
    table = GridTable(spark, str(tmp_path), df.columns[1:])
    table.overwrite(df)
    pdf = table.read().toPandas()
    assert sorted(pdf["id"]) == list(range(20_000))
    assert all(mean_scan_fraction(pdf, column) < 0.35 for column in table.columns)

    expected = df.where(F.col("sparse").between(30, 70)).collect()
    assert_rows(table.lookup("sparse", 30, up_to=70).drop(DATA_FILE), expected)
    with pytest.raises(ValueError, match="not id"):
        table.lookup("id", 1)


def test_overwrite_replaces_table_and_scales_file_count_with_size(spark, tmp_path):
    table = GridTable(
        spark, str(tmp_path), ["x", "y"], least_slices=2, rows_per_file=100
    )
    with pytest.raises(FileNotFoundError):
        table.read()
    for side, num_files in ((50, 25), (10, 4)):
        table.overwrite(
            spark.range(side**2).selectExpr(f"id div {side} AS x", f"id % {side} AS y")
        )
        assert_rows(
            table.ranges().select("rows"), [(side**2 // num_files,)] * num_files
        )

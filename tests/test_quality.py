"""Tests for data quality invariants: row count reconciliation and raw values in quarantine."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.entities import LINES, ORDERS
from orderlake.quality import accounting, queries
from orderlake.sources.silver import Deliveries
from tests.samples import header


def test_accepted_and_rejected_counts_reconcile_with_raw(spark, awkward):
    deliveries = Deliveries.from_extracts(spark, awkward)
    rejected = dict(
        accounting.rejected_rows(deliveries).groupBy("table_name").count().collect()
    )
    accepted = {
        ORDERS: deliveries.orders.count(),
        LINES: deliveries.sales("line_id").count(),
    }
    for entity, count in accepted.items():
        assert rejected[entity.name] + count == deliveries.raw(entity).count()


def test_quarantine_preserves_raw_values(spark, extracts, tmp_path):
    # The date and amount are intentionally malformed.
    folder = extracts(orders_header=[header("O1", day="31/01/2024", amount="12,50")])
    queries.rejected_rows(spark, folder, str(tmp_path / "quarantine"))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    raw = quarantine_df.where(F.col("reason") == "no_measure").first().raw
    assert set(raw) == set(ORDERS.columns)
    assert (raw["order_date"], raw["order_net_amount"]) == ("31/01/2024", "12,50")

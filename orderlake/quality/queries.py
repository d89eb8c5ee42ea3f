"""Entry points for running data quality reports on a folder of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.quality import accounting, consistency, outliers, values
from orderlake.sources.silver import Deliveries
from orderlake.workspace import new_scratch_path, store


def strict_cast_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find values that cannot be cast and would fail a strict Silver run."""
    return values.unreadable_values(Deliveries.from_extracts(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every raw column of the four entities."""
    return values.column_profile(Deliveries.from_extracts(spark, folder))


def rejected_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine rejected order headers and lines at ``output``, with all their raw fields.

    Returns the stored rows without those fields.
    """
    rejected = accounting.rejected_rows(Deliveries.from_extracts(spark, folder))
    return store(rejected, output or new_scratch_path(spark, "rejected-rows")).drop(
        "raw"
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid, duplicate and kept raw rows per table and file."""
    return accounting.layer_reconciliation(Deliveries.from_extracts(spark, folder))


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose duplicate headers have conflicting values."""
    return consistency.duplicate_conflicts(Deliveries.from_extracts(spark, folder))


def missing_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find referential integrity violations across orders, lines, customers and products."""
    return consistency.missing_references(Deliveries.from_extracts(spark, folder))


def order_amount_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose header total, replicated total and line sum differ."""
    return consistency.order_amount_reconciliation(
        Deliveries.from_extracts(spark, folder)
    )


def channel_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders by channel spelling and flag variants that an exact match misses."""
    return consistency.channel_spellings(Deliveries.from_extracts(spark, folder).orders)


def channel_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate recent orders by order channel and account channel."""
    return consistency.channel_mismatches(Deliveries.from_extracts(spark, folder))


def double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate orders entered under a different ID."""
    return consistency.double_bookings(Deliveries.from_extracts(spark, folder).orders)


def postdated_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders dated after their arrival, which can shift the anchor date into the future."""
    return outliers.postdated_orders(Deliveries.from_extracts(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize arrival delays per order month, to show when a month's figures are reliable."""
    return outliers.late_arrivals(Deliveries.from_extracts(spark, folder))


def daily_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag days with unusually low or high order volume."""
    return outliers.daily_volume_anomalies(
        Deliveries.from_extracts(spark, folder).orders
    )


def unusual_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders far above their customer's median amount, such as data entry errors."""
    return outliers.unusual_orders(Deliveries.from_extracts(spark, folder).orders)

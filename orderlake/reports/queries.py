"""Entry points for running business reports on a folder of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.features.customers import customer_features
from orderlake.plans.dimensions import price_history
from orderlake.reports import activity, bridge, pricing, returns, sales, segments
from orderlake.sources.silver import Deliveries


def daily_sales_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily traditional-channel sales with a moving average and month-to-date total."""
    return sales.daily_sales_calendar(Deliveries.from_extracts(spark, folder).orders)


def category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's recent spend by category."""
    return sales.category_mix(Deliveries.from_extracts(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten best-selling products per category over the last three months."""
    return sales.top_products(Deliveries.from_extracts(spark, folder))


def sales_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Split each category's year-over-year sales change into volume, price, mix and assortment."""
    return bridge.sales_bridge(Deliveries.from_extracts(spark, folder))


def sales_after_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's recent sales net of cancellations and credit notes."""
    return returns.sales_after_returns(Deliveries.from_extracts(spark, folder))


def promo_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare promoted and regular order lines per category."""
    return sales.promo_comparison(Deliveries.from_extracts(spark, folder))


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate order line sales by month, zone and brand, with all subtotals."""
    return sales.sales_rollup(Deliveries.from_extracts(spark, folder))


def list_price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize deviations from the effective list price per product and month."""
    deliveries = Deliveries.from_extracts(spark, folder)
    return pricing.list_price_gaps(deliveries, price_history(deliveries))


def daily_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Count active customers for each calendar day."""
    return activity.daily_active_customers(Deliveries.from_extracts(spark, folder))


def customer_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Count active (new, retained or reactivated) and lapsed customers per month."""
    return activity.customer_lifecycle(Deliveries.from_extracts(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention for each first-order-month cohort."""
    return activity.cohort_retention(Deliveries.from_extracts(spark, folder))


def overdue_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers with no order for over twice their mean interval, for sales follow-up."""
    return activity.overdue_customers(Deliveries.from_extracts(spark, folder))


def replenishment_due(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products each customer is expected to reorder within a week."""
    return activity.replenishment_due(Deliveries.from_extracts(spark, folder))


def activity_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project inactive, occasional and regular customer counts for the next eight quarters."""
    return activity.activity_projection(Deliveries.from_extracts(spark, folder))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment active customers by recency, frequency and monetary (RFM) quintiles."""
    return segments.rfm_segments(
        customer_features(Deliveries.from_extracts(spark, folder))
    )


def customer_abc(spark: SparkSession, folder: str) -> DataFrame:
    """Classify customers as A, B or C by their cumulative share of recent sales."""
    return segments.customer_abc(
        customer_features(Deliveries.from_extracts(spark, folder))
    )


def zone_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count active, lapsed and never-ordered traditional-channel accounts per sales zone."""
    deliveries = Deliveries.from_extracts(spark, folder)
    return segments.zone_coverage(customer_features(deliveries), deliveries.customers)

"""Silver tables computed directly from a folder of extracts, without being persisted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import modelling
from orderlake.sources.silver import Deliveries


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed order headers with a positive net amount, deduplicated to the latest version."""
    return Deliveries.from_extracts(spark, folder).orders


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed order lines with a positive quantity, deduplicated to the latest version."""
    return Deliveries.from_extracts(spark, folder).lines


def fact_order_line(spark: SparkSession, folder: str) -> DataFrame:
    """Return clean orders left joined to their clean lines."""
    return Deliveries.from_extracts(spark, folder).fact


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest delivered version of each customer."""
    return Deliveries.from_extracts(spark, folder).customers


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest delivered version of each product."""
    return Deliveries.from_extracts(spark, folder).products


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per day from the first to the last clean order."""
    return modelling.build_calendar(Deliveries.from_extracts(spark, folder).orders)


def collapse_to_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per clean order with its replicated total, line count and category count."""
    deliveries = Deliveries.from_extracts(spark, folder)
    return modelling.collapse_to_orders(deliveries.orders, deliveries.lines)

"""Individual steps from raw deliveries to Silver, each run on a folder of extracts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.entities import LINES, ORDERS, SOURCE_FILE, Entity
from orderlake.functions import parsing
from orderlake.functions.dates import month_of
from orderlake.operators import cleaning, modelling
from orderlake.operators.joins import union_by_name
from orderlake.sources.silver import Deliveries
from orderlake.workspace import new_scratch_path, replace_table


def delivered_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw order headers with their source files."""
    return Deliveries.from_extracts(spark, folder).records(ORDERS)


def date_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw order date with its parsed date."""
    return _parse_distinct_values(
        Deliveries.from_extracts(spark, folder), parsing.read_date
    )


def flag_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw promotion flag with its parsed integer value."""
    return _parse_distinct_values(
        Deliveries.from_extracts(spark, folder), parsing.read_flag
    )


def measure_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw amount or quantity with its parsed numeric value."""
    return _parse_distinct_values(
        Deliveries.from_extracts(spark, folder), parsing.read_number
    )


def valid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed headers with a positive net amount, before deduplication."""
    return cleaning.get_valid_records(
        Deliveries.from_extracts(spark, folder).records(ORDERS), ORDERS
    )


def valid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed lines with a positive quantity, before deduplication."""
    return cleaning.get_valid_records(
        Deliveries.from_extracts(spark, folder).records(LINES), LINES
    )


def counted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated orders with the number of valid records for each."""
    return _deduplicate_with_count(valid_orders(spark, folder), ORDERS)


def counted_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated lines with the number of valid records for each."""
    return _deduplicate_with_count(valid_lines(spark, folder), LINES)


def joinable_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return clean lines without their source file; the fact table keeps only order lineage."""
    return Deliveries.from_extracts(spark, folder).lines.drop(SOURCE_FILE)


def joined_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines joined to each order. Unmatched orders have a null product and quantity."""
    fact = Deliveries.from_extracts(spark, folder).fact
    return fact.select(*modelling.FACT_KEY, "customer_id", "product_id", "qty_units")


def order_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clean orders with their discount (gross minus net) and its share of gross."""
    discount = F.col("order_gross_amount") - F.col("order_net_amount")
    return Deliveries.from_extracts(spark, folder).orders.withColumns(
        {
            "discount": discount,
            "discount_share": F.try_divide(discount, "order_gross_amount"),
        }
    )


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last order dates, which define the calendar's range."""
    return modelling.date_bounds(Deliveries.from_extracts(spark, folder).orders)


def calendar_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per month with an array of the dates that the calendar covers."""
    calendar = modelling.build_calendar(Deliveries.from_extracts(spark, folder).orders)
    return calendar.groupBy(month_of("date").alias("order_month")).agg(
        F.sequence(F.min("date"), F.max("date")).alias("days")
    )


def exported_orders(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite the ``clean_orders`` table under ``output`` with the clean orders and return it."""
    orders = Deliveries.from_extracts(spark, folder).orders
    return replace_table(
        spark, output or new_scratch_path(spark, "export"), "clean_orders", orders
    )


def _parse_distinct_values(
    deliveries: Deliveries, parser: Callable[[Column], Column]
) -> DataFrame:
    raw_values = union_by_name(
        deliveries.raw(entity).unpivot([], columns, "column_name", "raw_value")
        for entity in (ORDERS, LINES)
        if (
            columns := [
                name for name, reader in entity.readers.items() if reader is parser
            ]
        )
    )
    value_counts = raw_values.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("row_count")
    )
    return value_counts.withColumn("reading", parser(F.col("raw_value")))


def _deduplicate_with_count(df: DataFrame, entity: Entity) -> DataFrame:
    return cleaning.deduplicate_latest(df, entity, F.count("*").alias("copy_count"))

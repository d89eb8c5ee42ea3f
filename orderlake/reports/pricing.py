"""Comparison of order line prices with the list price effective on the order date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.arithmetic import amounts_differ, sum_counts, total
from orderlake.functions.dates import month_of
from orderlake.functions.parsing import read_number
from orderlake.operators.joins import lookup, union_by_name, disable_broadcast
from orderlake.sources.silver import Silver


def list_price_gaps(silver: Silver, prices: DataFrame) -> DataFrame:
    """Return the off-list line count and total price variance per product and month.

    ``price_gap`` is ``units * (unit_price - list_price)``, so it is negative for sales below list
    price. Lines dated before a product's first parseable list price are excluded.

    Args:
        prices: ``product_id``, ``valid_from`` and ``list_price`` of each price version.
    """
    join_keys = ["product_id", "order_date"]
    daily_sales = (
        silver.sales(*join_keys, "unit_price", "qty_units")
        .dropna()
        .groupBy(*join_keys, "unit_price")
        .agg(F.count("*").alias("lines"), F.sum("qty_units").alias("units"))
    )
    # As-of join: union price versions with sales dates and forward-fill the latest version per
    # product. Window partitions have at most one row per date, even for high-volume products.
    price_versions = prices.select(
        "product_id",
        F.col("valid_from").alias("order_date"),
        F.struct(read_number(F.col("list_price")).alias("price")).alias("version"),
    )
    as_of_window = Window.partitionBy("product_id").orderBy("order_date")
    effective_prices = (
        union_by_name([price_versions, daily_sales.select(*join_keys)])
        .groupBy(join_keys)
        .agg(F.max("version").alias("version"))
        .select(
            *join_keys,
            F.last("version", True).over(as_of_window)["price"].alias("list_price"),
        )
    )

    unit_price = F.col("unit_price")
    list_price = F.col("list_price")
    return (
        lookup(daily_sales, disable_broadcast(effective_prices), join_keys, "left")
        .where(list_price.isNotNull())
        .groupBy("product_id", month_of("order_date").alias("order_month"))
        .agg(
            sum_counts("lines").alias("line_count"),
            sum_counts(
                F.when(amounts_differ(unit_price, list_price), F.col("lines"))
            ).alias("off_list_lines"),
            total(F.col("units") * list_price).alias("value_at_list"),
            total(F.col("units") * (unit_price - list_price)).alias("price_gap"),
        )
    )

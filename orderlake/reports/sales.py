"""Sales reports by day, category, product, brand and zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.features.spec import DEFAULT_SPEC, FeatureSpec
from orderlake.functions.arithmetic import sum_counts, total
from orderlake.functions.dates import month_of
from orderlake.operators.joins import lookup
from orderlake.operators.modelling import build_calendar
from orderlake.sources.silver import Silver


def daily_totals(orders: DataFrame) -> DataFrame:
    """Aggregate order count, net sales and promo order count by ``order_date`` and ``canal``."""
    return orders.groupBy("order_date", "canal").agg(
        F.count("*").alias("order_count"),
        F.sum("order_net_amount").alias("net_sales"),
        F.count_if(F.col("flag_promo_pedido") > 0).alias("promo_orders"),
    )


def daily_sales_calendar(
    orders: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return channel sales per calendar day with a 28-day moving average and month-to-date sum."""
    daily_sales = daily_totals(spec.dated_history(orders)).withColumnRenamed(
        "order_date", "date"
    )
    calendar_sales = build_calendar(orders).join(daily_sales, "date", "left").fillna(0)

    # Explode each day into the 28 averages it contributes to, avoiding an unpartitioned window.
    is_current_day = F.col("offset") == 0
    moving_averages = (
        calendar_sales.withColumn("offset", F.explode(F.lit(list(range(28)))))
        .groupBy(F.date_add("date", F.col("offset")).alias("calendar_date"))
        .agg(
            F.max(F.when(is_current_day, F.col("order_count"))).alias("order_count"),
            F.max(F.when(is_current_day, F.col("net_sales"))).alias("net_sales"),
            F.avg("net_sales").alias("avg_28d"),
        )
        .where(F.col("order_count").isNotNull())
    )
    mtd_window = Window.partitionBy(month_of("calendar_date")).orderBy("calendar_date")
    return moving_averages.withColumn(
        "month_to_date", F.sum("net_sales").over(mtd_window)
    )


def category_mix(silver: Silver, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Return each customer's recent purchases by category, with each category's share of spend."""
    group_keys = ("customer_id", "product_category")
    is_recent = spec.is_recent(silver)
    category_sales = (
        silver.sales(
            *group_keys,
            "order_id",
            "qty_units",
            "line_net_amount",
            where=is_recent,
            few=True,
        )
        .groupBy(*group_keys)
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.sum("qty_units").alias("units"),
            total("line_net_amount").alias("net_sales"),
        )
    )
    customer_spend = F.sum("net_sales").over(Window.partitionBy("customer_id"))
    return category_sales.withColumn(
        "share", F.when(customer_spend > 0, F.col("net_sales") / customer_spend)
    )


def top_products(
    silver: Silver, count: int = 10, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the top ``count`` products per category by recent net sales, breaking ties by ID."""
    group_keys = ("product_category", "product_id")
    is_recent = spec.is_recent(silver)
    product_sales = (
        silver.sales(
            *group_keys,
            "customer_id",
            "qty_units",
            "line_net_amount",
            where=is_recent,
            few=True,
        )
        .dropna(subset=["product_id"])
        .groupBy(*group_keys)
        .agg(
            total("line_net_amount").alias("net_sales"),
            F.sum("qty_units").alias("units"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
    )
    rank_window = Window.partitionBy("product_category").orderBy(
        F.round("net_sales", 2).desc(), "product_id"
    )
    top_sellers = product_sales.withColumn(
        "sales_rank", F.row_number().over(rank_window)
    ).where(F.col("sales_rank") <= count)
    product_names = silver.products.select("product_id", "product_name")
    return lookup(top_sellers, product_names, "product_id", "left").select(
        "product_category",
        "sales_rank",
        "product_id",
        "product_name",
        "net_sales",
        "units",
        "customer_count",
    )


def promo_comparison(silver: Silver, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Compare volume, price and discount between promoted and regular lines per category."""
    columns = (
        "qty_units",
        "unit_price",
        "discount_amount",
        "promo_flag",
        "line_net_amount",
    )
    is_promoted = F.zeroifnull("promo_flag") > 0
    promo_metrics = (
        silver.sales("product_category", *columns, where=spec.in_channel())
        .groupBy("product_category", is_promoted.alias("promoted"))
        .agg(
            F.count("*").alias("line_count"),
            F.avg("qty_units").alias("units_per_line"),
            F.avg("unit_price").alias("mean_unit_price"),
            total("line_net_amount").alias("net_sales"),
            total("discount_amount").alias("discount_total"),
        )
    )
    gross_sales = F.col("net_sales") + F.col("discount_total")
    return promo_metrics.withColumn(
        "discount_rate", F.when(gross_sales > 0, F.col("discount_total") / gross_sales)
    )


def sales_rollup(silver: Silver) -> DataFrame:
    """Aggregate order line sales by month, customer zone and product brand, with all subtotals.

    Lines are pre-aggregated to one row per order, with an array of brand totals, before the zone
    is joined. An order has one month and one zone, so distinct order counts are additive across
    those dimensions. In subtotals across brands, an order is counted only under its first brand.
    """
    lines = silver.sales(
        "order_id", "customer_id", "order_date", "product_id", "line_net_amount"
    )
    order_keys = ["order_id", "customer_id", "order_month"]
    orders = (
        lookup(
            lines, silver.products.select("product_id", "brand"), "product_id", "left"
        )
        .withColumn("order_month", month_of("order_date"))
        .groupBy(*order_keys, "brand")
        .agg(
            F.count("*").alias("line_count"),
            total("line_net_amount").alias("net_sales"),
        )
        .groupBy(*order_keys)
        .agg(
            F.collect_list(F.struct("brand", "line_count", "net_sales")).alias("brands")
        )
    )
    dimensions = ["order_month", "sales_zone", "brand"]
    base_aggregates = (
        lookup(
            orders,
            silver.customers.select("customer_id", "sales_zone"),
            "customer_id",
            "left",
        )
        .select(
            "order_month", "sales_zone", F.posexplode("brands").alias("place", "sold")
        )
        .select("*", "sold.*")
        .groupBy(*dimensions)
        .agg(
            sum_counts("line_count").alias("line_count"),
            F.count("*").alias("with_brand"),
            F.count_if(F.col("place") == 0).alias("first_with_brand"),
            total("net_sales").alias("net_sales"),
        )
    )

    grouping_label = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in dimensions)
    )
    order_count = F.when(F.grouping("brand") == 0, sum_counts("with_brand"))
    return (
        base_aggregates.cube(*dimensions)
        .agg(
            F.when(grouping_label == "", "total")
            .otherwise(grouping_label)
            .alias("grouped_by"),
            sum_counts("line_count").alias("line_count"),
            order_count.otherwise(sum_counts("first_with_brand")).alias("order_count"),
            total("net_sales").alias("net_sales"),
        )
        .select("grouped_by", *dimensions, "line_count", "order_count", "net_sales")
    )

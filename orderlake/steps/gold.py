"""Individual steps from Silver to the customer features, each run on a folder of extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.entities import ORDERS
from orderlake.features.customers import (
    Period,
    customer_features,
    header_features,
    mean_gap,
    period_totals,
)
from orderlake.features.orders import previous_order_date
from orderlake.features.spec import DEFAULT_SPEC
from orderlake.functions.arithmetic import ratio, total
from orderlake.functions.dates import window_exit_date, window_start
from orderlake.operators.modelling import build_calendar, date_bounds
from orderlake.sources.silver import Deliveries


def anchor_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the anchor (as-of) date: the latest order date across all channels."""
    return date_bounds(_load_orders(spark, folder)).select(
        F.col("last_date").alias("anchor_date")
    )


def window_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return, for each date, the start of the window anchored on it and its window exit date."""
    date_col = F.col("date")
    return build_calendar(_load_orders(spark, folder)).select(
        date_col,
        window_start(date_col, DEFAULT_SPEC.months).alias("starts_after"),
        window_exit_date(date_col, DEFAULT_SPEC.months).alias("leaves_on"),
    )


def window_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per date in the current window."""
    anchor = F.col("anchor_date")
    dates = F.sequence(F.date_add(window_start(anchor, DEFAULT_SPEC.months), 1), anchor)
    return anchor_date(spark, folder).select(F.explode(dates).alias("date"))


def order_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Select the order columns used by the features."""
    return _load_orders(spark, folder).select(*ORDERS.columns[:5])


def channel_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full order history of the traditional channel."""
    return _load_orders(spark, folder).where(DEFAULT_SPEC.in_channel())


def window_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the traditional channel's orders in the window."""
    silver = Deliveries.from_extracts(spark, folder)
    return silver.orders.where(DEFAULT_SPEC.is_recent(silver))


def order_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order's age in days as of the anchor date."""
    silver = Deliveries.from_extracts(spark, folder)
    age = F.datediff(DEFAULT_SPEC.anchor(silver), "order_date")
    return silver.orders.select("order_id", "order_date", age.alias("age_days"))


def order_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each order by how it contributes to the features."""
    silver = Deliveries.from_extracts(spark, folder)
    role = (
        F.when(DEFAULT_SPEC.is_recent(silver), "window")
        .when(DEFAULT_SPEC.in_dated_history(), "history")
        .when(DEFAULT_SPEC.in_channel(), "undated")
        .otherwise("other_channel")
    )
    return silver.orders.select("order_id", "customer_id", role.alias("role"))


def lifetime_net_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Sum header net amounts per customer across all history and channels."""
    return _aggregate_by_customer(
        spark, folder, F.sum("order_net_amount").alias("net_amount")
    )


def lifetime_buying_days(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct order dates per customer across all history and channels."""
    return _aggregate_by_customer(
        spark, folder, F.count_distinct("order_date").alias("buying_days")
    )


def lifetime_promo_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Count promotional orders per customer across all history and channels."""
    promo_count = F.count_if(F.col("flag_promo_pedido") > 0)
    return _aggregate_by_customer(spark, folder, promo_count.alias("promo_orders"))


def latest_order_anywhere(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's latest order date in any channel; recency uses only one channel."""
    return _aggregate_by_customer(
        spark, folder, F.max("order_date").alias("latest_date")
    )


def averaged_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Average the individual gaps between orders, to cross-check the mean gap feature."""
    gaps = previous_order_date(_load_orders(spark, folder))
    return gaps.groupBy("customer_id").agg(F.avg("gap_days").alias("mean_gap"))


def feature_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders and lines per customer, before ratios or defaults are applied."""
    silver = Deliveries.from_extracts(spark, folder)
    totals = period_totals(silver, [Period(DEFAULT_SPEC.months)], DEFAULT_SPEC)
    return totals.drop("window_months", "steps_back", "anchor")


def header_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Average the window's header amounts per customer, to cross-check :func:`average_ticket`."""
    silver = Deliveries.from_extracts(spark, folder)
    channel_df = silver.orders.where(DEFAULT_SPEC.in_channel())
    history = channel_df.withColumn("recent", DEFAULT_SPEC.is_recent(silver))
    avg_ticket = ratio(
        total(F.when(F.col("recent"), F.col("order_net_amount"))), F.count_if("recent")
    )
    return history.groupBy("customer_id").agg(avg_ticket.alias("header_ticket"))


def defaulted_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Flag mean gaps that default to zero because the customer has fewer than two dated orders."""
    gaps = feature_totals(spark, folder).select(
        "customer_id", mean_gap().alias("mean_gap")
    )
    flagged_df = gaps.withColumn("filled", F.col("mean_gap").isNull())
    return flagged_df.fillna({"mean_gap": DEFAULT_SPEC.undefined_gap})


def sales_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's sales in the window, counting each order's repeated total once."""
    return _select_feature(spark, folder, "ventas_total_3m")


def order_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's order count in the window."""
    return _select_feature(spark, folder, "frecuencia_pedidos_3m")


def average_ticket(spark: SparkSession, folder: str) -> DataFrame:
    """Return average sales per order in the window. Orders without lines lower the average."""
    return _select_feature(spark, folder, "ticket_promedio_3m")


def promo_order_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraction of each customer's orders in the window that had a promotion."""
    return _select_feature(spark, folder, "porcentaje_pedidos_promo_3m")


def last_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's latest order date in the channel."""
    return _select_feature(spark, folder, "last_order_date")


def recency_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days from each customer's latest order in the channel to the anchor date."""
    return _select_feature(spark, folder, "recencia_dias")


def mean_days_between_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean days between consecutive orders over the channel's full history."""
    return _select_feature(spark, folder, "dias_promedio_entre_pedidos")


def category_variety(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's distinct category count across order lines in the window."""
    return _select_feature(spark, folder, "variedad_categorias_3m")


def _load_orders(spark: SparkSession, folder: str) -> DataFrame:
    return Deliveries.from_extracts(spark, folder).orders


def _aggregate_by_customer(
    spark: SparkSession, folder: str, agg_expr: Column
) -> DataFrame:
    return _load_orders(spark, folder).groupBy("customer_id").agg(agg_expr)


def _select_feature(spark: SparkSession, folder: str, name: str) -> DataFrame:
    silver = Deliveries.from_extracts(spark, folder)
    header_features_df = header_features(silver)
    features = (
        header_features_df
        if name in header_features_df.columns
        else customer_features(silver)
    )
    return features.select("customer_id", name)

"""Outlier detection for late-arriving orders, order amounts and daily order volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.entities import DELIVERED_AT, ORDERS, SOURCE_FILE
from orderlake.functions.arithmetic import sum_counts, total
from orderlake.functions.dates import month_of
from orderlake.operators.joins import lookup, disable_broadcast
from orderlake.operators.modelling import build_calendar
from orderlake.operators.ranking import contains_quantile, value_ranks
from orderlake.sources.silver import Deliveries
from orderlake.workspace import materialize


def late_arrivals(deliveries: Deliveries, grace_days: int = 7) -> DataFrame:
    """Summarize the delay between order date and first arrival, per order month.

    Any order header counts as an arrival, valid or not. The exact median is computed from a
    histogram of the delays, whose size is bounded by the date range.
    """
    first_seen = (
        deliveries.raw(ORDERS)
        .groupBy("order_id")
        .agg(F.min(DELIVERED_AT).cast("date").alias("first_seen"))
    )
    histogram = (
        deliveries.orders.where(F.col("order_date").isNotNull())
        .join(disable_broadcast(first_seen), "order_id")
        .groupBy(
            month_of("order_date").alias("order_month"),
            F.datediff("first_seen", "order_date").alias("delay"),
        )
        .agg(F.count("*").alias("orders"), F.sum("order_net_amount").alias("amount"))
    )
    is_late = F.col("delay") > grace_days
    return histogram.groupBy("order_month").agg(
        sum_counts("orders").alias("order_count"),
        sum_counts(F.when(is_late, F.col("orders"))).alias("late_count"),
        total(F.when(is_late, F.col("amount"))).alias("late_amount"),
        F.percentile("delay", 0.5, F.col("orders")).alias("median_delay"),
        F.max("delay").alias("max_delay"),
    )


def postdated_orders(deliveries: Deliveries) -> DataFrame:
    """Find cleaned orders dated after the arrival date of the retained record's source file.

    The anchor is the latest order date, so one postdated order can shift the feature window for
    all customers; ``sets_anchor`` flags the orders that do.
    """
    arrival_dates = (
        deliveries.raw(ORDERS)
        .groupBy(SOURCE_FILE)
        .agg(F.max(DELIVERED_AT).cast("date").alias("delivered_on"))
    )
    return (
        lookup(deliveries.orders, arrival_dates, SOURCE_FILE)
        .where(F.col("order_date") > F.col("delivered_on"))
        .select(
            "order_id",
            "order_date",
            SOURCE_FILE,
            "delivered_on",
            (F.col("order_date") == deliveries.latest_date).alias("sets_anchor"),
        )
    )


def daily_volume_anomalies(
    orders: DataFrame, weeks: int = 8, factor: float = 2.0
) -> DataFrame:
    """Compare daily order counts with the same weekday's median over the preceding ``weeks``.

    A day that deviates by more than ``factor`` times is flagged ``low`` or ``high``, which suggests
    a missing or duplicate delivery.
    """
    daily_counts = orders.groupBy(F.col("order_date").alias("calendar_date")).agg(
        F.count("*").alias("order_count")
    )
    filled_counts = (
        build_calendar(orders, "calendar_date")
        .join(daily_counts, "calendar_date", "left")
        .fillna(0)
    )
    weekday_window = Window.partitionBy(F.dayofweek("calendar_date")).orderBy(
        "calendar_date"
    )
    prior_counts = F.sort_array(
        F.collect_list("order_count").over(weekday_window.rowsBetween(-weeks, -1))
    )

    count = F.col("order_count")
    sorted_counts = F.col("earlier")
    baseline = (sorted_counts[(weeks - 1) // 2] + sorted_counts[weeks // 2]) / 2
    status = (
        F.when(count * factor < baseline, "low")
        .when(count > baseline * factor, "high")
        .otherwise("normal")
    )
    return (
        filled_counts.withColumn("earlier", prior_counts)
        .where(F.size(sorted_counts) == weeks)
        .select(
            "calendar_date", count, baseline.alias("baseline"), status.alias("status")
        )
    )


def unusual_orders(
    orders: DataFrame, factor: float = 8.0, min_orders: int = 5
) -> DataFrame:
    """Find orders above ``factor`` times their customer's exact lower median amount."""
    amount = F.col("order_net_amount")
    customer_orders = materialize(
        orders.select("order_id", "customer_id", amount).where(
            F.col("customer_id").isNotNull()
        )
    )
    # The minimum is a lower bound on the median, so most customers can be pruned before sorting.
    may_have_outlier = (F.count("*") >= min_orders) & (
        F.max(amount) > factor * F.min(amount)
    )
    candidates = (
        customer_orders.groupBy("customer_id")
        .agg(may_have_outlier.alias("suspect"))
        .where("suspect")
    )
    candidate_orders = lookup(customer_orders, candidates, "customer_id", "semi")
    medians = materialize(
        value_ranks(candidate_orders, "order_net_amount", ["customer_id"])
        .where(contains_quantile(1, 2))
        .select("customer_id", amount.alias("usual_amount"))
    )
    return (
        lookup(customer_orders, medians, "customer_id")
        .where(amount > factor * F.col("usual_amount"))
        .withColumn("ratio", amount / F.col("usual_amount"))
    )

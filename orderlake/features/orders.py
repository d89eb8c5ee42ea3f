"""Point-in-time features describing the customer's purchase history before each order.

Window functions run on one row per customer and day, so partition size is bounded by the number
of days regardless of a customer's order volume. The result is then joined back to the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.features.spec import DEFAULT_SPEC, FeatureSpec
from orderlake.functions.arithmetic import total
from orderlake.functions.dates import MAX_DAYS_IN_MONTH, padded_day_number
from orderlake.operators.joins import lookup, union_by_name, disable_broadcast
from orderlake.sources.silver import Silver

_CUSTOMER_DAY = ["customer_id", "order_date"]


def previous_order_date(
    orders_df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the channel's orders with the customer's previous order date and the gap in days.

    Same-day orders are sequenced by id. Orders with a null date are excluded from the sequence.
    """
    history_df = orders_df.where(spec.in_channel()).select("order_id", *_CUSTOMER_DAY)
    date_window = Window.partitionBy("customer_id").orderBy("order_date")
    # Only the first order of each day needs an earlier date, so its unique id is the join key.
    first_orders_df = (
        history_df.where(F.col("order_date").isNotNull())
        .groupBy(_CUSTOMER_DAY)
        # Wrap the id in a struct so that min() sorts nulls first instead of ignoring them.
        .agg(F.min(F.struct("order_id")).alias("first"))
        .select(
            "first.order_id",
            F.lit(True).alias("opens_day"),
            F.lag("order_date").over(date_window).alias("previous_day"),
        )
    )
    prev_date = F.when(F.col("opens_day"), F.col("previous_day")).otherwise(
        F.col("order_date")
    )
    return lookup(
        history_df,
        disable_broadcast(first_orders_df),
        "order_id",
        "left",
        null_matches=True,
    ).select(
        *history_df.columns,
        prev_date.alias("prev_order_date"),
        F.datediff("order_date", prev_date).alias("gap_days"),
    )


def buying_days(silver: Silver, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Aggregate the channel's orders, sales and promo orders by non-null customer id and day."""
    amounts_df = (
        silver.sales(
            "order_id", *_CUSTOMER_DAY, spec.amount, where=spec.in_dated_history()
        )
        .groupBy("order_id", *_CUSTOMER_DAY)
        .agg(F.max(spec.amount).alias("amount"))
        .drop("order_id")
    )
    return (
        union_by_name([counted_orders(silver.orders, spec), amounts_df])
        .dropna(subset=["customer_id"])
        .groupBy(_CUSTOMER_DAY)
        .agg(
            F.count("order_id").alias("orders"),
            total("amount").alias("sales"),
            F.count_if(F.col("flag_promo_pedido") > 0).alias("promo_orders"),
        )
    )


def counted_orders(orders_df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the channel's orders that count as activity: id, customer and date are non-null."""
    return spec.dated_history(orders_df).dropna(subset=["order_id", "customer_id"])


def features_at_order(silver: Silver, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the channel's orders with trailing customer features, excluding the order date."""
    date_window = Window.partitionBy("customer_id").orderBy(
        padded_day_number("order_date")
    )
    trailing_window = date_window.rangeBetween(1 - MAX_DAYS_IN_MONTH * spec.months, -1)
    features_df = buying_days(silver, spec).select(
        *_CUSTOMER_DAY,
        *(
            F.zeroifnull(F.sum(name).over(trailing_window)).alias(f"prior_{name}")
            for name in ("orders", "sales", "promo_orders")
        ),
        F.datediff("order_date", F.lag("order_date").over(date_window)).alias(
            "days_since_previous"
        ),
    )
    orders_df = counted_orders(silver.orders, spec).select("order_id", *_CUSTOMER_DAY)
    return lookup(orders_df, disable_broadcast(features_df), _CUSTOMER_DAY, "left")

"""The Silver star schema: the order-line fact table, its order-level rollup and date dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.entities import LINES, LOAD_TIME, SOURCE_FILE
from orderlake.functions.arithmetic import sum_counts
from orderlake.operators.cleaning import deduplicate_latest
from orderlake.operators.joins import lookup, union_by_name, disable_broadcast

FACT_KEY = ("order_id", "line_id")
HOT_LINES = 100_000

_ORDER_BUCKETS = 4096


def build_fact(
    orders: DataFrame, valid_lines: DataFrame, handle_skew: bool = True
) -> DataFrame:
    """Left join clean orders to the latest version of each of their valid lines.

    Orphan lines are dropped, and lineage columns come from the order. The join is written as a
    union of matched and unmatched rows because Spark can split a skewed key only on the preserved
    side of an outer join, and here the skew is on the other side. Both branches reuse the shuffle
    that deduplicates the lines.

    Args:
        handle_skew: whether an order may have too many lines for one task. If false, a single
            shuffle of the lines serves both deduplication and join. Affects only the query plan.

    Raises:
        ValueError: if orders and lines share a column other than the key and lineage.
    """
    partition_col = None if handle_skew else "order_id"
    input_lines = (
        valid_lines if handle_skew else valid_lines.dropna(subset=["order_id"])
    )
    lines = deduplicate_latest(
        input_lines.drop(LOAD_TIME), LINES, dealt_by=partition_col
    ).drop(SOURCE_FILE)
    order_cols = {name.lower() for name in orders.columns} - {"order_id"}
    conflicting_cols = [name for name in lines.columns if name.lower() in order_cols]
    if conflicting_cols:
        raise ValueError(
            f"Orders and lines both have the column(s): {', '.join(conflicting_cols)}"
        )
    if not handle_skew:
        lines = disable_broadcast(lines.withColumnRenamed("order_id", "_order"))
        return orders.join(lines, F.col("order_id") == F.col("_order"), "left").drop(
            "_order"
        )
    line_order_ids = disable_broadcast(lines.select("order_id").distinct())
    return union_by_name(
        [
            lookup(orders, line_order_ids, "order_id", "anti"),
            join_lines_to_orders(lines, orders),
        ]
    )


def has_skewed_orders(lines: DataFrame) -> bool:
    """Return whether partitioning by order puts a task over ``HOT_LINES`` rows above the mean.

    Only the ids are read, and they are counted in hash buckets, so the shuffle is minimal.
    """
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(_ORDER_BUCKETS))
    bucket_counts = lines.where(F.col("order_id") != "").groupBy(bucket).count()
    (excess,) = bucket_counts.agg(
        F.max("count") - F.sum("count") / _ORDER_BUCKETS
    ).first()
    return (excess or 0) > HOT_LINES


def join_lines_to_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join lines to their orders on ``order_id``."""
    return lookup(lines, disable_broadcast(orders), "order_id")


def collapse_to_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate to one row per order, so the total replicated on its lines is counted once.

    ``order_amount`` is the maximum replicated total, or null for an order without one.
    """
    per_category = lines.groupBy("order_id", "product_category").agg(
        F.max("order_net_amount_replicated").alias("order_amount"),
        F.count("*").alias("line_count"),
    )
    headers = orders.select(
        "order_id", "customer_id", "order_date", "canal", "flag_promo_pedido"
    )
    per_order = per_category.groupBy("order_id").agg(
        F.max("order_amount").alias("order_amount"),
        sum_counts("line_count").alias("line_count"),
        F.count("product_category").alias("category_count"),
    )
    joined = headers.join(disable_broadcast(per_order), "order_id", "left")
    return joined.fillna(0, ["line_count", "category_count"])


def date_bounds(orders: DataFrame) -> DataFrame:
    """Return one row with the orders' ``first_date`` and ``last_date``, null if none has a date."""
    return orders.agg(
        F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date")
    )


def build_calendar(orders: DataFrame, name: str = "date") -> DataFrame:
    """Build a date spine from the first to the last order, including days without orders."""
    day = F.explode(F.sequence("first_date", "last_date")).alias(name)
    # The dates are exploded from a single row, and would otherwise stay in one partition.
    return date_bounds(orders).select(day).repartition(name)

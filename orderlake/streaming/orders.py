"""Streaming tables derived only from order headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.entities import DELIVERED_AT, ORDERS
from orderlake.features.spec import DEFAULT_SPEC, FeatureSpec
from orderlake.functions.dates import month_of, window_start
from orderlake.operators.cleaning import deduplicate_latest, get_valid_records
from orderlake.reports.sales import daily_totals
from orderlake.sources.partitioned import PartitionedTable
from orderlake.sources.patched import PatchedTable
from orderlake.sources.versioned import KeyedTable
from orderlake.streaming.base import LiveTable


class LiveOrders(LiveTable):
    """Deduplicated clean orders, with each order's number of valid headers in ``copy_count``.

    Streaming state holds each order's latest record and count, and emits them whenever a header
    arrives. They overwrite the stored row, so a replay cannot double-count. The state also tracks
    every month the order has been dated in, so a batch reads only those partitions.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.orders = PatchedTable.by_order_month(spark, f"{root}/clean_orders")

    def changes(self, headers: DataFrame) -> DataFrame:
        valid_df = get_valid_records(headers.drop(DELIVERED_AT), ORDERS)
        # Wrap the month in a struct because collect_set drops nulls.
        months = F.collect_set(F.struct(month_of("order_date").alias("month"))).alias(
            "months"
        )
        return deduplicate_latest(
            valid_df, ORDERS, F.count("*").alias("copy_count"), months
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store(self.staged(batch_df))

    def store(self, updates: DataFrame) -> list:
        """Upsert ``updates`` into the orders table and return the affected month partitions."""
        key_partitions = updates.select(
            *ORDERS.key, F.explode("months.month").alias(self.orders.column)
        )
        return self.orders.upsert(updates.drop("months"), key_partitions)

    def read(self) -> DataFrame:
        return self.orders.read()


class LiveDailySales(LiveOrders):
    """Orders, net sales and promotional orders per day and channel, counting each order once.

    The months affected by a batch are recomputed from the clean orders. This removes a corrected
    order from its old day and channel, and avoids accumulating rounding error from applying deltas.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.days = PartitionedTable.by_order_month(spark, f"{root}/daily_sales")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        months = self.store(self.staged(batch_df))
        self.days.replace(months, daily_totals(self.orders.read(months)))

    def read(self) -> DataFrame:
        return self.days.read()


class LiveActivitySpells(LiveTable):
    """Each customer's spells (periods of continuous activity) in the channel, including open ones.

    The state is the set of a customer's order dates, so its size is bounded by the calendar. Spells
    are recomputed whenever a date is added, so a late-arriving date can merge two of them. Every
    valid header counts: a correction adds its date without retracting the previous one.
    """

    def __init__(
        self, spark: SparkSession, root: str, spec: FeatureSpec = DEFAULT_SPEC
    ):
        super().__init__(spark, root)
        self.spec = spec
        self.spells = KeyedTable(spark, f"{root}/spells", ["customer_id"])

    def changes(self, headers: DataFrame) -> DataFrame:
        return (
            self.spec.dated_history(get_valid_records(headers, ORDERS))
            .dropna(subset=["customer_id"])
            .groupBy("customer_id")
            .agg(F.collect_set("order_date").alias("days"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        order_dates = batch_df.select("customer_id", F.explode("days").alias("day"))
        self.spells.upsert(self.staged(activity_spells(order_dates, self.spec.months)))

    def read(self) -> DataFrame:
        return self.spells.read()


def activity_spells(order_dates: DataFrame, months: int) -> DataFrame:
    """Sessionize each customer's distinct order dates, splitting on gaps of at least ``months``."""
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    has_lapsed = F.lag("day").over(customer_window) <= window_start(
        F.col("day"), months
    )
    return (
        order_dates.withColumn("lapsed", has_lapsed)
        .withColumn("spell", F.count_if("lapsed").over(customer_window))
        .groupBy("customer_id", "spell")
        .agg(
            F.min("day").alias("spell_start"),
            F.max("day").alias("spell_end"),
            F.count("*").alias("buying_days"),
        )
        .drop("spell")
    )

"""Streaming data quality monitors for missing and invalid order lines."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.entities import DELIVERED_AT, LINES, ORDERS, PRODUCTS, Entity
from orderlake.functions.arithmetic import sum_counts
from orderlake.functions.dates import month_of, week_of
from orderlake.operators.cleaning import is_unreadable, is_valid, cast_columns
from orderlake.operators.joins import lookup, union_by_name
from orderlake.sources.partitioned import PartitionedTable
from orderlake.sources.versioned import VersionedTable
from orderlake.streaming.base import LiveTable


class MissingLineAlerts(LiveTable):
    """One alert for each order with no valid line within ``grace`` of its first valid header.

    Such an order counts towards frequency but adds no sales. The clock is event time (the latest
    ``delivered_at`` seen), and rows must arrive in that order. Streaming state tracks when each
    order's first header and line arrived; only pending orders are rechecked every batch.

    An alert whose deadline equals the clock is deferred to the next batch, since a line with that
    timestamp may still arrive. Use ``catch_up(..., final=True)`` to emit it immediately.
    """

    def __init__(
        self, spark: SparkSession, root: str, grace: timedelta = timedelta(days=14)
    ):
        super().__init__(spark, root)
        self.grace = grace
        self.waiting = VersionedTable(spark, f"{root}/waiting")
        self.alerts = PartitionedTable(
            spark, f"{root}/alerts", "header_month", lambda: month_of("header_day")
        )

    def changes(self, headers: DataFrame, lines: DataFrame) -> DataFrame:
        def get_arrivals(raw_df: DataFrame, entity: Entity, alias: str) -> DataFrame:
            valid_at = F.when(is_valid(entity), F.col(DELIVERED_AT))
            return cast_columns(raw_df, entity).select(
                "order_id", DELIVERED_AT, valid_at.alias(alias)
            )

        return (
            union_by_name(
                [
                    get_arrivals(headers, ORDERS, "header_at"),
                    get_arrivals(lines, LINES, "line_at"),
                ]
            )
            .groupBy("order_id")
            .agg(
                F.min("header_at").alias("header_at"),
                F.min("line_at").alias("line_at"),
                F.max(DELIVERED_AT).alias("clock"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = self.staged(batch_df)
        previous_state = self.waiting.before(batch_id)
        is_late_or_missing = F.coalesce(
            F.col("line_at") > self._deadline(), F.lit(True)
        )
        new_pending_df = updates.dropna(subset=["order_id", "header_at"]).where(
            is_late_or_missing
        )
        # Deadlines before the previous batch's clock have already triggered alerts.
        unexpired_dfs = (
            df.where(self._deadline() >= F.col("clock")) for df in previous_state
        )
        unchanged_dfs = (
            lookup(df, updates, "order_id", "anti") for df in unexpired_dfs
        )
        pending_df = union_by_name([new_pending_df, *unchanged_dfs])
        # Store the clock in its own row so that it persists even when no orders are pending.
        clock = union_by_name([updates, *previous_state]).agg(
            F.max("clock").alias("clock")
        )
        pending_df = union_by_name(
            [pending_df.withColumn("clock", clock.scalar()), clock]
        )
        self._raise(
            self.waiting.commit(pending_df, batch_id), self._deadline() < F.col("clock")
        )

    def settle(self) -> None:
        """Alert on deadlines equal to the clock too, once all rows with that timestamp arrived."""
        if self.waiting.latest_version() >= 0:
            self._raise(self.waiting.read(), self._deadline() <= F.col("clock"))

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _deadline(self) -> Column:
        return F.col("header_at") + F.lit(self.grace)

    def _raise(self, pending_df: DataFrame, is_due: Column) -> None:
        """Upsert the due alerts by order id, so raising an alert is idempotent."""
        header_day = F.col("header_at").cast("date").alias("header_day")
        alerts = pending_df.where(is_due).select("order_id", header_day)
        months = self.alerts.partitions_of(alerts)
        self.alerts.replace(months, self.alerts.merged(alerts, ["order_id"], months))


class LineQualityMonitor(LiveTable):
    """Counts of raw lines that are invalid, unparseable or for unknown products, by delivery week.

    Args:
        products: raw or clean product rows that define the known product ids.
    """

    _COUNTS = ("row_count", "invalid_rows", "unreadable_rows", "unknown_product_rows")

    def __init__(self, spark: SparkSession, root: str, products: DataFrame):
        super().__init__(spark, root)
        product_ids = cast_columns(products.select("product_id"), PRODUCTS).distinct()
        self.known = product_ids.withColumn("known", F.lit(True))
        self.weeks = VersionedTable(spark, f"{root}/weeks")

    def changes(self, lines: DataFrame) -> DataFrame:
        has_parse_error = reduce(
            or_, (is_unreadable(LINES, name) for name in LINES.readers)
        )
        return cast_columns(
            lines.withColumn("unreadable", has_parse_error), LINES
        ).select(
            week_of(F.col(DELIVERED_AT).cast("date")).alias("week_start"),
            "product_id",
            "unreadable",
            is_valid(LINES).alias("valid"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate to avoid join skew: even a hot product key has only one row per week.
        product_counts = batch_df.groupBy("week_start", "product_id").agg(
            F.count("*").alias("row_count"),
            F.count_if(~F.col("valid")).alias("invalid_rows"),
            F.count_if("unreadable").alias("unreadable_rows"),
        )
        joined_df = lookup(product_counts, self.known, "product_id", "left").withColumn(
            "unknown_product_rows", F.when(F.col("known").isNull(), F.col("row_count"))
        )
        weekly_counts = (
            union_by_name([joined_df, *self.weeks.before(batch_id)])
            .groupBy("week_start")
            .agg(*(sum_counts(name).alias(name) for name in self._COUNTS))
        )
        self.weeks.commit(weekly_counts, batch_id)

    def read(self) -> DataFrame:
        return self.weeks.read()

"""Slowly changing dimensions: in-place upserts (SCD Type 1) and attribute history (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.entities import CUSTOMERS, DELIVERED_AT, PRODUCTS, Entity
from orderlake.operators.cleaning import (
    get_dedup_columns,
    deduplicate_latest,
    dedup_ordering,
    cast_columns,
)
from orderlake.operators.joins import lookup
from orderlake.sources.silver import Deliveries
from orderlake.sources.versioned import KeyedTable
from orderlake.workspace import ScratchSpace

TRACKED_CUSTOMER_COLUMNS = ("canal", "sales_zone")


class DimensionStore:
    """A dimension table at ``path`` with one row per key of ``entity``.

    A merge writes only the changed rows. Once the accumulated changes exceed ``change_share`` of
    the table, they are compacted into it.
    """

    def __init__(
        self, spark: SparkSession, path: str, entity: Entity, change_share: float = 0.1
    ):
        self.entity = entity
        self.table = KeyedTable(spark, path, entity.key, change_share)

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, batch: Deliveries) -> None:
        """Upsert ``batch``: insert new keys and update those for which it has a newer record."""
        key_cols = self.entity.key
        incoming_df = batch.clean(self.entity)
        if not self.table.exists():
            self.table.upsert(incoming_df)
            return
        ordering = dedup_ordering(self.entity, incoming_df.columns)
        existing_df = lookup(
            self.read(),
            incoming_df.select(*key_cols),
            key_cols,
            "semi",
            null_matches=True,
        )
        existing_versions = existing_df.select(*key_cols, ordering.alias("_rival"))
        with ScratchSpace(incoming_df.sparkSession) as scratch:
            changes_df, change_count = scratch.keep_counted(
                lookup(
                    incoming_df, existing_versions, key_cols, "left", null_matches=True
                )
                .where(F.col("_rival").isNull() | (ordering > F.col("_rival")))
                .drop("_rival")
            )
            if change_count:
                self.table.upsert(changes_df)


def attribute_history(
    deliveries: Deliveries, entity: Entity, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build the SCD Type 2 history of ``tracked_cols`` for each non-null key.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).
    """
    return build_scd2_versions(
        get_latest_per_day(deliveries, entity, tracked_cols), entity, tracked_cols
    )


def get_latest_per_day(
    deliveries: Deliveries, entity: Entity, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record per non-null key and delivery day, which bounds the rows per key."""
    typed_df = cast_columns(deliveries.raw(entity), entity).select(
        *get_dedup_columns(entity, tracked_cols),
        F.col(DELIVERED_AT).cast("date").alias("valid_from"),
    )
    return deduplicate_latest(
        typed_df.dropna(subset=list(entity.key)), entity, per=["valid_from"]
    )


def build_scd2_versions(
    daily_df: DataFrame, entity: Entity, tracked_cols: Sequence[str]
) -> DataFrame:
    """Keep the :func:`get_latest_per_day` rows that change ``tracked_cols``; add validity dates."""
    key_window = Window.partitionBy(*entity.key).orderBy("valid_from")
    tracked_values = F.struct(*tracked_cols)
    return (
        daily_df.withColumn(
            "changed",
            ~tracked_values.eqNullSafe(F.lag(tracked_values).over(key_window)),
        )
        .where("changed")
        .withColumn("valid_to", F.lead("valid_from").over(key_window))
        .select(
            *entity.key,
            "valid_from",
            "valid_to",
            *tracked_cols,
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def customer_history(deliveries: Deliveries) -> DataFrame:
    """Return the history of each customer's channel and sales zone."""
    return attribute_history(deliveries, CUSTOMERS, TRACKED_CUSTOMER_COLUMNS)


def price_history(deliveries: Deliveries) -> DataFrame:
    """Return the history of each product's list price, kept as the source string."""
    return attribute_history(deliveries, PRODUCTS, ["list_price"])

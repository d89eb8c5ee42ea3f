"""Link orders by surrogate key to their customer's channel and zone as of the order date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.entities import CUSTOMERS, ORDERS, SOURCE_FILE
from orderlake.operators.cleaning import deduplicate_latest
from orderlake.operators.joins import lookup, union_by_name
from orderlake.plans.dimensions import (
    TRACKED_CUSTOMER_COLUMNS,
    get_latest_per_day,
    build_scd2_versions,
)
from orderlake.sources.keys import KeyRegistry
from orderlake.sources.silver import Deliveries
from orderlake.sources.versioned import KeyedTable
from orderlake.workspace import ScratchSpace

CUSTOMER_KEY = "customer_key"
UNKNOWN_CUSTOMER = 0


class KeyedOrders:
    """An order fact table and SCD Type 2 customer dimension, stored under ``root``.

    Each version holds a customer's channel and zone from ``valid_from`` onward. Its surrogate key
    is stable, while its ``valid_to`` may change. Key 0 is the unknown member, used for customers
    with no version.

    Batches may be incremental or cumulative, and may arrive out of order. A load upserts the
    versions of the customers in the batch, and the orders whose values or key have changed.
    Keys are committed before versions and versions before orders, so a batch can be replayed after
    any failure. The tables do not support concurrent writers.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        natural_key = [*CUSTOMERS.key, "valid_from", *TRACKED_CUSTOMER_COLUMNS]
        self.keys = KeyRegistry(
            spark, f"{root}/customer_keys", natural_key, CUSTOMER_KEY
        )
        self.days = KeyedTable(spark, f"{root}/customer_days", CUSTOMERS.key)
        self.versions = KeyedTable(spark, f"{root}/dim_customer_version", CUSTOMERS.key)
        self.orders = KeyedTable(spark, f"{root}/fact_order", ORDERS.key)

    def load(self, batch: Deliveries) -> None:
        """Load raw customers and order headers, and assign a customer key to affected orders."""
        with ScratchSpace(self.spark) as scratch:
            customer_ids = self._load_versions(batch, scratch)
            self._load_orders(batch, customer_ids, scratch)

    def read(self) -> DataFrame:
        """Read orders with their version's ``valid_from``, ``account_canal`` and ``sales_zone``."""
        versions = self.versions.read().select(
            CUSTOMER_KEY,
            "valid_from",
            F.col("canal").alias("account_canal"),
            "sales_zone",
        )
        return lookup(self.orders.read(), versions, CUSTOMER_KEY, "left")

    def _load_versions(self, batch: Deliveries, scratch: ScratchSpace) -> DataFrame:
        """Upsert customer versions and return the distinct customer IDs in ``batch``.

        All daily snapshots are retained, since late-arriving data can turn a previously unchanged
        snapshot into a new version.
        """
        snapshots = get_latest_per_day(batch, CUSTOMERS, TRACKED_CUSTOMER_COLUMNS)
        if self.days.exists():
            existing = lookup(
                self.days.read(), snapshots.select("customer_id"), "customer_id", "semi"
            )
            snapshots = deduplicate_latest(
                union_by_name([existing, snapshots]), CUSTOMERS, per=["valid_from"]
            )
        snapshots = scratch.keep(snapshots)
        self.days.upsert(snapshots)

        versions = self.keys.assign(
            build_scd2_versions(snapshots, CUSTOMERS, TRACKED_CUSTOMER_COLUMNS)
        )
        unknown_member = self.spark.range(
            UNKNOWN_CUSTOMER, UNKNOWN_CUSTOMER + 1, numPartitions=1
        )
        self.versions.upsert(
            union_by_name([versions, unknown_member.toDF(CUSTOMER_KEY)])
        )
        return snapshots.select("customer_id").distinct()

    def _load_orders(
        self, batch: Deliveries, customer_ids: DataFrame, scratch: ScratchSpace
    ) -> None:
        columns = [*ORDERS.columns, SOURCE_FILE]
        versions = self.versions.read()
        incoming = batch.orders.select(columns)
        if not self.orders.exists():
            self.orders.upsert(assign_customer_keys(incoming, versions))
            return

        existing = self.orders.read()
        matched = lookup(
            existing, incoming.select("order_id"), "order_id", "semi", null_matches=True
        )
        affected = scratch.keep(
            matched.union(lookup(existing, customer_ids, "customer_id", "semi"))
        )
        merged = deduplicate_latest(affected.select(columns).union(incoming), ORDERS)
        merged = assign_customer_keys(merged, versions)
        changes, change_count = scratch.keep_counted(
            lookup(merged, affected, merged.columns, "anti", null_matches=True)
        )
        if change_count:
            self.orders.upsert(changes)


def assign_customer_keys(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``customer_key`` and ``match_kind`` to ``orders`` using a point-in-time lookup.

    ``match_kind`` is ``unknown`` if the customer has no versions, ``undated`` if the order has no
    date (uses the current version), ``earliest`` if it predates all versions (uses the first), and
    otherwise ``in_force``. A customer has at most one version per day, so their versions fit in one
    array. This allows a many-to-one equi-join, which can split skewed keys and has no fan-out.
    """
    sorted_versions = F.sort_array(
        F.collect_list(F.struct("valid_from", CUSTOMER_KEY))
    ).alias("_versions")
    joined = lookup(
        orders,
        versions.groupBy("customer_id").agg(sorted_versions),
        "customer_id",
        "left",
    )
    history = F.col("_versions")
    order_date = F.col("order_date")
    match_kind = (
        F.when(history.isNull(), "unknown")
        .when(order_date.isNull(), "undated")
        .when(order_date < history[0]["valid_from"], "earliest")
        .otherwise("in_force")
    )
    candidates = F.filter(
        history,
        lambda version: order_date.isNull() | (version["valid_from"] <= order_date),
    )
    matched_version = F.coalesce(F.try_element_at(candidates, F.lit(-1)), history[0])
    key = F.coalesce(matched_version[CUSTOMER_KEY], F.lit(UNKNOWN_CUSTOMER))
    return joined.withColumns({"match_kind": match_kind, CUSTOMER_KEY: key}).drop(
        "_versions"
    )

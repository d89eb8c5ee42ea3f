"""Consistency checks for duplicates, referential integrity, order totals and channel values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.entities import CUSTOMERS, ORDERS, PRODUCTS
from orderlake.features.spec import DEFAULT_SPEC, FeatureSpec
from orderlake.functions.arithmetic import amounts_differ, sum_counts
from orderlake.functions.csv_text import ascii_lower
from orderlake.functions.dates import in_window
from orderlake.operators.cleaning import cast_columns, get_valid_records
from orderlake.operators.joins import lookup, union_by_name, disable_broadcast
from orderlake.sources.silver import Deliveries, Silver


def duplicate_conflicts(deliveries: Deliveries) -> DataFrame:
    """Find orders whose valid duplicates conflict, so the deduplication order matters."""
    value_columns = [name for name in ORDERS.columns if name not in ORDERS.key]
    versions = (
        get_valid_records(deliveries.raw(ORDERS), ORDERS)
        .groupBy(*ORDERS.columns)
        .agg(F.count("*").alias("copies"))
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    differing_columns = F.concat_ws(
        ",", *(F.when(has_conflict(name), name) for name in value_columns)
    )
    return (
        versions.groupBy("order_id")
        .agg(
            sum_counts("copies").alias("copy_count"),
            F.count("*").alias("version_count"),
            differing_columns.alias("differing_columns"),
        )
        .where(F.col("version_count") > 1)
    )


def missing_references(deliveries: Deliveries) -> DataFrame:
    """Find IDs with no match after cleaning, per ``check_name``. Null IDs never match.

    A single aggregation counts the rows per ID in every table, and all four checks share it.
    """
    tables = {
        "orders": (deliveries.orders, ["order_id", "customer_id"]),
        "lines": (deliveries.line_values("product_id"), ["order_id", "product_id"]),
        # Every raw key ends up in its dimension, so these tables need no deduplication.
        "customers": (
            cast_columns(deliveries.raw(CUSTOMERS), CUSTOMERS),
            ["customer_id"],
        ),
        "products": (cast_columns(deliveries.raw(PRODUCTS), PRODUCTS), ["product_id"]),
    }
    checks = {
        "order_without_lines": ("orders", "lines", "order_id"),
        "line_without_order": ("lines", "orders", "order_id"),
        "unknown_customer": ("orders", "customers", "customer_id"),
        "unknown_product": ("lines", "products", "product_id"),
    }

    def unpivot_keys(table: str, df: DataFrame, keys: list[str]) -> DataFrame:
        key_structs = (
            F.struct(F.lit(key).alias("key"), F.col(key).alias("key_value"))
            for key in keys
        )
        return df.select(F.lit(table).alias("table"), F.inline(F.array(*key_structs)))

    def build_check_result(name: str, source: str, target: str, key: str) -> Column:
        is_unmatched = (F.col("key") == key) & (
            F.col("key_value").isNull() | (F.col(target) == 0)
        )
        row_count = F.when(is_unmatched, F.col(source)).otherwise(0)
        return F.struct(F.lit(name).alias("check_name"), row_count.alias("row_count"))

    check_results = F.array(
        *(build_check_result(name, *check) for name, check in checks.items())
    )
    return (
        union_by_name(
            unpivot_keys(table, *df_and_keys) for table, df_and_keys in tables.items()
        )
        .groupBy("key", "key_value")
        .agg(*(F.count_if(F.col("table") == table).alias(table) for table in tables))
        .select("key_value", F.inline(check_results))
        .where(F.col("row_count") > 0)
        .select("check_name", "key_value", "row_count")
    )


def order_amount_reconciliation(silver: Silver) -> DataFrame:
    """Find orders whose header total, replicated total and line sum differ, with the reason.

    The sales features rely on the replicated total, which is not validated anywhere else.
    """
    replicated_column = "order_net_amount_replicated"
    totals = (
        silver.sales(
            "order_id", "order_net_amount", "line_net_amount", replicated_column
        )
        .groupBy("order_id", F.col("order_net_amount").alias("header_amount"))
        .agg(
            F.min(replicated_column).alias("replicated_min"),
            F.max(replicated_column).alias("replicated_max"),
            F.sum("line_net_amount").alias("lines_amount"),
        )
    )
    header_amount, replicated_min, replicated_max, lines_amount = map(
        F.col, totals.columns[1:]
    )
    reason = (
        F.when(replicated_max.isNull(), "no_replicated")
        .when(amounts_differ(replicated_min, replicated_max), "replicated_varies")
        .when(amounts_differ(header_amount, replicated_max), "header_differs")
        .when(
            lines_amount.isNull() | amounts_differ(lines_amount, header_amount),
            "lines_differ",
        )
    )
    return totals.withColumn("reason", reason).where(F.col("reason").isNotNull())


def channel_spellings(orders: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Aggregate orders by ``canal`` spelling; ``missed`` flags variants of ``spec.channel``."""
    normalized = ascii_lower(F.trim("canal"))
    is_missed = normalized.eqNullSafe(spec.channel) & ~spec.in_channel()
    return orders.groupBy(
        "canal", normalized.alias("normalized"), is_missed.alias("missed")
    ).agg(
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("order_net_amount").alias("net_amount"),
    )


def channel_mismatches(silver: Silver, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Aggregate orders in the feature window by order channel and customer account channel.

    Features filter on the order channel, so mismatched rows show the customers that filtering on
    the account channel would add or drop. An unknown account has a null channel.
    """
    per_customer = (
        silver.orders.where(
            in_window(F.col("order_date"), spec.anchor(silver), spec.months)
        )
        .groupBy("customer_id", F.col("canal").alias("order_canal"))
        .agg(F.count("*").alias("orders"), F.sum("order_net_amount").alias("amount"))
    )
    accounts = silver.customers.select(
        "customer_id", F.col("canal").alias("account_canal")
    )
    return (
        lookup(per_customer, accounts, "customer_id", "left")
        .groupBy("order_canal", "account_canal")
        .agg(
            F.count("customer_id").alias("customer_count"),
            sum_counts("orders").alias("order_count"),
            F.sum("amount").alias("net_amount"),
        )
        .withColumn("differs", ~F.col("order_canal").eqNullSafe(F.col("account_canal")))
    )


def double_bookings(orders: DataFrame) -> DataFrame:
    """Find orders with the same customer, date, channel and amount but different IDs.

    Deduplication is by ID, so a purchase entered twice is counted twice. Each duplicate is paired
    only with the lowest ID in its group, ``original_id``, rather than with every other match.
    """
    match_columns = ["customer_id", "order_date", "canal", "order_net_amount"]
    non_null_orders = orders.select("order_id", *match_columns).dropna()
    duplicate_groups = (
        non_null_orders.groupBy(match_columns)
        .agg(
            F.min("order_id").alias("original_id"), F.count("*").alias("booking_count")
        )
        .where(F.col("booking_count") > 1)
    )
    bookings = lookup(
        non_null_orders, disable_broadcast(duplicate_groups), match_columns
    )
    return bookings.where(F.col("order_id") != F.col("original_id"))

"""Predefined feature queries over a directory of extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.features import customers, drift, history, orders, scaling
from orderlake.features.spec import FeatureSpec
from orderlake.sources.silver import Deliveries
from orderlake.workspace import materialize, new_scratch_path, store


def dim_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the customer feature table without writing any medallion layer."""
    return customers.customer_features(Deliveries.from_extracts(spark, folder))


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers with a traditional-channel order in the last three months."""
    return customers.active_customers(Deliveries.from_extracts(spark, folder))


def features_as_of(
    spark: SparkSession, folder: str, as_of: date = date(2024, 11, 30)
) -> DataFrame:
    """Compute the point-in-time feature table, excluding orders after ``as_of``."""
    deliveries = Deliveries.from_extracts(spark, folder)
    return customers.customer_features(deliveries, FeatureSpec(as_of=as_of))


def features_all_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute features per customer and channel."""
    return customers.features_by_channel(Deliveries.from_extracts(spark, folder))


def features_multi_window(spark: SparkSession, folder: str) -> DataFrame:
    """Compute windowed features over the last 1, 3, 6 and 12 months."""
    return customers.features_by_window(Deliveries.from_extracts(spark, folder))


def features_with_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return features as of three months ago, labeled with each customer's later purchases."""
    return customers.features_with_outcomes(Deliveries.from_extracts(spark, folder))


def previous_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each traditional-channel order with the customer's previous order date."""
    return orders.previous_order_date(Deliveries.from_extracts(spark, folder).orders)


def features_at_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order with point-in-time customer features, excluding the order date."""
    return orders.features_at_order(Deliveries.from_extracts(spark, folder))


def feature_snapshots(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write month-end feature snapshots to ``output``, partitioned by date, and return them."""
    table = history.snapshot_table(
        spark, output or new_scratch_path(spark, "snapshots")
    )
    snapshots_df = history.month_end_snapshots(Deliveries.from_extracts(spark, folder))
    table.overwrite(snapshots_df)
    return table.read_partitioned().select(snapshots_df.columns)


def features_restatement(
    spark: SparkSession,
    folder: str,
    as_of: date = date(2025, 2, 28),
    published_on: date = date(2025, 3, 4),
) -> DataFrame:
    """Return customers whose ``as_of`` features were changed by data arriving after publication."""
    deliveries = Deliveries.from_extracts(spark, folder)
    published = deliveries.before(published_on)
    return history.restatements(published, deliveries, FeatureSpec(as_of=as_of))


def feature_scaling(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Scale active customers' features and write the fitted statistics to ``output``."""
    values_df = scaling.unpivot_features(
        materialize(customers.active(dim_features(spark, folder)))
    )
    stats_df = store(
        scaling.fit_scaling(values_df), output or new_scratch_path(spark, "scaling")
    )
    return scaling.apply_scaling(values_df, stats_df)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's distribution drift over the last three months."""
    return drift.quarterly_drift(Deliveries.from_extracts(spark, folder))

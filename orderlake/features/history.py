"""Feature history: month-end snapshots and restatements caused by late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.features.customers import (
    total_aggregates,
    customer_features,
    feature_columns,
    line_measures,
    order_measures,
)
from orderlake.features.spec import DEFAULT_SPEC, FeatureSpec
from orderlake.functions.arithmetic import amounts_differ
from orderlake.functions.dates import in_window, month_number
from orderlake.operators.joins import union_by_name
from orderlake.sources.partitioned import PartitionedTable
from orderlake.sources.silver import Silver


def month_end_snapshots(silver: Silver, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Build point-in-time feature snapshots for every month end up to the anchor date.

    Each order is exploded only to the few month ends whose window contains it. Later snapshots
    are forward-filled from cumulative aggregates over the customer's monthly rows, so the cost
    scales with input plus output size rather than with orders times snapshots.
    """
    group_cols = ["customer_id", "snapshot_date"]
    is_first_snapshot = F.col("months_later") == 0
    orders_df = _explode_snapshot_dates(spec.dated_history(silver.orders), spec).select(
        *group_cols, *order_measures(F.lit(True), is_first_snapshot)
    )
    sales_cols = (
        "customer_id",
        "order_id",
        "order_date",
        "product_category",
        spec.amount,
    )
    sales_df = _explode_snapshot_dates(
        silver.sales(*sales_cols, where=spec.in_channel()), spec
    )
    monthly_df = (
        union_by_name([orders_df, line_measures(sales_df, group_cols, spec)])
        .groupBy(group_cols)
        .agg(*total_aggregates())
    )

    # The day after the anchor date falls in the first incomplete month.
    open_month = month_number(F.date_add(spec.anchor(silver), 1))
    running_window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    month = month_number("snapshot_date")
    cumulative_df = (
        monthly_df.withColumn("open_month", open_month)
        .where(month < F.col("open_month"))
        .withColumns(
            {
                "first_date": F.min("first_date").over(running_window),
                "last_date": F.max("last_date").over(running_window),
                "dated_orders": F.sum("dated_orders").over(running_window),
                "span": F.coalesce(F.lead(month).over(running_window), "open_month")
                - month,
            }
        )
    )

    is_inactive = F.col("months_later") > 0
    total_cols = ("sales", "orders", "promo_orders", "categories")
    return (
        cumulative_df.withColumn(
            "months_later", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
        )
        .withColumns(
            {name: F.when(is_inactive, 0).otherwise(F.col(name)) for name in total_cols}
        )
        .withColumn(
            "anchor", F.last_day(F.add_months("snapshot_date", F.col("months_later")))
        )
        .select(
            F.col("anchor").alias("snapshot_date"),
            "customer_id",
            *feature_columns(spec),
        )
    )


def snapshot_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the snapshot table, partitioned by ``snapshot_date`` to allow partition pruning."""
    return PartitionedTable(
        spark, path, "snapshot_date", lambda: F.col("snapshot_date")
    )


def restatements(published: Silver, current: Silver, spec: FeatureSpec) -> DataFrame:
    """Return customers whose sales, order count or last order date differ between Silver versions.

    ``change`` is ``added``, ``removed`` or ``changed``. If a customer is missing from a version,
    that version's columns are null.
    """
    versions = {"before": published, "after": current}
    metrics = {
        "sales": f"ventas_total{spec.suffix}",
        "orders": f"frecuencia_pedidos{spec.suffix}",
        "last_date": "last_order_date",
    }
    combined_df = union_by_name(
        customer_features(silver, spec).select(
            "customer_id",
            *(
                F.col(feature).alias(f"{name}_{version}")
                for name, feature in metrics.items()
            ),
        )
        for version, silver in versions.items()
    )
    metric_cols = [f"{name}_{version}" for name in metrics for version in versions]
    has_changed = (
        (F.col("orders_before") != F.col("orders_after"))
        | ~F.col("last_date_before").eqNullSafe(F.col("last_date_after"))
        | amounts_differ(F.col("sales_before"), F.col("sales_after"))
    )
    change_type = (
        F.when(F.col("orders_before").isNull(), "added")
        .when(F.col("orders_after").isNull(), "removed")
        .when(has_changed, "changed")
    )
    return (
        combined_df.groupBy("customer_id")
        .agg(*(F.max(name).alias(name) for name in metric_cols))
        .select("customer_id", change_type.alias("change"), *metric_cols)
        .where(F.col("change").isNotNull())
    )


def _explode_snapshot_dates(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Explode each row into one row per ``snapshot_date`` whose window contains its order date."""
    order_date = F.col("order_date")
    return (
        df.withColumn("months_later", F.explode(F.lit(list(range(spec.months + 1)))))
        .withColumn(
            "snapshot_date", F.last_day(F.add_months(order_date, F.col("months_later")))
        )
        .where(in_window(order_date, F.col("snapshot_date"), spec.months))
    )

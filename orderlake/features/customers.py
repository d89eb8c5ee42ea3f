"""Customer purchase features: recency, frequency, monetary value and category diversity.

All features support partial aggregation, so no step sorts or collects a customer's orders. This
avoids stragglers from data skew, even if one customer places a third of all orders.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.features.spec import DEFAULT_SPEC, FeatureSpec
from orderlake.functions.arithmetic import ratio, total
from orderlake.functions.dates import in_window, window_start
from orderlake.operators.joins import lookup, union_by_name
from orderlake.sources.silver import Silver

NUMERIC_FEATURES = (
    "ventas_total_3m",
    "frecuencia_pedidos_3m",
    "ticket_promedio_3m",
    "porcentaje_pedidos_promo_3m",
    "recencia_dias",
    "dias_promedio_entre_pedidos",
    "variedad_categorias_3m",
)
_LINE_LEVEL_FEATURES = ("ventas_total", "ticket_promedio", "variedad_categorias")


@dataclass(frozen=True)
class Period:
    """A window of ``months`` months, ending ``steps_back`` feature windows before the anchor."""

    months: int
    steps_back: int = 0

    def end(self, anchor: Column, spec: FeatureSpec) -> Column:
        for _ in range(self.steps_back):
            anchor = window_start(anchor, spec.months)
        return anchor


def customer_features(silver: Silver, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Build ``dim_features``, with one row per customer who has ever ordered in the channel.

    Orders with a null ``customer_id`` are grouped as a single customer.
    """
    totals_df = period_totals(silver, [Period(spec.months)], spec)
    return totals_df.select("customer_id", *feature_columns(spec))


def header_features(silver: Silver, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Compute the header-level columns of :func:`customer_features` without reading order lines."""
    orders_df = _order_measures_by_period(
        silver, [Period(spec.months)], spec, spec.in_channel(), ["customer_id"]
    )
    line_placeholders = {"amount": F.lit(0.0), "product_category": F.lit(None)}
    grouped = orders_df.withColumns(line_placeholders).groupBy("customer_id")
    totals_df = grouped.agg(F.max("anchor").alias("anchor"), *total_aggregates())
    line_feature_cols = (name + spec.suffix for name in _LINE_LEVEL_FEATURES)
    return totals_df.select("customer_id", *feature_columns(spec)).drop(
        *line_feature_cols
    )


def features_by_channel(silver: Silver, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Compute features per customer and order channel, using the same window for all channels."""
    totals_df = period_totals(silver, [Period(spec.months)], spec, every_channel=True)
    return totals_df.select("canal", "customer_id", *feature_columns(spec))


def features_by_window(
    silver: Silver,
    window_months: Sequence[int] = (1, 3, 6, 12),
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Compute windowed features for each of ``window_months`` in a single pass over the orders."""
    totals_df = period_totals(
        silver, [Period(months) for months in window_months], spec
    )
    feature_exprs = windowed_features()
    return totals_df.select(
        "customer_id",
        "window_months",
        *(expr.alias(name) for name, expr in feature_exprs.items()),
    )


def features_with_outcomes(
    silver: Silver, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return features of customers active one window ago, labeled with their later purchases."""
    totals_df = period_totals(
        silver, [Period(spec.months, 1), Period(spec.months)], spec
    )
    return (
        with_next_period_targets(totals_df)
        .where(F.col("steps_back") == 1)
        .select(
            "customer_id",
            F.col("anchor").alias("cutoff_date"),
            *feature_columns(spec),
            "next_orders",
            "next_sales",
            (F.col("next_orders") == 0).alias("churned"),
        )
    )


def with_next_period_targets(totals_df: DataFrame) -> DataFrame:
    """Add the next period's orders and sales, keeping only active customers with a non-null id."""
    next_window = (
        Window.partitionBy("customer_id").orderBy("steps_back").rangeBetween(-1, -1)
    )
    targets = {
        f"next_{name}": F.max(name).over(next_window) for name in ("orders", "sales")
    }
    non_null_df = totals_df.where(F.col("customer_id").isNotNull())
    return non_null_df.withColumns(targets).where(F.col("orders") > 0)


def active(features_df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Filter to customers with a non-null id and at least one order in the window."""
    has_orders = F.col(f"frecuencia_pedidos{spec.suffix}") > 0
    return features_df.where(F.col("customer_id").isNotNull() & has_orders)


def active_customers(silver: Silver, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Return customers who ordered in the channel and window, with account name and channel."""
    active_df = (
        silver.orders.where(spec.is_recent(silver))
        .dropna(subset=["order_id", "customer_id"])
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return lookup(active_df, silver.customers, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        F.col("canal").alias("customer_canal"),
        "order_count",
        "last_order_date",
        spec.anchor(silver).alias("anchor_date"),
    )


def period_totals(
    silver: Silver,
    periods: Sequence[Period],
    spec: FeatureSpec,
    *,
    every_channel: bool = False,
) -> DataFrame:
    """Compute base aggregates per period for each customer with order history by the period's end.

    A period is keyed by ``window_months`` and ``steps_back``, and ends on ``anchor``.
    """
    key_cols = ["canal", "customer_id"] if every_channel else ["customer_id"]
    group_cols = [*key_cols, "window_months", "steps_back"]
    in_scope = F.lit(True) if every_channel else spec.in_channel()
    anchor = spec.anchor(silver)
    order_date = F.col("order_date")
    orders_df = _order_measures_by_period(silver, periods, spec, in_scope, group_cols)

    start_dates = [
        window_start(period.end(anchor, spec), period.months) for period in periods
    ]
    earliest_start = F.least(*start_dates) if len(start_dates) > 1 else start_dates[0]
    sales_df = silver.sales(
        *key_cols,
        "order_id",
        "order_date",
        "product_category",
        spec.amount,
        where=in_scope & (order_date > earliest_start) & (order_date <= anchor),
        few=True,
    )
    period_sales_df = _explode_periods(sales_df, periods, anchor, spec).where(
        _in_period()
    )
    lines_df = line_measures(period_sales_df, group_cols, spec)
    return (
        union_by_name([orders_df, lines_df])
        .groupBy(group_cols)
        .agg(F.max("anchor").alias("anchor"), *total_aggregates())
    )


def order_measures(is_recent: Column, in_history: Column) -> list[Column]:
    """Return the order-level measures for a window. Orders with a null id are not ``counted``."""
    return [
        F.when(in_history, F.col("order_date")).alias("history_date"),
        (is_recent & F.col("order_id").isNotNull()).alias("counted"),
        (is_recent & (F.col("flag_promo_pedido") > 0)).alias("promoted"),
    ]


def line_measures(
    sales_df: DataFrame, group_cols: Sequence[str], spec: FeatureSpec
) -> DataFrame:
    """Aggregate each group's order lines to one row per order and one row per category.

    The order total is replicated on every line, so take the maximum to avoid double counting.
    """
    grouping_sets = [[*group_cols, "order_id"], [*group_cols, "product_category"]]
    return (
        sales_df.groupingSets(
            grouping_sets, *group_cols, "order_id", "product_category"
        )
        .agg(
            F.max(spec.amount).alias("amount"),
            F.grouping("order_id").alias("is_category"),
        )
        .select(
            *group_cols,
            F.when(F.col("is_category") == 0, F.col("amount")).alias("amount"),
            "product_category",
        )
    )


def total_aggregates() -> list[Column]:
    """Return the aggregate expressions for the union of order and line measures."""
    return [
        total("amount").alias("sales"),
        F.count_if("counted").alias("orders"),
        F.count_if("promoted").alias("promo_orders"),
        F.count("product_category").alias("categories"),
        *history_aggregates("history_date"),
    ]


def history_aggregates(date_col: str) -> list[Column]:
    """Return the aggregate expressions used to derive recency and the mean gap between orders."""
    return [
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.count(date_col).alias("dated_orders"),
    ]


def mean_gap() -> Column:
    """Return the mean number of days between consecutive orders.

    The gaps sum to ``last_date - first_date``, so no sort is needed.
    """
    return F.try_divide(
        F.datediff("last_date", "first_date"), F.col("dated_orders") - 1
    )


def windowed_features() -> dict[str, Column]:
    return {
        "ventas_total": F.col("sales"),
        "frecuencia_pedidos": F.col("orders"),
        "ticket_promedio": ratio("sales", "orders"),
        "porcentaje_pedidos_promo": ratio("promo_orders", "orders"),
        "variedad_categorias": F.col("categories"),
    }


def feature_columns(spec: FeatureSpec) -> list[Column]:
    """Return the eight published feature columns, derived from the totals and ``anchor``."""
    *purchase_cols, category_count = (
        expr.alias(name + spec.suffix) for name, expr in windowed_features().items()
    )
    mean_gap_days = F.coalesce(mean_gap(), F.lit(spec.undefined_gap))
    return [
        *purchase_cols,
        F.col("last_date").alias("last_order_date"),
        F.datediff("anchor", "last_date").alias("recencia_dias"),
        mean_gap_days.alias("dias_promedio_entre_pedidos"),
        category_count,
    ]


def _in_period() -> Column:
    return in_window(F.col("order_date"), F.col("anchor"), F.col("window_months"))


def _order_measures_by_period(
    silver: Silver,
    periods: Sequence[Period],
    spec: FeatureSpec,
    in_scope: Column,
    group_cols: list[str],
) -> DataFrame:
    """Return each in-scope order's measures for every period ending on or after its date."""
    # Orders with a null date only count in the current table, as they can't be placed in history.
    include_null_dates = (F.col("steps_back") == 0) & F.lit(spec.as_of is None)
    return (
        _explode_periods(
            silver.orders.where(in_scope), periods, spec.anchor(silver), spec
        )
        .where(F.coalesce(F.col("order_date") <= F.col("anchor"), include_null_dates))
        .select(*group_cols, "anchor", *order_measures(_in_period(), F.lit(True)))
    )


def _explode_periods(
    df: DataFrame, periods: Sequence[Period], anchor: Column, spec: FeatureSpec
) -> DataFrame:
    period_structs = (
        F.struct(
            F.lit(period.months).alias("window_months"),
            F.lit(period.steps_back).alias("steps_back"),
            period.end(F.col("_today"), spec).alias("anchor"),
        )
        for period in periods
    )
    return df.withColumn("_today", anchor).select(
        "*", F.inline(F.array(*period_structs))
    )

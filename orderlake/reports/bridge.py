"""Year-over-year sales bridge: price-volume-mix analysis, plus new and lost products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.features.spec import DEFAULT_SPEC, FeatureSpec
from orderlake.functions.arithmetic import total
from orderlake.functions.dates import in_window
from orderlake.sources.silver import Silver


def sales_bridge(
    silver: Silver, spec: FeatureSpec = DEFAULT_SPEC, months_back: int = 12
) -> DataFrame:
    """Decompose each category's sales change against the window ``months_back`` months earlier.

    An item is a product and the category recorded on its order line. Lines without a product or a
    positive net amount are excluded. ``lost_sales`` and ``new_sales`` cover items sold in only one
    period. The indexes cover items sold in both periods, and are null if there are none::

        current - new = (base - lost) * volume_index * price_index * mix_index

    The volume index is the ratio of units sold. The price index compares current sales with the
    same units valued at each item's base price. The mix index is the residual: the shift towards
    higher- or lower-priced items.
    """
    anchor = spec.anchor(silver)
    order_date = F.col("order_date")
    periods = {
        "base": in_window(order_date, F.add_months(anchor, -months_back), spec.months),
        "current": in_window(order_date, anchor, spec.months),
    }
    columns = (
        "order_date",
        "product_id",
        "product_category",
        "qty_units",
        "line_net_amount",
    )
    in_scope = spec.in_channel() & (periods["base"] | periods["current"])
    lines = silver.sales(*columns, where=in_scope, few=True).withColumns(periods)
    lines = lines.where(
        F.col("product_id").isNotNull() & (F.col("line_net_amount") > 0)
    )
    item_totals = lines.groupBy("product_category", "product_id").agg(
        *(
            F.sum(F.when(F.col(period), F.col(column))).alias(f"{period}_{measure}")
            for period in periods
            for measure, column in (
                ("sales", "line_net_amount"),
                ("units", "qty_units"),
            )
        )
    )

    base_sales = F.col("base_sales")
    current_sales = F.col("current_sales")

    def sum_like_for_like(value: Column) -> Column:
        return F.sum(F.when(base_sales.isNotNull() & current_sales.isNotNull(), value))

    volume_index = F.try_divide(
        sum_like_for_like(F.col("current_units")),
        sum_like_for_like(F.col("base_units")),
    )
    sales_at_base_prices = sum_like_for_like(
        F.col("current_units") * (base_sales / F.col("base_units"))
    )
    return item_totals.groupBy("product_category").agg(
        total(base_sales).alias("base_sales"),
        total(current_sales).alias("current_sales"),
        total(F.when(current_sales.isNull(), base_sales)).alias("lost_sales"),
        total(F.when(base_sales.isNull(), current_sales)).alias("new_sales"),
        volume_index.alias("volume_index"),
        F.try_divide(sum_like_for_like(current_sales), sales_at_base_prices).alias(
            "price_index"
        ),
        F.try_divide(
            sales_at_base_prices, sum_like_for_like(base_sales) * volume_index
        ).alias("mix_index"),
    )

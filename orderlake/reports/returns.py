"""Sales net of cancellations and credit notes, the negative order headers that Silver drops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.entities import ORDERS, SOURCE_FILE
from orderlake.features.spec import DEFAULT_SPEC, FeatureSpec
from orderlake.functions.arithmetic import total
from orderlake.operators.cleaning import dedup_ordering, cast_columns
from orderlake.sources.silver import Deliveries


def classify_order_status(deliveries: Deliveries) -> DataFrame:
    """Return one header per order ID with a ``status`` of ``booked``, ``cancelled`` or ``credit``.

    A *reversal* is the latest negative-amount record for an ID. It cancels the matching cleaned
    order if it arrived in a later file; the order's row is still the one returned. A reversal with
    no matching order is a credit note and is returned itself. A single aggregation finds the
    latest positive and negative records, avoiding a join.
    """
    records = cast_columns(deliveries.records(ORDERS), ORDERS).dropna(
        subset=["order_id"]
    )
    amount = F.col(ORDERS.measure)
    dedup_struct = dedup_ordering(ORDERS, records.columns)
    latest_records = (
        records.where(amount != 0)
        .groupBy("order_id")
        .agg(
            F.max(F.when(amount > 0, dedup_struct)).alias("placed"),
            F.max(F.when(amount < 0, dedup_struct)).alias("reversal"),
        )
    )
    placed_order = F.col("placed")
    reversal = F.col("reversal")
    status = (
        F.when(placed_order.isNull(), "credit")
        .when(reversal[SOURCE_FILE] > placed_order[SOURCE_FILE], "cancelled")
        .otherwise("booked")
    )
    classified_orders = latest_records.select(
        F.coalesce(placed_order, reversal).alias("header"), status.alias("status")
    )
    return classified_orders.select("header.*", "status")


def sales_after_returns(
    deliveries: Deliveries, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each customer's recent order header totals, net of cancellations and credit notes.

    A cancellation uses the original order's date and channel, while a credit note uses its own.
    Reversals never affect the anchor date. ``still_active`` is true if the customer has at least
    one non-cancelled order in the lookback window.
    """
    amount = F.abs(ORDERS.measure)
    status = F.col("status")
    metric_conditions = {
        ("order_count", "booked_sales"): status != "credit",
        ("cancelled_orders", "cancelled_sales"): status == "cancelled",
        ("credit_notes", "credited_amount"): status == "credit",
    }
    agg_exprs = []
    for (count_alias, amount_alias), condition in metric_conditions.items():
        agg_exprs += [
            F.count_if(condition).alias(count_alias),
            total(F.when(condition, amount)).alias(amount_alias),
        ]
    recent_orders = classify_order_status(deliveries).where(spec.is_recent(deliveries))
    net_sales = (
        F.col("booked_sales") - F.col("cancelled_sales") - F.col("credited_amount")
    )
    return (
        recent_orders.groupBy("customer_id")
        .agg(*agg_exprs)
        .withColumns(
            {
                "net_sales": F.round(net_sales, 2),
                "still_active": F.col("order_count") > F.col("cancelled_orders"),
            }
        )
    )

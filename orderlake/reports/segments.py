"""Customer segmentation from the published feature table: RFM, ABC classes and zone coverage."""

from __future__ import annotations

import math
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.features.customers import active
from orderlake.features.scaling import unpivot_features
from orderlake.features.spec import DEFAULT_SPEC
from orderlake.functions.arithmetic import total
from orderlake.operators.joins import lookup
from orderlake.operators.ranking import running_totals, value_ranks
from orderlake.workspace import materialize, materialize_with_metrics

# Maximum integer digits per amount, so a trillion amounts can be summed without decimal overflow.
_MONEY_DIGITS = 21


def rfm_segments(features: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores from 1 to 5 for active customers.

    Each score is based on the exact number of customers with a strictly worse value, so ties
    get the same score.
    """
    rfm_metrics = {
        "r_score": -F.col("recencia_dias"),
        "f_score": F.col("frecuencia_pedidos_3m"),
        "m_score": F.round("ventas_total_3m", 2),
    }
    customer_metrics = materialize(
        active(features).withColumns(rfm_metrics).select("customer_id", *rfm_metrics)
    )
    metric_values = unpivot_features(customer_metrics, list(rfm_metrics))
    quintile = 1 + F.expr("5 * rows_below div rows_total").cast("int")
    scores = value_ranks(metric_values, "value", ["feature"]).select(
        "feature", "value", quintile.alias("score")
    )
    return (
        lookup(metric_values, scores, ["feature", "value"], "left")
        .groupBy("customer_id")
        .agg(
            *(
                F.max(F.when(F.col("feature") == name, F.col("score"))).alias(name)
                for name in rfm_metrics
            )
        )
        .withColumn(
            "segment",
            F.concat_ws("", *(F.col(name).cast("string") for name in rfm_metrics)),
        )
    )


def customer_abc(
    features: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank customers by recent sales and assign ABC classes by the preceding cumulative share.

    The running total uses decimals so that classification at a class boundary is deterministic.
    Amounts have cent precision unless the maximum is too large, in which case all amounts are
    scaled down so that the maximum keeps 23 significant digits.
    """
    capped_sales = F.least("sales", F.lit(sys.float_info.max))
    customer_sales, metrics = materialize_with_metrics(
        features.dropna(subset=["customer_id"])
        .select("customer_id", F.round("ventas_total_3m", 2).alias("sales"))
        .where(F.col("sales") > 0),
        greatest=F.max(capped_sales),
    )
    integer_digits = math.floor(math.log10(metrics["greatest"] or 1)) + 1
    scaled_sales = (capped_sales / 10.0 ** max(0, integer_digits - _MONEY_DIGITS)).cast(
        "decimal(28,2)"
    )
    customer_sales = customer_sales.withColumns(
        {"place": F.lit(1), "money": scaled_sales}
    )
    ranked = running_totals(
        customer_sales, ["place", "money"], [F.desc("sales"), "customer_id"]
    )
    cumulative_sales = F.col("money_through")
    total_sales = F.col("money_total")
    preceding_sales_x100 = (cumulative_sales - F.col("money")) * 100
    return ranked.select(
        "customer_id",
        "sales",
        F.col("place_through").alias("sales_rank"),
        (cumulative_sales.cast("double") / total_sales.cast("double")).alias(
            "cumulative_share"
        ),
        F.when(preceding_sales_x100 < total_sales * a_percent, "A")
        .when(preceding_sales_x100 < total_sales * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def zone_coverage(features: DataFrame, customers: DataFrame) -> DataFrame:
    """Per sales zone, the channel's accounts that are active, have lapsed or never ordered."""
    accounts = customers.where(DEFAULT_SPEC.in_channel()).dropna(subset=["customer_id"])
    order_count = F.col("frecuencia_pedidos_3m")
    return (
        accounts.join(features, "customer_id", "left")
        .groupBy("sales_zone")
        .agg(
            F.count("*").alias("account_count"),
            F.count_if(order_count > 0).alias("active_count"),
            F.count_if(order_count == 0).alias("lapsed_count"),
            F.count_if(order_count.isNull()).alias("never_count"),
            (F.count_if(order_count > 0) / F.count("*")).alias("active_share"),
            total("ventas_total_3m").alias("sales_3m"),
        )
    )

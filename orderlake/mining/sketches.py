"""Approximate aggregations using fixed-size, mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.features.spec import DEFAULT_SPEC, FeatureSpec
from orderlake.functions.dates import month_of
from orderlake.sources.silver import Silver

# 2**14 registers take 8 KB and give a standard error of 0.8%.
_REACH_PRECISION = 14
# The count error of a frequent-items sketch is at most this factor times rows / capacity.
_FREQUENT_ITEMS_ERROR = 3.5
# Per-task sketches are merged in this many groups first, so that no task receives them all.
_MERGE_GROUPS = 64


def monthly_buyer_sketches(
    silver: Silver, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build a HyperLogLog sketch of the channel's ``buyers`` per ``order_month`` and category."""
    return (
        silver.sales(
            "order_date", "customer_id", "product_category", where=spec.in_channel()
        )
        .dropna()
        .groupBy(month_of("order_date").alias("order_month"), "product_category")
        .agg(F.hll_sketch_agg("customer_id", _REACH_PRECISION).alias("buyers"))
    )


def trailing_reach(sketches: DataFrame, end_date: Column, months: int = 3) -> DataFrame:
    """Estimate distinct buyers per category over a rolling window of ``months`` months.

    Only the monthly sketches are read. The last window ends in the month containing ``end_date``.
    """
    return (
        sketches.withColumn("offset", F.explode(F.lit(list(range(months)))))
        .withColumn("order_month", F.add_months("order_month", F.col("offset")))
        .where(F.col("order_month") <= end_date)
        .groupBy("order_month", "product_category")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"))
    )


def ticket_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 1000
) -> DataFrame:
    """Estimate net amount percentiles per channel and month, with rank error 1 / ``accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy("canal", month_of("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.percentile_approx("order_net_amount", probabilities, accuracy).alias(
                "amounts"
            ),
        )
        .select("*", F.posexplode("amounts").alias("index", "amount"))
        .withColumn("percentile", F.get(F.lit(list(percentiles)), "index"))
        .select("canal", "order_month", "percentile", "order_count", "amount")
    )


def frequent_purchases(silver: Silver, min_support: float = 0.0005) -> DataFrame:
    """Find the customer-product pairs that account for at least ``min_support`` of order lines.

    The count error is under a quarter of the threshold, so there are no false negatives and no
    pair below half the threshold is returned. Memory depends only on ``min_support``, not on the
    number of pairs.
    """
    capacity = math.ceil(4 * _FREQUENT_ITEMS_ERROR / min_support)
    top_k = math.ceil(2 / min_support)
    pair_key = F.to_json(F.array("customer_id", "product_id"))
    partial_sketches = (
        silver.sales("customer_id", "product_id")
        .dropna()
        .select(
            pair_key.alias("pair"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(pair, {capacity})").alias("sketch"),
            F.count("*").alias("total_lines"),
        )
    )
    ids = F.from_json("item", "array<string>")
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    return (
        partial_sketches.groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
            F.sum("total_lines").alias("total_lines"),
        )
        .select(
            "total_lines", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .where(F.col("count") >= 0.75 * min_support * F.col("total_lines"))
        .select(
            ids[0].alias("customer_id"),
            ids[1].alias("product_id"),
            F.col("count").alias("approx_lines"),
            "total_lines",
        )
    )

"""Per-customer estimates of the promotion uplift in purchased quantity.

The unit of analysis is the order line. An order counts as promoted if any of its lines is, so large
orders are flagged more often, and order size would confound an order-level comparison.

Promotions were not randomly assigned either. Quantities are therefore demeaned by customer, since
large accounts get more promotions, and by product and month, since promotions follow best sellers
and seasons. Confounders that vary within those groups remain, as does forward buying: only an
experiment would remove them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.arithmetic import ratio, total
from orderlake.functions.dates import month_of
from orderlake.operators.joins import lookup
from orderlake.sources.silver import Silver
from orderlake.workspace import materialize, materialize_with_metrics

_EPSILON = 1e-9


class _PopulationParams(NamedTuple):
    """The pooled effect, per-line residual variance and between-customer effect variance."""

    effect: float
    noise: float
    between: float


def promo_uplift(silver: Silver) -> DataFrame:
    """Estimate the effect of promoting one order line for each known customer.

    ``unit_uplift`` is the relative gain in quantity. Each customer's estimate is shrunk towards
    their account's channel by empirical Bayes, so those with few promoted lines get nearly the
    channel estimate. ``extra_sales_per_line`` is net of the average ``discount_depth``, and
    ``worth_targeting`` is true if it stays positive with the uplift one ``standard_error`` lower.
    """
    accounts = silver.customers.select("customer_id", "canal")
    xx, xy = F.col("xx"), F.col("xy")
    is_informative = F.col("promoted_lines").between(1, F.col("line_count") - 1)
    customer_stats, metrics = materialize_with_metrics(
        lookup(_compute_sufficient_stats(silver), accounts, "customer_id", "left"),
        informative=F.count_if(is_informative),
        xx=total(xx),
        xy=total(xy),
        yy=total("yy"),
        explained=total(F.when(is_informative, ratio(xy * xy, xx))),
        freedom=total(F.col("line_count") - 1.0 - is_informative.cast("int")),
        depth=ratio(F.sum("discount"), F.sum("promoted_gross")),
    )
    population = _estimate_population_params(metrics)

    # The prior weight is on the scale of xx: higher residual variance means more shrinkage.
    prior_weight = population.noise / population.between
    channel_effects = customer_stats.groupBy("canal").agg(
        (
            (F.sum(xy) + prior_weight * population.effect) / (F.sum(xx) + prior_weight)
        ).alias("channel_effect")
    )
    effect = (xy + prior_weight * F.col("channel_effect")) / (xx + prior_weight)
    std_error = F.sqrt(population.noise / (xx + prior_weight))
    discount_depth = F.coalesce(
        F.try_divide("discount", "promoted_gross"), F.lit(metrics["depth"])
    )

    def compute_net_uplift(log_uplift: Column) -> Column:
        return F.exp(log_uplift) * (1 - discount_depth) - 1

    return lookup(
        customer_stats, channel_effects, "canal", "left", null_matches=True
    ).select(
        "customer_id",
        "canal",
        "line_count",
        "promoted_lines",
        F.expm1(effect).alias("unit_uplift"),
        (F.exp(effect) * std_error).alias("standard_error"),
        discount_depth.alias("discount_depth"),
        (F.col("regular_gross") * compute_net_uplift(effect)).alias(
            "extra_sales_per_line"
        ),
        (compute_net_uplift(effect - std_error) > 0).alias("worth_targeting"),
    )


def _compute_sufficient_stats(silver: Silver) -> DataFrame:
    """Sum centred squares and cross products of promotion (x) and log quantity (y) per customer."""
    required_cols = ["customer_id", "product_id", "order_date"]
    is_promoted = F.zeroifnull("promo_flag") > 0
    lines = materialize(
        silver.sales(
            *required_cols,
            "qty_units",
            "discount_amount",
            "promo_flag",
            "line_net_amount",
        )
        .dropna(subset=required_cols)
        .select(
            "customer_id",
            "product_id",
            month_of("order_date").alias("month"),
            is_promoted.alias("promoted"),
            is_promoted.cast("double").alias("x"),
            F.log("qty_units").alias("y"),
            "discount_amount",
            (F.col("line_net_amount") + F.col("discount_amount")).alias("gross"),
        )
    )
    residuals = _center_by_group(
        _center_by_group(lines, ["customer_id"]), ["product_id", "month"]
    )

    is_promoted = F.col("promoted")
    gross = F.col("gross")
    line_count = F.count("*")
    has_valid_discount = (
        is_promoted & (gross > 0) & F.col("discount_amount").between(0, gross)
    )
    regular_gross = F.coalesce(
        F.avg(F.when(~is_promoted, gross)), F.avg(gross), F.lit(0.0)
    )
    return residuals.groupBy("customer_id").agg(
        line_count.alias("line_count"),
        F.count_if(is_promoted).alias("promoted_lines"),
        regular_gross.alias("regular_gross"),
        total(F.when(has_valid_discount, F.col("discount_amount"))).alias("discount"),
        total(F.when(has_valid_discount, gross)).alias("promoted_gross"),
        (line_count * F.var_pop("x")).alias("xx"),
        (line_count * F.covar_pop("x", "y")).alias("xy"),
        (line_count * F.var_pop("y")).alias("yy"),
    )


def _center_by_group(lines: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    means = lines.groupBy(*group_cols).agg(
        F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y")
    )
    centred = {name: F.col(name) - F.col(f"mean_{name}") for name in ("x", "y")}
    return (
        lookup(lines, means, group_cols, "left")
        .withColumns(centred)
        .drop("mean_x", "mean_y")
    )


def _estimate_population_params(metrics: dict) -> _PopulationParams:
    """Estimate the pooled effect and variance components (DerSimonian-Laird, 1986)."""
    total_xx = max(metrics["xx"], _EPSILON)
    effect = metrics["xy"] / total_xx
    residual_var = max(
        (metrics["yy"] - metrics["explained"]) / max(metrics["freedom"], 1), _EPSILON
    )
    excess_variation = (
        metrics["explained"]
        - effect * metrics["xy"]
        - (metrics["informative"] - 1) * residual_var
    )
    # Floor the between-customer variance at the pooled effect's variance, which all customers share.
    # Cap it at 1 for very sparse data: no promotion moves log quantities that far.
    return _PopulationParams(
        effect, residual_var, min(max(excess_variation, residual_var) / total_xx, 1.0)
    )

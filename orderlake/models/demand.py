"""Seasonal demand forecasting per category and price elasticity per product."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.features.spec import DEFAULT_SPEC
from orderlake.functions.arithmetic import ratio, total
from orderlake.functions.dates import week_of
from orderlake.sources.silver import Silver

_WEEKS_PER_YEAR = 365.25 / 7
# The forecast level is estimated from the last quarter.
_LEVEL_WEEKS = 13
# Lower bound on the seasonal factor, so that the level can safely be divided by it.
_MIN_SEASONAL_FACTOR = 0.1


def category_demand_backtest(silver: Silver, weeks: int = 8) -> DataFrame:
    """Return forecast and actual units per category for the last ``weeks`` complete weeks."""
    day_after = F.date_add(DEFAULT_SPEC.anchor(silver), 1)
    return forecast_weeks(
        weekly_units(silver), F.date_sub(week_of(day_after), 7 * weeks), weeks
    )


def weekly_units(silver: Silver) -> DataFrame:
    """Sum the ``units`` sold per category and ``week``, labelled by its Monday start date."""
    return (
        silver.sales("order_date", "product_category", "qty_units")
        .dropna()
        .groupBy("product_category", week_of("order_date").alias("week"))
        .agg(F.sum("qty_units").alias("units"))
    )


def forecast_weeks(
    weekly_sales: DataFrame, first_week: Column, weeks: int
) -> DataFrame:
    """Forecast units for ``weeks`` weeks from ``first_week`` (a Monday), using earlier weeks only.

    A category's forecast is its recent level times an annual seasonal factor. The factor is the
    first Fourier harmonic of its most recent whole years, shrunk by the share of its power that
    noise alone would explain, so sparse categories and those with less than a year of history get
    a flat forecast.
    """
    time, units, span, level_weeks = map(F.col, ("time", "units", "span", "recent"))
    history_weeks = -F.min(time).over(Window.partitionBy("product_category"))
    series = (
        weekly_sales.withColumn("first_week", first_week)
        .withColumn("time", (F.datediff("week", "first_week") / 7).cast("int"))
        .withColumn(
            "span", F.round(F.floor(history_weeks / _WEEKS_PER_YEAR) * _WEEKS_PER_YEAR)
        )
        .withColumn("recent", F.least(history_weeks, F.lit(_LEVEL_WEEKS)))
        .where(level_weeks > 0)
    )

    def trailing_mean(num_weeks: Column, value: Column) -> Column:
        """Average ``value`` over the last ``num_weeks`` weeks, treating missing weeks as zero."""
        return ratio(F.sum(F.when(time.between(-num_weeks, -1), value)), num_weeks)

    # Over whole years the sine and cosine are orthogonal, so projections give the fit.
    fitted = series.groupBy("product_category", "first_week", span, level_weeks).agg(
        trailing_mean(level_weeks, units).alias("level"),
        trailing_mean(span, units).alias("mean"),
        trailing_mean(span, units * units).alias("square"),
        trailing_mean(span, 2 * units * F.cos(_seasonal_angle(time))).alias("cos"),
        trailing_mean(span, 2 * units * F.sin(_seasonal_angle(time))).alias("sin"),
        F.array(*(total(F.when(time == week, units)) for week in range(weeks))).alias(
            "actuals"
        ),
    )
    power = F.col("cos") ** 2 + F.col("sin") ** 2
    noise = 4 * ratio(F.col("square") - F.col("mean") ** 2 - power / 2, span)

    def seasonal_factor(t: Column) -> Column:
        harmonic = F.col("cos") * F.cos(_seasonal_angle(t)) + F.col("sin") * F.sin(
            _seasonal_angle(t)
        )
        return F.greatest(
            F.lit(_MIN_SEASONAL_FACTOR), 1 + F.col("trust") * ratio(harmonic, "mean")
        )

    recent_times = F.sequence(-level_weeks, F.lit(-1))
    factor_sum = F.aggregate(
        recent_times, F.lit(0.0), lambda acc, t: acc + seasonal_factor(t)
    )
    return (
        fitted.withColumn("trust", F.greatest(F.lit(0.0), 1 - ratio(noise, power)))
        .withColumn("adjusted_level", F.col("level") * level_weeks / factor_sum)
        .select("*", F.posexplode("actuals").alias("time", "actual_units"))
        .select(
            "product_category",
            F.date_add("first_week", 7 * time).alias("week_start"),
            (F.col("adjusted_level") * seasonal_factor(time)).alias("forecast_units"),
            "actual_units",
        )
    )


def price_elasticity(
    silver: Silver, min_lines: int = 30, min_stddev: float = 0.01
) -> DataFrame:
    """Fit a least-squares regression of log quantity on log unit price paid for each product.

    Products with fewer than ``min_lines`` order lines, or whose log price has a standard
    deviation of ``min_stddev`` or less, are excluded.
    """
    amount = F.col("line_net_amount")
    quantity = F.col("qty_units")
    x, y = F.log(amount / quantity), F.log(quantity)
    return (
        silver.sales("product_id", "qty_units", "line_net_amount")
        .where(F.col("product_id").isNotNull() & (amount > 0))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("line_count"),
            F.regr_slope(y, x).alias("elasticity"),
            F.regr_intercept(y, x).alias("intercept"),
            F.when(F.min(y) < F.max(y), F.least(F.regr_r2(y, x), F.lit(1.0))).alias(
                "r_squared"
            ),
            F.stddev_pop(x).alias("spread"),
        )
        .where((F.col("line_count") >= min_lines) & (F.col("spread") > min_stddev))
        .drop("spread")
    )


def _seasonal_angle(week: Column) -> Column:
    return week * (2 * math.pi / _WEEKS_PER_YEAR)

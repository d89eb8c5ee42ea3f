"""Feature distribution drift metrics, used to decide when to retrain a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.features.customers import Period, active, feature_columns, period_totals
from orderlake.features.scaling import unpivot_features
from orderlake.features.spec import DEFAULT_SPEC
from orderlake.functions.arithmetic import sum_counts
from orderlake.operators.joins import union_by_name
from orderlake.operators.ranking import contains_quantile, value_ranks
from orderlake.sources.silver import Silver
from orderlake.workspace import materialize

# Round away floating-point summation error so that equal values fall in the same bin.
_DECIMALS = 6
# Additive smoothing for bin counts, to avoid log(0) on empty bins.
_SMOOTHING = 0.5


def quarterly_drift(silver: Silver) -> DataFrame:
    """Compute feature drift between customers active three months ago and those active now."""
    periods = [Period(DEFAULT_SPEC.months, steps_back) for steps_back in (1, 0)]
    totals_df = period_totals(silver, periods, DEFAULT_SPEC)
    active_df = materialize(
        active(
            totals_df.select(
                "customer_id", "steps_back", *feature_columns(DEFAULT_SPEC)
            )
        )
    )
    baseline, current = (
        active_df.where(F.col("steps_back") == p.steps_back) for p in periods
    )
    return population_stability(unpivot_features(baseline), unpivot_features(current))


def population_stability(
    baseline: DataFrame, current: DataFrame, bins: int = 10
) -> DataFrame:
    """Compute the population stability index (``psi``) per feature over exact baseline quantiles.

    Both inputs need ``feature`` and ``value`` columns. Features missing from either are omitted.
    """
    rounded_value = F.round("value", _DECIMALS).alias("value")
    ranks_df = value_ranks(
        baseline.select("feature", rounded_value), "value", ["feature"]
    )
    is_edge = F.array_contains(
        F.array(*(contains_quantile(k, bins) for k in range(1, bins))), True
    )
    edges_df = (
        ranks_df.where(is_edge)
        .groupBy("feature")
        .agg(F.collect_list("value").alias("cuts"))
    )

    values_df = union_by_name(
        [
            baseline.select("feature", rounded_value, F.lit(1).alias("baseline")),
            current.select("feature", rounded_value, F.lit(1).alias("current")),
        ]
    )
    # Safe to broadcast: one row per feature, each with fewer than ``bins`` bin edges.
    binned_df = (
        values_df.join(F.broadcast(edges_df), "feature")
        .groupBy(
            "feature",
            (F.size("cuts") + 1).alias("bin_count"),
            F.size(F.filter("cuts", lambda edge: edge < F.col("value"))).alias("bin"),
        )
        .agg(
            sum_counts("baseline").alias("baseline"),
            sum_counts("current").alias("current"),
        )
    )
    feature_window = Window.partitionBy("feature")
    counts_df = binned_df.withColumns(
        {
            f"{name}_count": F.sum(name).over(feature_window)
            for name in ("baseline", "current")
        }
    )

    # Every bin but the last contains its own upper edge value, so only the last can be empty.
    num_empty_bins = F.col("bin_count") - F.count("*")
    psi = F.sum(
        _psi_term(F.col("baseline"), F.col("current"))
    ) + num_empty_bins * _psi_term(F.lit(0), F.lit(0))
    return (
        counts_df.where(F.col("current_count") > 0)
        .groupBy("feature", "baseline_count", "current_count", "bin_count")
        .agg(psi.alias("psi"))
    )


def _psi_term(baseline_freq: Column, current_freq: Column) -> Column:
    total_smoothing = _SMOOTHING * F.col("bin_count")
    baseline_share = (baseline_freq + _SMOOTHING) / (
        F.col("baseline_count") + total_smoothing
    )
    current_share = (current_freq + _SMOOTHING) / (
        F.col("current_count") + total_smoothing
    )
    return (current_share - baseline_share) * F.log(current_share / baseline_share)

"""Feature scaling with fitted statistics that can be saved and applied to new customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.features.customers import NUMERIC_FEATURES


def unpivot_features(
    df: DataFrame, feature_cols: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Unpivot to one row per ``customer_id`` and ``feature``, with ``value`` cast to double."""
    numeric_df = df.select(
        "customer_id", *(F.col(name).cast("double") for name in feature_cols)
    )
    return numeric_df.unpivot("customer_id", list(feature_cols), "feature", "value")


def fit_scaling(values_df: DataFrame) -> DataFrame:
    """Compute each feature's mean, population standard deviation, minimum and maximum."""
    return values_df.groupBy("feature").agg(
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("deviation"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )


def apply_scaling(values_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Add ``z_score`` and ``min_max`` columns. Both are 0 for constant features."""
    value = F.col("value")
    value_range = F.col("maximum") - F.col("minimum")
    scores = {
        "z_score": F.try_divide(value - F.col("mean"), "deviation"),
        "min_max": F.try_divide(value - F.col("minimum"), value_range),
    }
    # Safe to broadcast: the statistics have one row per feature.
    return values_df.join(F.broadcast(stats_df), "feature").select(
        *values_df.columns,
        *(
            F.when(value_range > 0, expr).otherwise(0.0).alias(name)
            for name, expr in scores.items()
        ),
    )

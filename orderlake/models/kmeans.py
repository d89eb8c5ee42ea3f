"""Deterministic wrapper around Spark's k-means, with a convergence check."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from orderlake.models import NotConvergedError

MAX_PASSES = 1000
_POINTS_PER_TASK = 50_000


def fit_k_means(
    points: DataFrame, num_points: int, max_passes: int = MAX_PASSES, **kmeans_params
) -> KMeansModel:
    """Fit k-means on ``num_points`` rows, each with ``features`` and a unique ``customer_id``.

    Initialisation samples each partition in row order. The points are therefore partitioned and
    sorted by id, so the result does not depend on upstream ordering or task retries.

    Raises:
        NotConvergedError: if a centre still moves further than ``tol`` after ``max_passes``.
    """
    num_partitions = math.ceil(num_points / _POINTS_PER_TASK)
    ordered = points.repartition(num_partitions, "customer_id").sortWithinPartitions(
        "customer_id"
    )
    model = KMeans(maxIter=max_passes + 1, **kmeans_params).fit(ordered)
    if model.summary.numIter > max_passes:
        raise NotConvergedError(f"K-means has not settled in {max_passes} passes.")
    return model

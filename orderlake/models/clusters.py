"""Behavioural customer segmentation using k-means on the feature table."""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.features.customers import NUMERIC_FEATURES
from orderlake.functions.arithmetic import log_scale
from orderlake.models import NotConvergedError
from orderlake.models.kmeans import MAX_PASSES, fit_k_means
from orderlake.workspace import materialize_with_metrics

# K-means has converged when no centre moves further than this, in standard deviations.
_CONVERGENCE_TOLERANCE = 0.003
_SCALING_COLUMNS = ("mean", "deviation")


def fit_clusters(features: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Fit k-means and return one row of parameters per ``cluster`` for :func:`assign_clusters`.

    A customer's point is ln(1 + feature) for each numeric feature, standardised by ``mean`` and
    ``deviation``. Points are assigned to the nearest ``centre``. ``centroid`` is the mean of the
    cluster's points, which approximately equals the centre at convergence.
    """
    log_features = [log_scale(name) for name in NUMERIC_FEATURES]
    stddevs = (
        F.when(F.min(x) < F.max(x), F.stddev_pop(x)).otherwise(0.0)
        for x in log_features
    )
    scaling = features.agg(
        F.array(*map(F.avg, log_features)).alias("mean"),
        F.array(*stddevs).alias("deviation"),
    )
    with_scaling = features.withColumns(
        {name: scaling.select(name).scalar() for name in _SCALING_COLUMNS}
    )
    points, metrics = materialize_with_metrics(
        with_scaling.groupBy(
            *_SCALING_COLUMNS, _standardised_point().alias("point")
        ).agg(F.count("*").alias("count"), F.min("customer_id").alias("customer_id")),
        distinct=F.count("*"),
    )
    if metrics["distinct"] < 2:
        centres = F.array("point")
    else:
        centres = F.lit(
            _fit_centres(points, metrics["distinct"], min(k, metrics["distinct"]), seed)
        )

    return (
        points.withColumn("cluster", _nearest(centres))
        .groupBy(
            "cluster", *_SCALING_COLUMNS, F.get(centres, "cluster").alias("centre")
        )
        .agg(_centroid())
    )


def assign_clusters(features: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return each customer's ``cluster`` and Euclidean ``distance`` to that cluster's centroid."""
    # With one row per cluster, the model is small enough to collect into a single array.
    model = clusters.agg(F.sort_array(F.collect_list(F.struct(*clusters.columns))))
    nearest_cluster = F.get("model", _nearest(F.col("model.centre")))
    return (
        features.withColumn("model", model.scalar())
        .withColumns({name: F.get("model", 0)[name] for name in _SCALING_COLUMNS})
        .withColumn("point", _standardised_point())
        .withColumn("own", nearest_cluster)
        .select(
            "customer_id",
            "own.cluster",
            _distance(F.col("own.centroid")).alias("distance"),
        )
    )


def _standardised_point() -> Column:
    """Return the standardised feature array, with zero-variance features set to 0."""
    mean, stddev = map(F.col, _SCALING_COLUMNS)
    return F.array(
        *(
            F.zeroifnull(F.try_divide(log_scale(name) - mean[dim], stddev[dim]))
            for dim, name in enumerate(NUMERIC_FEATURES)
        )
    )


def _centroid() -> Column:
    weight = F.col("count")
    dims = range(len(NUMERIC_FEATURES))
    means = (F.sum(F.col("point")[dim] * weight) / F.sum(weight) for dim in dims)
    return F.array(*means).alias("centroid")


def _distance(other: Column) -> Column:
    squared_diffs = F.zip_with("point", other, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _nearest(centres: Column) -> Column:
    """Return the index of the centre nearest to ``point``."""
    distances = F.transform(
        centres, lambda c, index: F.struct(_distance(c), index.alias("index"))
    )
    return F.array_min(distances)["index"]


def _fit_centres(
    points: DataFrame, num_points: int, k: int, seed: int
) -> list[list[float]]:
    vectors = points.select(
        "customer_id", array_to_vector("point").alias("features"), "count"
    )
    model = fit_k_means(
        vectors,
        num_points,
        k=k,
        seed=seed,
        tol=_CONVERGENCE_TOLERANCE,
        weightCol="count",
    )
    centres = [centre.tolist() for centre in model.clusterCenters()]
    if sum(cluster_size > 0 for cluster_size in model.summary.clusterSizes) == k:
        return centres
    return reseed_empty_clusters(points, centres, k)


def reseed_empty_clusters(
    points: DataFrame, centres: list[list[float]], k: int
) -> list[list[float]]:
    """Resume k-means from ``centres`` until it converges with ``k`` non-empty clusters.

    A missing or empty cluster is reseeded at the point farthest from its assigned centre.
    ``points`` must have at least ``k`` distinct rows, each a ``point`` and its weight ``count``.
    """
    for _ in range(MAX_PASSES):
        outlier = F.max(F.struct(_distance(F.get(F.lit(centres), "cluster")), "point"))
        clusters = points.withColumn("cluster", _nearest(F.lit(centres))).groupBy(
            "cluster"
        )
        rows = sorted(clusters.agg(_centroid(), outlier.alias("outlier")).collect())
        max_shift = max(math.dist(centres[row.cluster], row.centroid) for row in rows)
        if len(rows) == k and max_shift <= _CONVERGENCE_TOLERANCE:
            return [centres[row.cluster] for row in rows]
        centres = [row.centroid for row in rows]
        if len(rows) < k:
            centres.append(max(row.outlier for row in rows).point)
    raise NotConvergedError(f"K-means has not settled in {MAX_PASSES} passes.")

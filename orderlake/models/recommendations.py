"""Product recommendations based on the purchases of customers with a similar category mix."""

from __future__ import annotations

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.features.spec import DEFAULT_SPEC, FeatureSpec
from orderlake.functions.dates import window_start
from orderlake.models.kmeans import fit_k_means
from orderlake.operators.joins import lookup
from orderlake.operators.ranking import running_totals
from orderlake.sources.silver import Silver
from orderlake.workspace import distinct_values, materialize, materialize_with_metrics

# K-means stops when no centroid moves further than this; feature vectors have unit length.
_CONVERGENCE_TOLERANCE = 0.005
# Smoothing pseudo-count: customers added to each segment who buy at the global purchase rate.
_PRIOR_MEMBERS = 10.0


def purchases_until_cutoff(
    silver: Silver, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the channel's lines up to one window before the anchor date, holding out the rest."""
    cutoff = window_start(spec.anchor(silver), spec.months)
    train_filter = spec.in_channel() & (F.col("order_date") <= cutoff)
    return silver.sales(
        "customer_id", "product_id", "product_category", where=train_filter
    )


def recommend_products(
    purchases: DataFrame, top_n: int = 10, num_segments: int = 16, seed: int = 0
) -> DataFrame:
    """Return each customer's ``top_n`` unpurchased products, with ``rec_rank`` and ``score``.

    Customers are clustered by category mix. The score is the product's purchase rate in the
    customer's segment, smoothed towards its global purchase rate. Products are ranked once per
    segment and each customer's past purchases are excluded, which gives the exact top N without
    scoring any customer against the whole catalogue.
    """
    interactions = materialize(
        purchases.dropna(subset=["customer_id", "product_id"])
        .groupBy("customer_id", "product_id")
        .agg(F.min("product_category").alias("category"))
    )
    assignments = _cluster_by_category_mix(interactions, num_segments, seed)
    segmented_df = lookup(interactions, assignments, "customer_id", "left")
    ranking = materialize(
        _rank_products_by_segment(segmented_df, assignments, num_segments)
    )

    # The top N unpurchased products rank no lower than the number purchased plus ``top_n``.
    candidate_ranks = F.sequence(F.lit(1), F.size("taken") + top_n)
    top_ranks = F.slice(F.array_except(candidate_ranks, "taken"), 1, top_n)
    recommended_ranks = (
        lookup(segmented_df, ranking, ["segment", "product_id"], "left")
        .groupBy("customer_id", "segment")
        .agg(F.collect_list("place").alias("taken"))
        .select(
            "customer_id", "segment", F.posexplode(top_ranks).alias("index", "place")
        )
    )
    return lookup(recommended_ranks, ranking, ["segment", "place"]).select(
        "customer_id", (F.col("index") + 1).alias("rec_rank"), "product_id", "score"
    )


def _cluster_by_category_mix(
    interactions: DataFrame, num_segments: int, seed: int
) -> DataFrame:
    """Assign each customer a ``segment`` by clustering L2-normalized product counts per category."""
    counts = (
        interactions.fillna("", ["category"]).groupBy("customer_id", "category").count()
    )
    per_category = F.map_from_entries(F.collect_list(F.struct("category", "count")))
    profiles, metrics = materialize_with_metrics(
        counts.groupBy("customer_id").agg(per_category.alias("products")),
        customers=F.count("*"),
    )
    if min(metrics["customers"], num_segments) < 2:
        return profiles.select("customer_id", F.lit(0).alias("segment"))
    # Collecting the categories is safe: the centroids hold one value per category anyway.
    categories = sorted(
        distinct_values(profiles.select(F.explode(F.map_keys("products"))))
    )
    dense_counts = F.transform(
        F.lit(categories), lambda key: F.coalesce(F.col("products")[key], F.lit(0.0))
    )
    vectors = profiles.select(
        "customer_id", array_to_vector(dense_counts).alias("counts")
    )
    features = Normalizer(inputCol="counts", outputCol="features").transform(vectors)
    model = fit_k_means(
        features,
        metrics["customers"],
        k=num_segments,
        seed=seed,
        tol=_CONVERGENCE_TOLERANCE,
        predictionCol="segment",
    )
    return materialize(model.transform(features).select("customer_id", "segment"))


def _rank_products_by_segment(
    segmented_df: DataFrame, assignments: DataFrame, num_segments: int
) -> DataFrame:
    """Compute the ``score`` and rank (``place``) of every sold product in every segment."""
    sizes = dict(assignments.groupBy("segment").count().collect())
    segment_size = F.get(
        F.lit([sizes.get(index, 0) for index in range(num_segments)]), "segment"
    )
    buyer_counts = (
        F.count_if(F.col("segment") == index) for index in range(num_segments)
    )
    prior = _PRIOR_MEMBERS * F.col("all_buyers") / max(sum(sizes.values()), 1)
    scored = (
        segmented_df.groupBy("product_id")
        .agg(
            F.array(*buyer_counts).alias("per_segment"),
            F.count("*").alias("all_buyers"),
        )
        .select("*", F.posexplode("per_segment").alias("segment", "buyers"))
        .withColumn(
            "score", (F.col("buyers") + prior) / (segment_size + _PRIOR_MEMBERS)
        )
        .select("segment", "product_id", "score", F.lit(1).alias("place"))
    )
    ranked = running_totals(
        scored, ["place"], [F.desc("score"), "product_id"], ["segment"]
    )
    return ranked.select(
        "segment", "product_id", "score", F.col("place_through").alias("place")
    )

"""Weighted PageRank over the product co-purchase graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.mining.baskets import TILE_SIZE, Baskets, basket_lengths
from orderlake.operators.joins import lookup, union_by_name
from orderlake.operators.ranking import running_totals
from orderlake.sources.silver import Silver
from orderlake.workspace import ScratchSpace, measured

_STEPS_PER_PASS = 4


def product_centrality(
    silver: Silver,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Compute each product's degree and PageRank ``score``, weighting edges by order count.

    Baskets of up to ``tile`` products are aggregated into edges. Larger baskets are never exploded
    into pairs: each member receives the basket's total contribution minus its own.

    Each iteration multiplies the L1 error of the scores by at most ``damping``. This bounds both
    the iterations needed to reach ``tolerance`` and the error remaining after a small update.
    """
    if not (0 < damping < 1 and tolerance > 0):
        raise ValueError(
            "The damping must lie between 0 and 1, and the tolerance above 0."
        )
    sales = silver.sales("order_id", "product_id").dropna()
    with ScratchSpace(sales.sparkSession) as scratch:
        items = scratch.keep(sales.distinct())
        large_baskets = scratch.keep(
            basket_lengths(items).where(F.col("length") > tile)
        )
        members, member_count = scratch.keep_counted(
            lookup(items, large_baskets, "order_id")
        )
        edges = scratch.keep(
            _build_edges(lookup(items, large_baskets, "order_id", "anti"), tile)
        )
        members = members if member_count else None
        nodes = _build_nodes(edges, members)
        nodes, graph_metrics = measured(
            nodes, size=F.count("*"), strength=F.sum("strength")
        )
        nodes, graph_metrics = scratch.keep(nodes), graph_metrics.get
        scratch.release(items, large_baskets)

        teleport = (1 - damping) / max(graph_metrics["size"], 1)
        strength_share = F.col("strength") / (graph_metrics["strength"] or 1)
        scores = checkpoint = nodes.withColumn(
            "score", teleport + damping * strength_share
        )
        checkpoint_interval = 1 if member_count else _STEPS_PER_PASS
        for _ in range(
            0, math.ceil(math.log(tolerance / 2, damping)), checkpoint_interval
        ):
            for _ in range(checkpoint_interval):
                scores = _pagerank_step(
                    scores, edges, members, nodes, teleport, damping
                )
            scores, metrics = measured(
                scores, moved=F.sum(F.abs(F.col("score") - F.col("previous")))
            )
            previous_checkpoint, checkpoint = checkpoint, scratch.keep(scores)
            scratch.release(previous_checkpoint)
            scores = checkpoint
            if (metrics.get["moved"] or 0) * damping / (1 - damping) <= tolerance:
                break
        degrees = nodes.select("product_id", "neighbour_count")
        return scratch.result(
            degrees.join(scores.select("product_id", "score"), "product_id")
        )


def _pagerank_step(
    scores: DataFrame,
    edges: DataFrame,
    members: DataFrame | None,
    nodes: DataFrame,
    teleport: float,
    damping: float,
) -> DataFrame:
    contribution = (F.col("score") / F.col("strength")).alias("sent")
    sources = scores.select(F.col("product_id").alias("source"), "score", contribution)
    # Self-loops subtract each product's own contribution from the large-basket totals and carry
    # its node attributes through the aggregation.
    self_loops = nodes.withColumns(
        {"source": F.col("product_id"), "weight": -F.col("giants")}
    )
    messages = [lookup(union_by_name([edges, self_loops]), sources, "source", "left")]
    if members is not None:
        contribs = lookup(
            members, sources.withColumnRenamed("source", "product_id"), "product_id"
        )
        totals = contribs.groupBy("order_id").agg(F.sum("sent").alias("sent"))
        messages.append(
            lookup(members, totals, "order_id", "left").withColumn("weight", F.lit(1))
        )
    return (
        union_by_name(messages)
        .groupBy("product_id")
        .agg(
            (teleport + damping * F.sum(F.col("weight") * F.col("sent"))).alias(
                "score"
            ),
            F.max(F.when(F.col("strength").isNotNull(), F.col("score"))).alias(
                "previous"
            ),
            F.max("strength").alias("strength"),
        )
    )


def _build_edges(items: DataFrame, tile: int) -> DataFrame:
    """Build weighted edges in both directions for each product pair co-occurring in ``items``."""
    endpoints = [("product_a", "product_b"), ("product_b", "product_a")]
    edges = (
        F.struct(F.col(a).alias("product_id"), F.col(b).alias("source"))
        for a, b in endpoints
    )
    pair_counts = Baskets(items, (), tile).meetings()
    return pair_counts.select(
        F.inline(F.array(*edges)), F.col("meetings").alias("weight")
    )


def _build_nodes(edges: DataFrame, members: DataFrame | None) -> DataFrame:
    """Compute each product's degree, weighted degree (``strength``) and large-basket count."""
    parts = [edges.withColumns({"met": F.lit(1), "giants": F.lit(0)})]
    if members is not None:
        member_weights = members.withColumns(
            {"weight": F.col("length") - 1, "giants": F.lit(1)}
        )
        parts += [member_weights, _count_large_basket_neighbours(edges, members)]
    return (
        union_by_name(parts)
        .groupBy("product_id")
        .agg(
            F.sum("met").alias("neighbour_count"),
            F.sum("weight").alias("strength"),
            F.sum("giants").alias("giants"),
        )
    )


def _count_large_basket_neighbours(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Count each large-basket member's neighbours that are not already in ``edges``, as ``met``.

    Members are indexed, and each large basket is encoded as a bitmap with 32,768 bits per bucket.
    A product's neighbours are the union of its large baskets' bitmaps, minus its own bit.
    """
    products = members.select("product_id").distinct().withColumn("one", F.lit(1))
    positions = running_totals(products, ["one"], ["product_id"]).select(
        "product_id",
        F.bitmap_bucket_number("one_through").alias("bucket"),
        F.bitmap_bit_position("one_through").alias("bit"),
    )
    bitmap = F.bitmap_construct_agg("bit").alias("bits")
    baskets = (
        lookup(members, positions, "product_id")
        .groupBy("order_id", "bucket")
        .agg(bitmap)
    )
    member_edges = lookup(edges, positions.select("product_id"), "product_id", "semi")
    sources = positions.withColumnRenamed("product_id", "source")
    adjacency = (
        lookup(member_edges, sources, "source")
        .groupBy("product_id", "bucket")
        .agg(bitmap)
    )
    edge_count = F.bitmap_count("bits").alias("counted")
    union_count = F.bitmap_count(F.bitmap_or_agg("bits"))
    return (
        union_by_name(
            [lookup(members, baskets, "order_id"), adjacency.select("*", edge_count)]
        )
        .groupBy("product_id", "bucket")
        .agg((union_count - F.zeroifnull(F.max("counted"))).alias("met"))
        .groupBy("product_id")
        .agg((F.sum("met") - 1).alias("met"))
    )

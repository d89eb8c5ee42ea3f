"""Approximate nearest-neighbour search for customers with similar product sets."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.features.spec import DEFAULT_SPEC, FeatureSpec
from orderlake.operators.joins import lookup
from orderlake.operators.ranking import running_totals
from orderlake.sources.silver import Silver
from orderlake.workspace import materialize_with_metrics

_SIGNATURE_LENGTH = 4
_MATCH_SCHEMA = "customer_id string, similar_customer_id string, jaccard double"


def similar_customers(
    silver: Silver,
    top_k: int = 5,
    min_products: int = 5,
    block: int = 128,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return up to ``top_k`` neighbours per customer, with their exact ``jaccard`` similarity.

    Customers are sorted by a MinHash signature of their products, which puts similar ones close
    together, and are compared within consecutive blocks of size ``block``. This is repeated for
    log2(customers) rounds with independent signatures, and the best matches are kept. The block
    size stays fixed even when a best seller gives most customers the same signature.
    """
    product_sets, metrics = materialize_with_metrics(
        silver.sales("customer_id", "product_id", where=spec.in_channel())
        .dropna()
        .groupBy("customer_id")
        .agg(F.collect_set(F.xxhash64("product_id")).alias("products"))
        .where(F.size("products") >= min_products),
        customers=F.count("*"),
    )
    num_rounds = (
        math.ceil(math.log2(metrics["customers"]))
        if metrics["customers"] > block
        else 1
    )
    signatures = product_sets.withColumn(
        "lineup", F.explode(F.lit(list(range(num_rounds))))
    ).select(
        "lineup",
        _minhash_signature().alias("signature"),
        "customer_id",
        F.lit(1).alias("place"),
    )
    blocks = running_totals(
        signatures, ["place"], ["signature", "customer_id"], ["lineup"]
    ).select(
        "customer_id",
        "lineup",
        F.expr(f"(place_through - 1) div {block}").alias("block"),
    )
    matches = (
        lookup(blocks, product_sets, "customer_id", "left")
        .groupBy("lineup", "block")
        .applyInArrow(_make_block_matcher(top_k), _MATCH_SCHEMA)
    )
    window = Window.partitionBy("customer_id").orderBy(
        F.desc("jaccard"), "similar_customer_id"
    )
    # Deduplication and ranking share one shuffle; each customer has at most top_k rows per round.
    return (
        matches.repartition("customer_id")
        .distinct()
        .withColumn("place", F.row_number().over(window))
        .where(F.col("place") <= top_k)
        .drop("place")
    )


def _minhash_signature() -> Column:
    """Return the MinHash signature of ``products``, seeded by the round number (``lineup``)."""

    def min_hash(position: int) -> Column:
        seed = F.col("lineup") * _SIGNATURE_LENGTH + position
        return F.array_min(
            F.transform("products", lambda product: F.xxhash64(product, seed))
        )

    return F.array(*map(min_hash, range(_SIGNATURE_LENGTH)))


def _make_block_matcher(top_k: int) -> Callable[[pa.Table], pa.Table]:
    """Build a self-contained Arrow function, so executors do not need this package installed."""

    def find_top_matches(block: pa.Table) -> pa.Table:
        block = block.sort_by("customer_id")
        ids = block["customer_id"]
        products = block["products"].combine_chunks()
        set_sizes = products.value_lengths().to_numpy()
        product_idx = products.flatten().dictionary_encode().indices.to_numpy()
        buyer_counts = np.bincount(product_idx)
        # Only products with multiple buyers in the block affect intersections, so omit the rest.
        is_shared = buyer_counts > 1
        customer_idx = np.repeat(np.arange(len(ids)), set_sizes)
        mask = is_shared[product_idx]
        purchase_matrix = np.zeros((len(ids), is_shared.sum()), np.float32)
        purchase_matrix[
            customer_idx[mask], np.cumsum(is_shared)[product_idx[mask]] - 1
        ] = 1
        intersections = (purchase_matrix @ purchase_matrix.T).astype(np.float64)
        np.fill_diagonal(intersections, 0)
        jaccard = intersections / (set_sizes[:, None] + set_sizes - intersections)

        top_idx = np.argsort(-jaccard, axis=1, kind="stable")[:, :top_k]
        scores = np.take_along_axis(jaccard, top_idx, axis=1)
        rows, ranks = np.nonzero(scores > 0)
        return pa.table(
            {
                "customer_id": ids.take(rows),
                "similar_customer_id": ids.take(top_idx[rows, ranks]),
                "jaccard": scores[rows, ranks],
            }
        )

    return find_top_matches

"""Market basket analysis: products and categories purchased in the same order."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.features.spec import DEFAULT_SPEC, FeatureSpec
from orderlake.operators.joins import lookup
from orderlake.sources.silver import Silver
from orderlake.workspace import materialize

TILE_SIZE = 256
# A product's membership in oversized baskets is a bitmask in a non-negative 32-bit integer.
_MASK_BITS = 31


@dataclass(frozen=True)
class Baskets:
    """The distinct products of each order, prepared for counting co-occurrences.

    The number of pairs is quadratic in basket size, so skew is handled in two ways, both exact.
    The few largest (oversized) baskets are never exploded into pairs: each product carries a
    bitmask of those that contain it. Any other basket with more than ``tile`` products is split
    into tiles that separate tasks can process.

    Attributes:
        items: one row per ``order_id`` and ``product_id``.
        giants: the order id and size of each oversized basket, ordered by bit position.
    """

    items: DataFrame
    giants: tuple[tuple[str, int], ...]
    tile: int

    @classmethod
    def of(cls, sales: DataFrame, most_giants: int, tile: int = TILE_SIZE) -> Baskets:
        items = materialize(sales.select("order_id", "product_id").dropna().distinct())
        large_baskets = basket_lengths(items).where(F.col("length") > tile)
        oversized_baskets = large_baskets.orderBy(F.desc("length"), "order_id").take(
            most_giants
        )
        return cls(items, tuple(map(tuple, oversized_baskets)), tile)

    def count(self) -> Column:
        """Return the number of baskets as a scalar subquery."""
        return basket_lengths(self.items).agg(F.count("*")).scalar()

    def products(self) -> DataFrame:
        """Return each product's count of ``baskets`` and oversized-basket bitmask (``giants``)."""
        bit = F.lit(0)
        for index, (order_id, _) in enumerate(self.giants):
            bit = F.when(F.col("order_id") == order_id, 1 << index).otherwise(bit)
        return self.items.groupBy("product_id").agg(
            F.count("*").alias("baskets"), F.bit_or(bit).alias("giants")
        )

    def meetings(self, candidates: DataFrame | None = None) -> DataFrame:
        """Count co-occurrences for ``product_a`` < ``product_b``, excluding oversized baskets.

        If ``candidates`` is given, all other products are filtered out before pairs are generated.
        """
        items = self.items.where(
            ~F.col("order_id").isin([order_id for order_id, _ in self.giants])
        )
        if candidates is not None:
            items = lookup(items, candidates.select("product_id"), "product_id", "semi")
        large_baskets = basket_lengths(self.items).where(F.col("length") > self.tile)
        num_chunks = F.ceil(F.coalesce("length", F.lit(1)) / self.tile)

        # A tile pairs two chunks of a basket. A small basket has one chunk, and so one tile.
        chunk = F.col("piece")
        low = F.col("low")
        high = F.col("high")
        tiles = (
            lookup(items, large_baskets, "order_id", "left")
            .withColumn("piece", F.pmod(F.hash("product_id"), num_chunks))
            .withColumn("partner", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
            .withColumns(
                {"low": F.least(chunk, "partner"), "high": F.greatest(chunk, "partner")}
            )
            .groupBy("order_id", low, high)
            .agg(
                F.collect_list(F.when(chunk == low, F.col("product_id"))).alias(
                    "lefts"
                ),
                F.collect_list(F.when(chunk == high, F.col("product_id"))).alias(
                    "rights"
                ),
            )
        )
        left, right = F.col("left"), F.col("right")
        return (
            tiles.withColumn("left", F.explode("lefts"))
            .withColumn("right", F.explode("rights"))
            .where((low < high) | (left < right))
            .groupBy(
                F.least(left, right).alias("product_a"),
                F.greatest(left, right).alias("product_b"),
            )
            .agg(F.count("*").alias("meetings"))
        )


def product_pairs(
    silver: Silver,
    min_baskets: int = 5,
    spec: FeatureSpec = DEFAULT_SPEC,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` orders, with confidence and lift.

    Fewer than ``min_baskets`` baskets are treated as oversized, so every frequent pair also
    occurs in a regular basket. Oversized baskets only add to the counts of pairs already found.
    """
    sales = silver.sales("order_id", "product_id", where=spec.in_channel())
    baskets = Baskets.of(sales, min(min_baskets - 1, _MASK_BITS), tile)
    frequent_products = baskets.products().where(F.col("baskets") >= min_baskets)
    pairs = baskets.meetings(frequent_products)
    for side in ("a", "b"):
        columns = (f"product_{side}", f"baskets_{side}", f"giants_{side}")
        pairs = lookup(
            pairs, frequent_products.toDF(*columns), f"product_{side}", "left"
        )

    pair_count = F.col("meetings") + F.bit_count(
        F.col("giants_a").bitwiseAND(F.col("giants_b"))
    )
    return pairs.where(pair_count >= min_baskets).select(
        "product_a",
        "product_b",
        pair_count.alias("pair_count"),
        (pair_count / F.col("baskets_a")).alias("confidence_ab"),
        (pair_count / F.col("baskets_b")).alias("confidence_ba"),
        (pair_count / F.col("baskets_a") * baskets.count() / F.col("baskets_b")).alias(
            "lift"
        ),
    )


def frequent_category_sets(
    silver: Silver,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 200),
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Mine category itemsets that meet both ``min_baskets`` and ``min_support`` with FP-Growth.

    Infrequent categories are pruned before baskets are built, which bounds the basket size.
    """
    sales = silver.sales("order_id", "product_category", where=spec.in_channel())
    items = materialize(sales.dropna().distinct())
    basket_count = items.select("order_id").distinct().count()
    min_count = max(min_baskets, math.ceil(min_support * basket_count))
    if basket_count < min_count:
        itemsets = items.limit(0).selectExpr(
            "array(product_category) AS items", "0 AS freq"
        )
    else:
        categories = items.groupBy("product_category").agg(
            (F.count("*") >= min_count).alias("common")
        )
        baskets = (
            lookup(items, categories, "product_category", "left")
            .groupBy("order_id")
            .agg(
                F.collect_list(
                    F.when(F.col("common"), F.col("product_category"))
                ).alias("items")
            )
        )
        # Subtract 0.5 so that FPGrowth rounds the support threshold up to exactly min_count.
        fp_growth = FPGrowth(minSupport=(min_count - 0.5) / basket_count)
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.select(
        F.sort_array("items").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("freq").cast("long").alias("basket_count"),
        F.try_divide("freq", F.lit(basket_count)).alias("support"),
    )


def basket_lengths(items: DataFrame) -> DataFrame:
    """Return the basket size (``length``) of each ``order_id``."""
    return items.groupBy("order_id").agg(F.count("*").alias("length"))

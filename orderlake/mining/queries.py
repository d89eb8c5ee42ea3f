"""Entry points for running pattern mining queries on a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.mining import accounts, baskets, centrality, lookalikes, sketches
from orderlake.sources.silver import Deliveries
from orderlake.workspace import new_scratch_path, store


def approx_category_reach(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per category over a rolling three-month window.

    The underlying monthly sketches are written to ``output`` for reuse with other periods.
    """
    deliveries = Deliveries.from_extracts(spark, folder)
    monthly_sketches = sketches.monthly_buyer_sketches(deliveries)
    stored_sketches = store(
        monthly_sketches, output or new_scratch_path(spark, "buyer-sketches")
    )
    return sketches.trailing_reach(stored_sketches, deliveries.latest_date)


def approx_ticket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per channel and month."""
    return sketches.ticket_quantiles(Deliveries.from_extracts(spark, folder).orders)


def approx_frequent_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent customer-product pairs (heavy hitters) in the order lines."""
    return sketches.frequent_purchases(Deliveries.from_extracts(spark, folder))


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-purchased product pairs with confidence and lift, for cross-selling."""
    return baskets.product_pairs(Deliveries.from_extracts(spark, folder))


def frequent_category_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return all frequent itemsets of categories purchased in the same order."""
    return baskets.frequent_category_sets(Deliveries.from_extracts(spark, folder))


def product_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Score products by their PageRank in the co-purchase graph."""
    return centrality.product_centrality(Deliveries.from_extracts(spark, folder))


def similar_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to five similar customers for each customer."""
    return lookalikes.similar_customers(Deliveries.from_extracts(spark, folder))


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts into businesses by shared tax ids and phone numbers."""
    return accounts.linked_accounts(Deliveries.from_extracts(spark, folder).customers)

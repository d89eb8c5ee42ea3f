"""End-to-end model runs on a folder of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.features.customers import active, customer_features
from orderlake.models import (
    clusters,
    demand,
    lifetime,
    next_quarter,
    recommendations,
    uplift,
)
from orderlake.sources.silver import Deliveries
from orderlake.workspace import materialize, new_scratch_path, store


def customer_clusters(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Cluster active customers into five segments; save centroids and scaling to ``output_path``."""
    features = materialize(
        active(customer_features(Deliveries.from_extracts(spark, folder)))
    )
    model = store(
        clusters.fit_clusters(features),
        output_path or new_scratch_path(spark, "clusters"),
    )
    return clusters.assign_clusters(features, model)


def churn_scores(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Return the latest quarter's predicted and actual churn; save the model to ``output_path``."""
    train_df, test_df = next_quarter.backtest_split(
        Deliveries.from_extracts(spark, folder)
    )
    model = next_quarter.fit_churn(train_df)
    model.save(output_path or new_scratch_path(spark, "churn-model"))
    return next_quarter.score_churn(model, test_df).select(
        "customer_id", "churn_probability", (F.col("next_orders") == 0).alias("churned")
    )


def churn_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Return next-quarter churn probability and sales at risk for currently active customers."""
    return next_quarter.score_active_customers(Deliveries.from_extracts(spark, folder))


def spend_forecast(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Return the latest quarter's predicted and actual sales; save the model to ``output_path``."""
    train_df, test_df = next_quarter.backtest_split(
        Deliveries.from_extracts(spark, folder)
    )
    model = next_quarter.fit_spend(train_df)
    model.save(output_path or new_scratch_path(spark, "spend-model"))
    return next_quarter.score_spend(model, test_df).select(
        "customer_id", "predicted_sales", F.col("next_sales").alias("actual_sales")
    )


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten unpurchased products per customer, using data as of three months ago."""
    purchases = recommendations.purchases_until_cutoff(
        Deliveries.from_extracts(spark, folder)
    )
    return recommendations.recommend_products(purchases)


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual weekly units per category for the last eight complete weeks."""
    return demand.category_demand_backtest(Deliveries.from_extracts(spark, folder))


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each product's price elasticity from ordered quantities and prices paid."""
    return demand.price_elasticity(Deliveries.from_extracts(spark, folder))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each customer's probability of still being active and discounted future sales."""
    rfm_df = materialize(lifetime.rfm_summary(Deliveries.from_extracts(spark, folder)))
    return lifetime.lifetime_values(rfm_df, lifetime.fit_buying_model(rfm_df))


def promo_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each customer's incremental units and net sales from promoting an order line."""
    return uplift.promo_uplift(Deliveries.from_extracts(spark, folder))

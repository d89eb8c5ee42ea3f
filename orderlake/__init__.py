"""Spark medallion pipeline (Bronze, Silver, Gold) that builds customer features from raw orders."""

from orderlake.features.customers import customer_features
from orderlake.features.spec import FeatureSpec
from orderlake.plans.medallion import build_gold, build_silver, load_bronze, refresh
from orderlake.sources.lake import Lake
from orderlake.sources.silver import Deliveries, Silver

__all__ = [
    "Deliveries",
    "FeatureSpec",
    "Lake",
    "Silver",
    "build_gold",
    "build_silver",
    "customer_features",
    "load_bronze",
    "refresh",
]

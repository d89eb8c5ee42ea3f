"""Entry points for building tables from a folder of extracts.

Each writes to ``output``, by default a new shared scratch path, and returns a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.entities import LOAD_TIME
from orderlake.operators.modelling import FACT_KEY
from orderlake.plans import medallion
from orderlake.plans.dimensions import customer_history, price_history
from orderlake.sources.grid import DATA_FILE, GridTable
from orderlake.sources.lake import Lake
from orderlake.sources.silver import Deliveries
from orderlake.workspace import new_scratch_path, store


def silver_layer(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Restore Bronze from the extracts, build Silver from it, and return the fact table."""
    lake = Lake(spark, output or new_scratch_path(spark, "lake"))
    medallion.restore_bronze(Deliveries.from_extracts(spark, folder), lake)
    return medallion.build_silver(lake).drop(LOAD_TIME)


def gold_layer(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the fact table from the extracts, build Gold from it, and return ``dim_features``."""
    lake = Lake(spark, output or new_scratch_path(spark, "lake"))
    with lake.rebuilding("silver"):
        lake.replace("fact_order_line", Deliveries.from_extracts(spark, folder).fact)
    return medallion.build_gold(lake)


def fact_data_skipping(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the fact table clustered by customer, product and date; return each row's data file."""
    cluster_columns = ("customer_id", "product_id", "order_date")
    table = GridTable(
        spark, output or new_scratch_path(spark, "fact-grid"), cluster_columns
    )
    table.overwrite(Deliveries.from_extracts(spark, folder).fact)
    return table.read().select(
        *FACT_KEY, *cluster_columns, "line_net_amount", DATA_FILE
    )


def dim_customer_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each customer's channel and zone."""
    history = customer_history(Deliveries.from_extracts(spark, folder))
    return store(history, output or new_scratch_path(spark, "customer-history"))


def dim_price_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each product's list price."""
    history = price_history(Deliveries.from_extracts(spark, folder))
    return store(history, output or new_scratch_path(spark, "price-history"))

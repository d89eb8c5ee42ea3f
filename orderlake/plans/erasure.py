"""Permanent erasure of customers and their orders from every stored layer.

The ids are added to the lake's suppression list first. From then on no load can reingest them, and
the lake is considered inconsistent until the rows are deleted, so an interrupted job is safe to
rerun. Raw files and tables outside the lake are not modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.entities import ORDERS
from orderlake.features.spec import DEFAULT_SPEC, FeatureSpec
from orderlake.functions.dates import window_start
from orderlake.plans.medallion import build_gold, build_silver, count_table_rows
from orderlake.sources.lake import QUARANTINE_TABLE, Lake
from orderlake.sources.silver import Silver
from orderlake.sources.suppression import PERSONAL_ID_COLUMNS
from orderlake.workspace import ScratchSpace

RETENTION_MONTHS = 12


def expired_customers(silver: Silver, months: int = RETENTION_MONTHS) -> DataFrame:
    """Return each ``customer_id`` whose last order is ``months`` or more before the latest overall.

    Orders from all channels count. A customer without a dated order never expires.
    """
    customer_orders = silver.orders.dropna(subset=["customer_id"])
    last_orders = customer_orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order")
    )
    is_expired = F.col("last_order") <= window_start(silver.latest_date, months)
    return last_orders.where(is_expired).select("customer_id")


def erase_expired(
    lake: Lake, months: int = RETENTION_MONTHS, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Erase the :func:`expired_customers` and report row counts for each of the nine tables.

    The columns are ``layer``, ``table_name``, ``rows_before``, ``rows_after`` and the number of
    ``expired_customers``. Any previously interrupted erasure is completed first.
    """
    complete_erasures(lake, spec)
    with ScratchSpace(lake.spark) as scratch:
        counts_before = scratch.keep(
            count_table_rows(lake).withColumnRenamed("row_count", "rows_before")
        )
        expired_df, expired_count = scratch.keep_counted(
            expired_customers(lake.silver(), months)
        )
        erase_customers(lake, expired_df, spec)
        counts_after = count_table_rows(lake).withColumnRenamed(
            "row_count", "rows_after"
        )
        report = counts_before.join(counts_after, ["layer", "table_name"])
        return scratch.result(
            report.withColumn("expired_customers", F.lit(expired_count).cast("long"))
        )


def erase_customers(
    lake: Lake, customers: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> None:
    """Erase each ``customer_id`` in ``customers``. If all are already erased, no table is written.

    Deletes from Bronze their accounts, every order header that references them, and all headers
    and lines of orders whose clean record belongs to them, including invalid and duplicate rows.
    An order that was reassigned to another customer is retained. Silver and Gold are rebuilt from
    the remaining data, using ``spec`` for Gold.

    Raises:
        UnfinishedLayerError: if an interrupted load left Bronze incomplete.
    """
    lake.finish_rewrite()
    lake.origin("bronze")
    lake.suppression.add(lake.read(ORDERS.name), customers)
    complete_erasures(lake, spec)


def complete_erasures(lake: Lake, spec: FeatureSpec = DEFAULT_SPEC) -> None:
    """Rewrite each layer that was built before the latest addition to the suppression list."""
    lake.finish_rewrite()
    origin = lake.less_erasures(lake.origin("bronze"))
    suppression = lake.suppression
    # A copy staged by an interrupted run may contain customers who have since been erased.
    if lake.has_staged_copy() or not lake.was_built_from("bronze", origin):
        retained = {
            entity.name: suppression.leave_out(lake.read(entity.name), entity)
            for entity in PERSONAL_ID_COLUMNS
        }
        if lake.has_quarantine():
            retained[QUARANTINE_TABLE] = suppression.leave_out_lines(lake.quarantine())
        lake.rewrite_bronze(retained, origin)
    if not lake.was_built_from("silver", origin):
        build_silver(lake)
    if not lake.was_built_from("gold", origin):
        build_gold(lake, spec)

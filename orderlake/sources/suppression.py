"""Tracks IDs erased from a lake, which all subsequent loads must exclude."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.entities import CUSTOMERS, LINES, ORDERS, PRODUCTS, Entity
from orderlake.operators.cleaning import clean
from orderlake.operators.joins import lookup, union_by_name
from orderlake.sources.landing import matches_entity
from orderlake.sources.ledger import ENTRY, Ledger

# Columns that can link a raw row to an erased customer.
PERSONAL_ID_COLUMNS = {
    ORDERS: ("customer_id", "order_id"),
    LINES: ("order_id",),
    CUSTOMERS: ("customer_id",),
}


class SuppressionList:
    """An append-only list of erased customers and their orders. IDs are matched exactly.

    Order lines have no customer ID, so order IDs are stored too: once the order headers are
    deleted, nothing else links a line to an erased customer.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._ledger = Ledger(spark, path)

    def additions(self) -> int:
        """Return the number of appends committed to the list."""
        return self._ledger.latest()

    def ids(self, column: str) -> DataFrame:
        """Return the erased ``customer_id`` or ``order_id`` values. The list must not be empty."""
        entries = self._ledger.read().where(F.col("kind") == column)
        return entries.select(F.col("id").alias(column))

    def add(self, raw_orders: DataFrame, customers: DataFrame | None = None) -> None:
        """Suppress ``customers`` and any ``raw_orders`` whose cleaned record has an erased customer.

        All IDs are committed atomically. Null and already suppressed IDs are ignored.
        """
        existing_dfs = [self._ledger.read().drop(ENTRY)] if self.additions() else []
        customer_dfs = [df.where(F.col("kind") == "customer_id") for df in existing_dfs]
        customer_dfs += (
            [] if customers is None else [_entries(customers, "customer_id")]
        )
        if not customer_dfs:
            return
        erased_customers = union_by_name(customer_dfs).select(
            F.col("id").alias("customer_id")
        )
        # Only orders with at least one raw record referencing an erased customer need cleaning.
        candidate_ids = lookup(
            raw_orders, erased_customers, "customer_id", "semi"
        ).select("order_id")
        orders = clean(
            lookup(raw_orders, candidate_ids.distinct(), "order_id", "semi"), ORDERS
        )
        new_entries = union_by_name(
            [
                *customer_dfs,
                _entries(
                    lookup(orders, erased_customers, "customer_id", "semi"), "order_id"
                ),
            ]
        )
        for df in existing_dfs:
            new_entries = lookup(new_entries, df, ["kind", "id"], "anti")
        self._ledger.append(new_entries.distinct(), even_if_empty=False)

    def leave_out(self, raw_df: DataFrame, entity: Entity) -> DataFrame:
        """Return the raw rows that reference no erased ID, including invalid and duplicate rows."""
        for column in PERSONAL_ID_COLUMNS.get(entity, ()) if self.additions() else ():
            raw_df = lookup(raw_df, self.ids(column), column, "anti")
        return raw_df

    def leave_out_lines(self, malformed: DataFrame) -> DataFrame:
        """Drop ``malformed`` lines that contain an erased ID delimited by separators or quotes.

        Their fields cannot be parsed reliably, so an ID matches at any position in the line.
        """
        if not self.additions():
            return malformed
        line_key = ["file_name", "line_no"]
        token = F.explode(F.split("line_text", '[,;"]'))
        tokens = malformed.where(~matches_entity(PRODUCTS)).select(
            *line_key, token.alias("id")
        )
        matched_tokens = lookup(tokens, self._ledger.read().select("id"), "id", "semi")
        return lookup(malformed, matched_tokens.select(*line_key), line_key, "anti")


def _entries(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.lit(column).alias("kind"), F.col(column).alias("id")).dropna()

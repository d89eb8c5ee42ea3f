"""Entity resolution for accounts that belong to the same business."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.graphs import connected_components
from orderlake.operators.joins import lookup
from orderlake.workspace import materialize


def linked_accounts(
    customers: DataFrame, identifier_cols: Sequence[str] = ("tax_id", "phone")
) -> DataFrame:
    """Group accounts that are transitively connected by shared values in ``identifier_cols``.

    A group's id is its minimum ``customer_id``. Accounts sharing a value are each linked to the one
    with the lowest id rather than pairwise, so a franchise adds only one edge per account.
    """
    accounts = materialize(
        customers.select("customer_id", *identifier_cols).dropna(subset=["customer_id"])
    )
    identifiers = accounts.unpivot(
        "customer_id", list(identifier_cols), "kind", "value"
    ).dropna()
    shared_identifiers = (
        identifiers.groupBy("kind", "value")
        .agg(F.min("customer_id").alias("b"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    edges = lookup(
        identifiers, shared_identifiers, ["kind", "value"]
    ).withColumnRenamed("customer_id", "a")

    members = materialize(connected_components(edges)).withColumnRenamed(
        "node", "customer_id"
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return accounts.join(
        lookup(members, groups, "component"), "customer_id", "left"
    ).select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )

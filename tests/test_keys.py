"""Tests that surrogate keys are stable across loads and orders join the right customer version."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from orderlake.plans.keyed_orders import KeyedOrders
from orderlake.sources.keys import KeyRegistry
from orderlake.statements import load_statement
from tests.comparing import assert_matches_sql, assert_rows
from tests.samples import customer, header
from tests.test_incremental import data_files, split_into_batches

VERSION_COLUMNS = ["customer_id", "valid_from", "canal", "sales_zone"]


def get_surrogate_keys(star_schema: KeyedOrders) -> dict[tuple, int]:
    return {
        row[:-1]: row[-1]
        for row in star_schema.versions.read()[
            [*VERSION_COLUMNS, "customer_key"]
        ].collect()
    }


def test_surrogate_keys_are_dense_and_stable_regardless_of_partitioning(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    registry = KeyRegistry(spark, str(tmp_path), ["id"], "key")
    assert registry.assign(spark.range(0)).collect() == []

    even_ids_df = spark.range(0, 4000, 2).repartition(5)
    assert_rows(
        registry.assign(even_ids_df.union(even_ids_df)),
        [(2 * n, n + 1) for n in range(2000)] * 2,
    )
    assert len(data_files(tmp_path / "_entry=2")) > 1

    next_batch_df = spark.createDataFrame([(3998,), (7,), (None,), (-1,)], "id long")
    for _ in range(2):
        assert_rows(
            registry.assign(next_batch_df),
            [(3998, 2000), (None, 2001), (-1, 2002), (7, 2003)],
        )
    assert len(list(tmp_path.glob("*/_committed-*"))) == 3


def test_late_arriving_customers_and_corrections_remap_orders_and_preserve_keys(
    spark, deliver, tmp_path
):
    star_schema = KeyedOrders(spark, str(tmp_path / "star"))
    customers = [
        customer("C1", sales_zone="north", on="2024-02-01"),
        customer("C1", sales_zone="north", on="2024-05-01"),
    ]
    orders = [
        header("before", day="2024-01-31"),
        header("march", day="2024-03-01"),
        header("undated", day=None),
        header("waiting", "C2"),
        header("moved"),
        header(None, None),
    ]
    star_schema.load(deliver(customers=customers, orders_header=orders))
    initial_keys = get_surrogate_keys(star_schema)
    assert initial_keys == {(None,) * 4: 0, ("C1", date(2024, 2, 1), None, "north"): 1}

    # The late-arriving March record turns the unchanged May record into a new version.
    late_customers = [
        customer("C1", sales_zone="south", on="2024-03-01"),
        customer("C2", on="2024-07-01"),
    ]
    star_schema.load(
        deliver(
            customers=late_customers,
            orders_header=[header("moved", "c1", on="2024-07-01")],
        )
    )
    assert initial_keys.items() <= get_surrogate_keys(star_schema).items()
    assert_rows(
        star_schema.read()[
            "order_id", "match_kind", "valid_from", "sales_zone", "customer_key"
        ],
        [
            ("before", "earliest", date(2024, 2, 1), "north", 1),
            ("march", "in_force", date(2024, 3, 1), "south", 2),
            ("undated", "undated", date(2024, 5, 1), "north", 3),
            ("waiting", "earliest", date(2024, 7, 1), None, 4),
            ("moved", "unknown", None, None, 0),
            (None, "unknown", None, None, 0),
        ],
    )


def test_out_of_order_loads_recover_from_crash_and_are_idempotent(
    spark, awkward, tmp_path, monkeypatch
):
    star_schema, (first_batch, second_batch) = KeyedOrders(
        spark, str(tmp_path)
    ), split_into_batches(spark, awkward, 2)
    star_schema.load(first_batch)
    initial_keys = get_surrogate_keys(star_schema)

    def simulate_crash(*_) -> None:
        raise RuntimeError("killed")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="killed"):
        patched.setattr(star_schema.orders, "upsert", simulate_crash)
        star_schema.load(second_batch)
    star_schema.load(second_batch)

    keys = get_surrogate_keys(star_schema)
    versions_df = star_schema.versions.read().where(F.col("customer_key") > 0)
    assert_matches_sql(
        versions_df.drop("customer_key"),
        awkward,
        load_statement("dim_customer_history"),
    )
    matched_df = star_schema.read()[
        "order_id", "match_kind", "valid_from", "account_canal", "sales_zone"
    ]
    assert_matches_sql(matched_df, awkward, load_statement("order_versions"))
    assert all(keys.get(version, key) == key for version, key in initial_keys.items())
    assert len(set((initial_keys | keys).values())) == len(initial_keys | keys)

    files_before = data_files(tmp_path / "fact_order")
    star_schema.load(first_batch)
    assert (
        get_surrogate_keys(star_schema) == keys
        and data_files(tmp_path / "fact_order") == files_before
    )

"""Tests for cleaning, joins, ranking and connected components on small hand-built inputs."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from orderlake.entities import LINES, ORDERS
from orderlake.operators.cleaning import clean
from orderlake.operators.graphs import connected_components
from orderlake.operators.joins import lookup
from orderlake.operators.modelling import build_fact
from orderlake.operators.ranking import (
    contains_quantile,
    flag_max_per_key,
    running_totals,
    value_ranks,
)
from orderlake.sources.silver import Deliveries, StoredSilver
from tests.comparing import assert_rows
from tests.samples import customer, header, line

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_deduplication_keeps_latest_valid_record_and_breaks_ties_by_value(deliver):
    orders = deliver(
        orders_header=[
            header("corrected", amount=9, on="2024-01-01"),
            header("corrected", amount=1, on="2024-02-01"),
            header("corrected", amount=-5, on="2024-03-01"),
            header("tied", None, amount=99),
            header("tied", "C1", amount=9),
            header("tied", "C1", amount=10),
            header(None, amount=3),
            header("", amount=4),
            header("never valid", amount="NaN"),
        ]
    ).orders
    expected = [("corrected", 1.0), ("tied", 10.0), (None, 4.0)]
    assert_rows(orders.select("order_id", "order_net_amount"), expected)


def test_deduplication_does_not_fill_nulls_from_older_versions(deliver):
    versions = [
        customer("C1", phone="1"),
        customer("C1", canal="moderno", on="2024-02-01"),
    ]
    assert_rows(
        deliver(customers=versions).customers.select("canal", "phone"),
        [("moderno", None)],
    )


def test_clean_is_invariant_to_row_order_and_duplicates(spark, awkward):
    raw_df = Deliveries.from_extracts(spark, awkward).records(LINES)
    shuffled_df = raw_df.union(raw_df).repartition(5).sortWithinPartitions(F.rand(1))
    assert_rows(clean(shuffled_df, LINES), clean(raw_df, LINES).collect())


def test_undeclared_columns_pass_through(deliver):
    df = (
        deliver(orders_header=[header("O1")])
        .records(ORDERS)
        .withColumn("route no.", F.lit("7"))
    )
    assert clean(df, ORDERS).first()["route no."] == "7"


def test_build_fact_rejects_ambiguous_columns(deliver):
    deliveries = deliver(orders_header=[header("O1")], orders_detail=[line("O1")])
    with pytest.raises(ValueError, match="Canal"):
        build_fact(deliveries.orders, deliveries.lines.withColumn("Canal", F.lit("x")))


@pytest.mark.parametrize("few", [False, True])
def test_sales_from_deliveries_match_stored_fact(spark, awkward, few):
    deliveries = Deliveries.from_extracts(spark, awkward)
    columns = ("order_date", "product_id", "order_id")
    is_recent = F.col("order_date") > "2025-01-01"
    expected = StoredSilver(deliveries.fact).sales(*columns, where=is_recent).collect()
    assert expected
    assert_rows(deliveries.sales(*columns, where=is_recent, few=few), expected)


@pytest.mark.parametrize(
    ("how", "null_matches", "expected"),
    [
        ("inner", False, [("a", 1)]),
        ("inner", True, [("a", 1), (None, 2)]),
        ("left", False, [("a", 1), ("", None), (None, None)]),
        ("anti", False, [("",), (None,)]),
        ("anti", True, [("",)]),
        ("semi", False, [("a",)]),
    ],
)
def test_lookup_is_null_safe_only_when_enabled(spark, how, null_matches, expected):
    df = spark.sql("VALUES ('a'), (''), (NULL) AS t(key)")
    lookup_df = spark.sql("VALUES ('a', 1), (NULL, 2) AS t(key, value)")
    assert_rows(lookup(df, lookup_df, "key", how, null_matches=null_matches), expected)


@pytest.mark.parametrize("within", [(), ("group",)])
def test_running_totals_continue_across_range_partitions(spark, settings, within):
    settings(NO_COALESCE_CONF)
    rng = random.Random(1)
    groups = ["hot"] * 8 + ["a", "z", None]
    rows = [
        (rng.choice(groups), position, rng.randint(-3, 9)) for position in range(500)
    ]
    df = spark.createDataFrame(rows, "group string, place int, weight long")
    expected = []
    for group in set(groups) if within else [None]:
        group_rows = [row for row in rows if not within or row[0] == group]
        sums = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, running_sum, sums[-1]) for row, running_sum in zip(group_rows, sums)
        ]
    assert_rows(running_totals(df, ["weight"], ["place"], within), expected)


def test_value_ranks_find_exact_lower_medians(spark, settings):
    settings(NO_COALESCE_CONF)
    rng = random.Random(2)
    groups = {
        size: sorted(rng.randint(0, 60) for _ in range(size))
        for size in (1, 2, 5, 6, 400)
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    ranks = value_ranks(
        spark.createDataFrame(rows, "size int, value int"), "value", ["size"]
    )
    expected = [(size, values[(size - 1) // 2]) for size, values in groups.items()]
    assert_rows(ranks.where(contains_quantile(1, 2)).select("size", "value"), expected)


def test_flag_max_per_key_flags_one_row_on_ties(spark):
    df = spark.range(900).selectExpr(
        "nullif(id % 3, 0) key", "id % 2 value", "id % 7 heat"
    )
    flagged_df = flag_max_per_key(df, ["key"], F.col("value"), "heat", "best")
    assert flagged_df.count() == 900
    assert_rows(
        flagged_df.where("best").select("key", "value"), [(None, 1), (1, 1), (2, 1)]
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(1999, leaf) for leaf in range(1000, 1200)]
    edges += [(rng.randint(2000, 2300), rng.randint(2000, 2300)) for _ in range(150)]
    components = {node: {node} for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        if a != b:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))

    labels = connected_components(spark.createDataFrame(edges, "a int, b int"))
    actual = labels.groupBy("component").agg(F.collect_list("node")).collect()
    expected = {frozenset(component) for component in components.values()}
    assert sorted(sorted(row[1]) for row in actual) == sorted(map(sorted, expected))

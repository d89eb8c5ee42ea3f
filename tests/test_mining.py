"""Tests comparing approximate and graph algorithms with exact brute-force results."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake.mining import baskets, centrality, lookalikes, queries, sketches
from orderlake.sources.silver import Deliveries, StoredSilver
from orderlake.statements import load_statement
from orderlake.workspace import ScratchSpace
from tests import samples
from tests.comparing import assert_matches_sql, assert_rows, sql_rows

parametrize_datasets = pytest.mark.parametrize("data", ["medium", "awkward"])


def long_baskets() -> list[list[str]]:
    """Return nine large overlapping baskets, small ones (some with duplicates) and a singleton."""
    rng = random.Random(4)
    products = [f"P{number:02}" for number in range(40)]
    contents = [
        rng.sample(products, size) for size in (38, 30, 25, 22, 20, 15, 12, 9, 7)
    ]
    contents[0] += ["only here", "here too"]
    return contents + [rng.choices(products[:12], k=3) for _ in range(60)] + [["alone"]]


def reference_pagerank(folder: str) -> list[tuple]:
    edges = sql_rows(
        folder,
        """-- needs: fact_order_line
        SELECT a.product_id, b.product_id, count(DISTINCT order_id)
        FROM fact_order_line AS a JOIN fact_order_line AS b USING (order_id)
        WHERE a.product_id <> b.product_id GROUP BY ALL""",
    )
    index = {node: i for i, node in enumerate({edge[0] for edge in edges})}
    num_nodes = len(index)
    weights = np.zeros((num_nodes, num_nodes))
    for a, b, order_count in edges:
        weights[index[a], index[b]] = order_count
    coefficients = np.eye(num_nodes) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(num_nodes, 0.15 / num_nodes))
    return [
        (node, int((weights[i] > 0).sum()), float(scores[i]))
        for node, i in index.items()
    ]


@parametrize_datasets
def test_approx_reach_is_within_five_percent(spark, request, data):
    folder = request.getfixturevalue(data)
    exact = sql_rows(
        folder,
        """-- needs: fact_order_line, dim_date
        SELECT date::DATE, product_category, count(DISTINCT customer_id)
        FROM (SELECT DISTINCT date_trunc('month', date) AS date FROM dim_date)
        JOIN fact_order_line ON date_diff('month', order_date, date) BETWEEN 0 AND 2
        WHERE canal = 'tradicional' AND customer_id IS NOT NULL AND product_category IS NOT NULL
        GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row[2]
        for row in queries.approx_category_reach(spark, folder).collect()
    }
    assert set(estimates) == {row[:2] for row in exact}
    assert all(abs(estimates[row[:2]] - row[2]) <= 0.05 * row[2] for row in exact)


@parametrize_datasets
def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, request, data
):
    folder = request.getfixturevalue(data)
    groups = sql_rows(
        folder,
        """-- needs: clean_orders
        SELECT canal, date_trunc('month', order_date)::DATE, list_sort(list(order_net_amount))
        FROM clean_orders WHERE order_date IS NOT NULL GROUP BY ALL""",
    )
    amounts_by_group = {group[:2]: group[2] for group in groups}
    rows = queries.approx_ticket_quantiles(spark, folder).collect()
    assert len(rows) == 3 * len(amounts_by_group)
    for row in rows:
        amounts = amounts_by_group[row.canal, row.order_month]
        assert row.order_count == len(amounts) and row.amount in amounts
        assert 100 * bisect_left(amounts, row.amount) <= (row.percentile + 1) * len(
            amounts
        )
        assert 100 * bisect_right(amounts, row.amount) >= (row.percentile - 1) * len(
            amounts
        )


@pytest.mark.parametrize(
    ("data", "share"), [("large", 0.0005), ("medium", 0.004), ("awkward", 0.01)]
)
def test_frequent_purchases_are_within_error_bounds(spark, request, data, share):
    folder = request.getfixturevalue(data)
    pair_counts = sql_rows(
        folder,
        """-- needs: fact_order_line
        SELECT customer_id, product_id, count(*) FROM fact_order_line
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL""",
    )
    exact = {row[:2]: row[2] for row in pair_counts}
    total_lines = sum(exact.values())
    rows = sketches.frequent_purchases(
        Deliveries.from_extracts(spark, folder), share
    ).collect()
    frequent_pairs = {
        pair for pair, count in exact.items() if count >= share * total_lines
    }
    assert frequent_pairs and frequent_pairs <= {row[:2] for row in rows}
    for row in rows:
        assert (
            row.total_lines == total_lines and exact[row[:2]] >= share * total_lines / 2
        )
        assert abs(row.approx_lines - exact[row[:2]]) <= share * total_lines / 2


def test_pair_counts_are_exact_with_large_baskets_and_tiling(spark, extracts):
    folder = extracts(**samples.baskets(long_baskets()))
    pairs = baskets.product_pairs(Deliveries.from_extracts(spark, folder), tile=4)
    assert_matches_sql(pairs, folder, load_statement("product_pairs"))


def test_oversized_basket_is_not_exploded_into_pairs(deliver):
    contents = [[f"P{number}" for number in range(5000)], ["P1", "P2"]]
    sales = deliver(**samples.baskets(contents)).sales("order_id", "product_id")
    assert_rows(baskets.Baskets.of(sales, most_giants=1).meetings(), [("P1", "P2", 1)])


@pytest.mark.parametrize("data", ["small", "awkward"])
def test_centrality_matches_reference_pagerank(spark, request, data):
    folder = request.getfixturevalue(data)
    assert_rows(queries.product_centrality(spark, folder), reference_pagerank(folder))


@pytest.mark.parametrize(
    ("contents", "tile"),
    [
        (long_baskets(), 4),
        ([[f"P{n}", f"P{n + 1}"] for n in range(12)] + [["A", "B"]], 256),
    ],
    ids=["giants", "slowly mixing chain"],
)
def test_centrality_is_exact_on_dense_and_slowly_mixing_graphs(
    spark, extracts, contents, tile
):
    folder = extracts(**samples.baskets(contents))
    scores = centrality.product_centrality(
        Deliveries.from_extracts(spark, folder), tile=tile
    )
    assert_rows(scores, reference_pagerank(folder))


def test_centrality_is_exact_on_oversized_baskets_without_materializing_pairs(
    deliver, monkeypatch
):
    starts = range(0, 6000, 1000)
    contents = [range(start, start + 5000) for start in starts] + [
        [0, 1],
        [0, 9999, 10_000],
    ]
    incidence = np.zeros((len(contents), 10_001))
    for row, basket in zip(incidence, contents):
        row[list(basket)] = 1
    self_loops = incidence.sum(axis=0)
    scores = np.full(10_001, 1 / 10_001)
    for _ in range(300):
        contribs = scores / (incidence.T @ incidence.sum(axis=1) - self_loops)
        scores = 0.15 / 10_001 + 0.85 * (
            incidence.T @ (incidence @ contribs) - self_loops * contribs
        )
    degrees = [
        int(incidence[column > 0].any(axis=0).sum()) - 1 for column in incidence.T
    ]

    writes, original_keep = [], ScratchSpace.keep

    def spy_keep(scratch, df):
        table = original_keep(scratch, df)
        writes.append((table.count(), len(scratch._tables)))
        return table

    monkeypatch.setattr(ScratchSpace, "keep", spy_keep)
    result = centrality.product_centrality(
        deliver(**samples.baskets(contents)), tolerance=1e-8
    )
    rows = sorted(
        (int(node), degree, score) for node, degree, score in result.collect()
    )
    assert [degree for _, degree, _ in rows] == degrees
    assert np.abs([score for *_, score in rows] - scores).sum() <= 1e-8
    assert (
        max(size for size, _ in writes) <= 30_005
        and max(tables for _, tables in writes) <= 5
    )


def test_centrality_rejects_invalid_damping_factor(deliver):
    with pytest.raises(ValueError, match="damping"):
        centrality.product_centrality(deliver(), damping=1.0)


@pytest.mark.parametrize(
    ("data", "block"), [("large", 128), ("medium", 16), ("awkward", 128)]
)
def test_similar_customers_approximate_brute_force_top_k(spark, request, data, block):
    folder = request.getfixturevalue(data)
    product_sets = dict(
        sql_rows(
            folder,
            """-- needs: fact_order_line
            SELECT customer_id, list(DISTINCT product_id) FROM fact_order_line
            WHERE canal = 'tradicional' AND customer_id IS NOT NULL AND product_id IS NOT NULL
            GROUP BY ALL HAVING count(DISTINCT product_id) >= 5""",
        )
    )
    row_index = {customer_id: i for i, customer_id in enumerate(product_sets)}
    col_index = {
        product: i for i, product in enumerate(set().union(*product_sets.values()))
    }
    purchases = np.zeros((len(row_index), len(col_index)))
    for customer_id, products in product_sets.items():
        purchases[
            row_index[customer_id], [col_index[product] for product in products]
        ] = 1
    intersections = purchases @ purchases.T
    sizes = purchases.sum(axis=1)
    jaccard = intersections / (sizes[:, None] + sizes - intersections)
    np.fill_diagonal(jaccard, 0)

    neighbours = defaultdict(dict)
    matches = lookalikes.similar_customers(
        Deliveries.from_extracts(spark, folder), block=block
    )
    for customer_id, other_id, similarity in matches.collect():
        assert (
            other_id not in neighbours[customer_id] and len(neighbours[customer_id]) < 5
        )
        assert (
            0
            < similarity
            == pytest.approx(jaccard[row_index[customer_id], row_index[other_id]])
        )
        neighbours[customer_id][other_id] = similarity
    exact_top_k_sum = np.sort(jaccard, axis=1)[:, -5:].sum()
    assert (
        sum(sum(scores.values()) for scores in neighbours.values())
        >= 0.9 * exact_top_k_sum
    )


def test_similar_customers_stay_accurate_with_many_independent_customers(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    num_customers = 50_000
    preferences = rng.lognormal(0, 1, (40, 1000)) / np.arange(1, 1001) ** 0.8
    purchase_rates = rng.lognormal(3.2, 0.7, (num_customers, 1)).astype(np.float32)
    probabilities = (preferences / preferences.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    probabilities = purchase_rates * probabilities[rng.integers(40, size=num_customers)]
    purchases = rng.random((num_customers, 1000), np.float32) < probabilities
    customers, products = (
        pa.array(indices).cast("string") for indices in np.nonzero(purchases)
    )
    pq.write_table(
        pa.table({"customer_id": customers, "product_id": products}), tmp_path / "fact"
    )
    constant_columns = {"canal": F.lit("tradicional"), "qty_units": F.lit(1)}
    fact = spark.read.parquet(str(tmp_path / "fact")).withColumns(constant_columns)

    sizes = purchases.sum(axis=1)
    eligible = np.flatnonzero(sizes >= 5)
    sample = eligible[:300]
    intersections = (
        purchases[sample].astype(np.float32) @ purchases[eligible].astype(np.float32).T
    )
    jaccard = intersections / (sizes[sample, None] + sizes[eligible] - intersections)
    np.fill_diagonal(jaccard, 0)
    matches = lookalikes.similar_customers(StoredSilver(fact))
    total = matches.where(F.col("customer_id").cast("int") <= int(sample[-1])).agg(
        F.sum("jaccard")
    )
    assert total.first()[0] >= 0.9 * np.sort(jaccard, axis=1)[:, -5:].sum()


def test_accounts_link_transitively_but_not_across_identifier_types(spark, extracts):
    accounts = [
        samples.customer(f"C{n:03}", tax_id=f"T{n // 2}", phone=f"F{(n + 1) // 2}")
        for n in range(99)
    ]
    accounts += [
        samples.customer("apart", phone="T0"),
        samples.customer(None, tax_id="T0"),
    ]
    groups = queries.linked_accounts(spark, extracts(customers=accounts))
    assert_rows(groups.drop("customer_id").distinct(), [("C000", 99), ("apart", 1)])

"""Model tests on holdout data, simulated data with known ground truth, and edge cases."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from orderlake.features.customers import NUMERIC_FEATURES
from orderlake.features.spec import FeatureSpec
from orderlake.models import (
    NotConvergedError,
    clusters,
    demand,
    lifetime,
    next_quarter,
    queries,
    recommendations,
    uplift,
)
from orderlake.models.kmeans import fit_k_means
from orderlake.sources.silver import Deliveries
from tests.comparing import assert_rows, sql_rows
from tests.samples import customer, header, line

CHANNEL_FILTER = "canal = 'tradicional'"
OUTCOMES_SQL = """-- needs: features_with_outcomes
SELECT customer_id, churned, next_sales FROM features_with_outcomes"""


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_k_means_converges_on_scaled_features(spark, request, data, tmp_path):
    folder = request.getfixturevalue(data)
    query = (
        f"-- needs: active_features\nSELECT customer_id, {', '.join(NUMERIC_FEATURES)}"
    )
    rows = sql_rows(folder, query + " FROM active_features")
    log_features = np.log1p(np.array([row[1:] for row in rows], float).clip(0))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    result = queries.customer_clusters(
        spark, folder, str(tmp_path / "model")
    ).toPandas()
    result = result.set_index("customer_id").loc[[row[0] for row in rows]]
    assert set(result.cluster) == set(range(5))
    centroids = np.array(
        [points[result.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.99
    expected_distances = distances[np.arange(len(rows)), result.cluster]
    assert result.distance.to_numpy() == pytest.approx(expected_distances)
    assert (result.distance**2).sum() <= 0.55 * (points**2).sum()
    assert spark.read.parquet(str(tmp_path / "model")).count() == 5


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_up_to_k_distinct_points_get_separate_clusters(spark, distinct):
    value = F.when(F.col("id") < distinct, F.col("id")).otherwise(0)
    features = spark.range(300).select(
        F.col("id").alias("customer_id"),
        *(value.alias(name) for name in NUMERIC_FEATURES),
    )
    assignments = clusters.assign_clusters(features, clusters.fit_clusters(features))
    assert_rows(
        assignments.drop("customer_id").distinct(), [(n, 0.0) for n in range(distinct)]
    )


def test_empty_cluster_is_reseeded_at_farthest_point(spark):
    def make_points(*values: float) -> list[list[float]]:
        return [[value] * len(NUMERIC_FEATURES) for value in values]

    weighted_points = [(point, 1) for point in make_points(0.0, 2.0, 10.0, 30.0)]
    df = spark.createDataFrame(weighted_points, ["point", "count"])
    assert sorted(
        clusters.reseed_empty_clusters(df, make_points(5.0, 500.0), 3)
    ) == make_points(1.0, 10.0, 30.0)


def test_fit_raises_when_not_converged(spark):
    coords = F.array(F.sqrt("id"), F.sin("id"))
    points = spark.range(500).select(
        F.col("id").alias("customer_id"), array_to_vector(coords)
    )
    with pytest.raises(NotConvergedError):
        fit_k_means(
            points.toDF("customer_id", "features"),
            500,
            max_passes=1,
            k=5,
            seed=0,
            tol=0.0,
        )
    rfm_df = spark.createDataFrame(
        [(9, 10, 400), (0, 0, 50)], ["repeats", "last_seen", "age"]
    )
    with pytest.raises(NotConvergedError):
        lifetime.fit_buying_model(rfm_df, max_passes=2)


def test_churn_scores_meet_auc_and_calibration_thresholds_on_holdout(
    spark, medium, tmp_path
):
    scores = queries.churn_scores(spark, medium, str(tmp_path / "model"))
    assert_rows(
        scores.drop("churn_probability"),
        [row[:2] for row in sql_rows(medium, OUTCOMES_SQL)],
    )
    pdf = scores.toPandas()
    churned, retained = (
        pdf.churn_probability[pdf.churned == v].to_numpy() for v in (True, False)
    )
    assert (churned[:, None] > retained).mean() >= 0.7
    assert pdf.churn_probability.mean() == pytest.approx(pdf.churned.mean(), abs=0.1)

    current_df = next_quarter.build_examples(
        Deliveries.from_extracts(spark, medium), [0]
    )
    scored_df = next_quarter.score_churn(
        PipelineModel.load(str(tmp_path / "model")), current_df
    )
    assert (
        scored_df.where(F.col("churn_probability").between(0, 1)).count()
        == current_df.count()
        > 0
    )


def test_watchlist_as_of_previous_quarter_matches_backtest(spark, medium):
    cutoff_sql = "-- needs: features_with_outcomes\nSELECT cutoff_date FROM features_with_outcomes"
    spec = FeatureSpec(as_of=sql_rows(medium, cutoff_sql)[0][0])
    watchlist = next_quarter.score_active_customers(
        Deliveries.from_extracts(spark, medium), spec
    )
    backtest = queries.churn_scores(spark, medium).drop("churned")
    assert_rows(watchlist.drop("sales_at_risk"), backtest.collect())


def test_spend_forecast_beats_constant_baseline_on_holdout(spark, medium):
    forecast = queries.spend_forecast(spark, medium)
    assert_rows(
        forecast.drop("predicted_sales"),
        [row[::2] for row in sql_rows(medium, OUTCOMES_SQL)],
    )
    predicted, actual = np.log1p(
        np.array([row[1:] for row in forecast.collect()]).clip(0)
    ).T
    assert math.sqrt(((predicted - actual) ** 2).mean()) <= 0.8 * actual.std()


def test_orders_after_cutoff_do_not_leak_into_training_or_features(spark, awkward):
    deliveries = Deliveries.from_extracts(spark, awkward)
    filtered = Deliveries.from_extracts(spark, awkward)
    day = F.col("order_date")
    filtered.orders = deliveries.orders.where(
        (day <= "2025-02-28") | (day == "2025-05-31")
    )
    train_df, test_df = next_quarter.backtest_split(deliveries)
    filtered_train_df, filtered_test_df = next_quarter.backtest_split(filtered)
    assert train_df.count() > 0
    assert_rows(filtered_train_df, train_df.collect())
    input_columns = ("customer_id", *next_quarter.FEATURE_COLUMNS)
    assert_rows(
        filtered_test_df.select(*input_columns),
        test_df.select(*input_columns).collect(),
    )


def test_models_return_scores_without_training_history(spark, extracts):
    folder = extracts(
        orders_header=[header("O1", day="2024-02-01"), header("O2", "C2")]
    )
    (churn,) = queries.churn_scores(spark, folder).collect()
    (spend,) = queries.spend_forecast(spark, folder).collect()
    assert churn.churned and 0 <= churn.churn_probability <= 1
    assert 0 <= spend.predicted_sales < math.inf


@pytest.mark.parametrize(
    ("data", "least_gain"), [("large", 1.25), ("medium", 1.1), ("awkward", 0)]
)
def test_recommendations_are_unseen_and_beat_popularity_baseline(
    spark, request, data, least_gain
):
    folder = request.getfixturevalue(data)
    history, holdout = defaultdict(set), set()
    for customer_id, item, is_training in sql_rows(
        folder,
        """-- needs: fact_order_line, anchor_date
        SELECT DISTINCT customer_id, product_id, order_date <= (FROM anchor_date) - INTERVAL 3 MONTH
        FROM fact_order_line
        WHERE canal = 'tradicional' AND customer_id || product_id || order_date IS NOT NULL""",
    ):
        (
            history[customer_id].add(item)
            if is_training
            else holdout.add((customer_id, item))
        )
    buyer_counts = Counter(item for items in history.values() for item in items)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))

    recs = defaultdict(list)
    for row in (
        queries.product_recommendations(spark, folder).orderBy("rec_rank").collect()
    ):
        recs[row.customer_id].append(row)
    assert set(recs) <= set(history)
    hits = baseline_hits = 0
    for customer_id, items in history.items():
        candidates, rows = [item for item in best_sellers if item not in items], recs[
            customer_id
        ]
        recommended, scores = {row.product_id for row in rows}, [
            row.score for row in rows
        ]
        assert recommended <= set(candidates) and len(recommended) == min(
            10, len(candidates)
        )
        assert [row.rec_rank for row in rows] == list(range(1, len(recommended) + 1))
        assert scores == sorted(scores, reverse=True)
        hits += sum((customer_id, item) in holdout for item in recommended)
        baseline_hits += sum((customer_id, item) in holdout for item in candidates[:10])
    assert hits >= least_gain * baseline_hits


def test_recommendations_are_independent_of_partitioning(spark, settings, small):
    purchases = recommendations.purchases_until_cutoff(
        Deliveries.from_extracts(spark, small)
    )
    expected = recommendations.recommend_products(purchases).collect()
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_rows(recommendations.recommend_products(purchases.repartition(5)), expected)


@pytest.mark.parametrize(
    ("data", "most_error"), [("large", 0.8), ("medium", 1.1), ("awkward", 2)]
)
def test_demand_forecast_error_relative_to_trailing_mean_baseline(
    spark, request, data, most_error
):
    folder = request.getfixturevalue(data)
    first_week = date(2025, 3, 31)
    weekly_units = defaultdict(dict)
    for category, week, units in sql_rows(
        folder,
        """-- needs: fact_order_line
        SELECT product_category, date_trunc('week', order_date)::DATE, sum(qty_units)
        FROM fact_order_line WHERE product_category || order_date IS NOT NULL GROUP BY ALL""",
    ):
        weekly_units[category][(week - first_week).days // 7] = units
    expected = [
        (category, first_week + timedelta(weeks=week), units.get(week, 0.0))
        for category, units in weekly_units.items()
        for week in range(8)
        if min(units) < 0
    ]
    forecast = queries.category_demand_forecast(spark, folder)
    assert_rows(forecast.drop("forecast_units"), expected)

    means = {
        name: sum(units.get(-n, 0) for n in range(1, 9)) / 8
        for name, units in weekly_units.items()
    }
    rows = forecast.collect()
    assert all(0 <= row.forecast_units < math.inf for row in rows)
    error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
    assert error <= most_error * sum(
        abs(means[row[0]] - row.actual_units) for row in rows
    )


def test_demand_forecast_captures_yearly_seasonality_without_leakage(spark):
    def seasonal_units(week: int) -> float:
        return 100 + 40 * math.sin(2 * math.pi * week * 7 / 365.25)

    monday = date(2025, 1, 6)
    rows = [
        ("tea", monday + timedelta(weeks=n), seasonal_units(n) if n < 0 else 1e6)
        for n in range(-110, 4)
    ]
    weekly_df = spark.createDataFrame(
        rows, "product_category string, week date, units double"
    )
    forecast = (
        demand.forecast_weeks(weekly_df, F.lit(monday), 4)
        .orderBy("week_start")
        .collect()
    )
    expected = [seasonal_units(week) for week in range(4)]
    assert [row.forecast_units for row in forecast] == pytest.approx(expected, rel=0.02)


def test_buying_model_recovers_simulated_parameters(spark):
    rng = np.random.default_rng(6)
    true_model = lifetime.BetaGeometricModel(1.5, 40.0, 0.08)
    records = []
    for i, rate in enumerate(rng.gamma(true_model.shape, 1 / true_model.days, 4000)):
        days = np.cumsum(
            [0, *rng.exponential(1 / rate, rng.geometric(true_model.leaving) - 1)]
        )
        age = int(rng.integers(200, 700))
        observed = days[days <= age]
        future_count = int(((days > age) & (days <= age + 91)).sum())
        records.append(
            (
                i,
                len(observed) - 1,
                int(observed[-1]),
                age,
                10.0,
                days[-1] > age,
                future_count,
            )
        )
    columns = [
        "customer_id",
        "repeats",
        "last_seen",
        "age",
        "ticket",
        "alive",
        "coming",
    ]
    ground_truth = pd.DataFrame(records, columns=columns)
    df = spark.createDataFrame(ground_truth)

    model = lifetime.fit_buying_model(df)
    assert model.leaving == pytest.approx(true_model.leaving, rel=0.15)
    assert model.shape / model.days == pytest.approx(
        true_model.shape / true_model.days, rel=0.1
    )
    values = (
        lifetime.lifetime_values(df, model)
        .toPandas()
        .merge(ground_truth, on="customer_id")
    )
    assert values.alive_probability.mean() == pytest.approx(
        values.alive.mean(), abs=0.03
    )
    assert values.alive_probability.corr(values.alive) > 0.7
    assert values.expected_buying_days.sum() == pytest.approx(
        values.coming.sum(), rel=0.1
    )


def test_expected_buying_days_match_holdout_actuals(spark, medium):
    spec = FeatureSpec(as_of=date(2025, 2, 28))
    rfm_df = lifetime.rfm_summary(Deliveries.from_extracts(spark, medium), spec)
    values = lifetime.lifetime_values(rfm_df, lifetime.fit_buying_model(rfm_df), 92)
    predicted = values.toPandas().set_index("customer_id").expected_buying_days
    holdout = sql_rows(
        medium,
        """-- needs: known_history
        SELECT customer_id, count(DISTINCT order_date) FROM known_history
        WHERE order_date > DATE '2025-02-28' GROUP BY ALL""",
    )
    actual = pd.Series(dict(holdout)).reindex(predicted.index, fill_value=0)
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.1)
    assert predicted.corr(actual) > 0.85


def test_uplift_recovers_true_effect_controlling_for_account_size_product_and_season(
    deliver,
):
    rng = np.random.default_rng(8)
    true_uplifts = {"responsive": 0.5, "lukewarm": 0.1, "indifferent": 0.0}
    rows = defaultdict(list)
    for i in range(150):
        channel = list(true_uplifts)[i % 3]
        account_size = 1 + i % 7
        rows["customers"].append(customer(f"C{i}", canal=channel))
        for month in range(1, 13):
            order_id, is_peak = f"C{i} {month}", month > 8
            rows["orders_header"].append(
                header(order_id, f"C{i}", date(2024, month, 9))
            )
            for line_id, item in enumerate(rng.integers(5, size=8)):
                promoted = int(
                    rng.random() < 0.04 * (account_size + item) + 0.2 * is_peak
                )
                baseline_units = (
                    account_size * (1 + item) * (1 + is_peak) * rng.lognormal(0, 0.2)
                )
                units = baseline_units * (1 + true_uplifts[channel] * promoted)
                discount = 0.2 * units * promoted
                amounts = {
                    "discount_amount": discount,
                    "line_net_amount": units - discount,
                }
                rows["orders_detail"].append(
                    line(
                        order_id,
                        line_id,
                        item,
                        qty_units=units,
                        promo_flag=promoted,
                        **amounts,
                    )
                )

    result = uplift.promo_uplift(deliver(**rows)).toPandas()
    by_channel = result.groupby("canal")
    assert by_channel.unit_uplift.mean().to_dict() == pytest.approx(
        true_uplifts, abs=0.04
    )
    assert result.discount_depth.to_numpy() == pytest.approx(0.2)
    # A 20% discount only increases revenue when unit uplift exceeds 25%.
    assert (result.worth_targeting == (result.canal == "responsive")).mean() > 0.95


@pytest.mark.parametrize(
    ("query", "qualifies"),
    [
        (
            queries.churn_watchlist,
            f"{CHANNEL_FILTER} AND order_date > DATE '2025-02-28'",
        ),
        (queries.customer_lifetime_value, CHANNEL_FILTER),
        (queries.promo_uplift, "product_id IS NOT NULL"),
    ],
)
def test_edge_case_rows_produce_one_finite_estimate_per_customer(
    spark, awkward, query, qualifies
):
    expected = sql_rows(
        awkward,
        f"""-- needs: fact_order_line
        SELECT DISTINCT customer_id FROM fact_order_line
        WHERE order_id || customer_id || order_date IS NOT NULL AND {qualifies}""",
    )
    estimates = query(spark, awkward)
    assert_rows(estimates.select("customer_id"), expected)
    numeric_values = estimates.toPandas().select_dtypes("number").to_numpy(float)
    assert numeric_values.size and np.isfinite(numeric_values).all()


def test_churn_fit_raises_when_not_converged(spark, small, monkeypatch):
    monkeypatch.setattr(next_quarter, "MAX_PASSES", 1)
    with pytest.raises(NotConvergedError, match="churned"):
        queries.churn_scores(spark, small)

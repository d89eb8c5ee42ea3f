"""Tests for feature engineering edge cases, each using a minimal dataset."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderlake.features import queries, scaling
from orderlake.features.customers import customer_features
from orderlake.features.drift import population_stability
from orderlake.features.history import month_end_snapshots
from orderlake.features.spec import FeatureSpec
from orderlake.sources.silver import Deliveries, StoredSilver
from tests.comparing import assert_rows
from tests.samples import header, line


def test_missing_customer_ids_aggregate_into_one_complete_row(deliver):
    headers = [header("O1", None, "2024-05-01"), header("O2", "", flag_promo_pedido=1)]
    lines = [
        line("O1", total=4, product_category="a"),
        line("O2", total=6, product_category="b"),
    ]
    features_df = customer_features(deliver(orders_header=headers, orders_detail=lines))
    assert_rows(features_df, [(None, 10.0, 2, 5.0, 0.5, date(2024, 5, 31), 0, 30.0, 2)])


def test_sales_count_max_replicated_total_once_per_order(deliver):
    lines = [
        line("O1", 1, total=7),
        line("O1", 2, total=9),
        line("O1", 3, total="Infinity"),
    ]
    features_df = customer_features(
        deliver(orders_header=[header("O1")], orders_detail=lines)
    )
    assert features_df.first().ventas_total_3m == 9.0


def test_window_excludes_clamped_start_date(deliver):
    days = ["2025-02-28", "2025-03-01", "2025-05-31"]
    features_df = customer_features(
        deliver(orders_header=[header(day, day, day) for day in days])
    )
    assert_rows(
        features_df.select("customer_id", "frecuencia_pedidos_3m"),
        list(zip(days, (0, 1, 1))),
    )


@pytest.mark.parametrize("months", [1, 5])
def test_snapshot_matches_point_in_time_features(spark, awkward, months):
    deliveries = Deliveries.from_extracts(spark, awkward)
    as_of = date(2025, 4, 30)
    snapshots_df = month_end_snapshots(deliveries, FeatureSpec(months=months))
    expected = customer_features(
        deliveries, FeatureSpec(months=months, as_of=as_of)
    ).collect()
    assert_rows(
        snapshots_df.where(F.col("snapshot_date") == as_of).drop("snapshot_date"),
        expected,
    )


def test_snapshots_are_partitioned_by_date(spark, extracts, tmp_path):
    headers = [header("O1", day="2024-01-10"), header("O2", day="2024-03-30")]
    queries.feature_snapshots(
        spark, extracts(orders_header=headers), str(tmp_path / "out")
    )
    partitions = {
        path.name for path in Path(tmp_path, "out").iterdir() if path.is_dir()
    }
    assert partitions == {"snapshot_date=2024-01-31", "snapshot_date=2024-02-29"}


def test_features_from_stored_fact_match_features_from_deliveries(spark, awkward):
    deliveries = Deliveries.from_extracts(spark, awkward)
    expected = customer_features(deliveries).collect()
    assert_rows(customer_features(StoredSilver(deliveries.fact)), expected)


def test_fitted_scaling_applies_to_new_customers(spark):
    train_df = spark.sql(
        "VALUES ('a', 1, 5), ('b', 3, 5) AS t(customer_id, varied, constant)"
    )
    new_df = spark.sql("VALUES ('c', 5, 9) AS t(customer_id, varied, constant)")
    params = scaling.fit_scaling(
        scaling.unpivot_features(train_df, ["varied", "constant"])
    )
    scaled_df = scaling.apply_scaling(
        scaling.unpivot_features(new_df, ["varied", "constant"]), params
    )
    assert_rows(
        scaled_df, [("c", "varied", 5.0, 3.0, 2.0), ("c", "constant", 9.0, 0.0, 0.0)]
    )


def test_psi_is_zero_for_identical_and_high_for_shifted_distributions(spark):
    baseline_df = spark.range(1000).select(
        F.lit("f").alias("feature"), (F.col("id") / 7).alias("value")
    )
    shifted_df = baseline_df.withColumn("value", F.col("value") + 70)
    assert_rows(
        population_stability(baseline_df, baseline_df), [("f", 1000, 1000, 10, 0.0)]
    )
    assert population_stability(baseline_df, shifted_df).first().psi > 1


def test_feature_spec_rejects_zero_month_window():
    with pytest.raises(ValueError, match="at least one month"):
        FeatureSpec(months=0)

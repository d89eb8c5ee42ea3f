"""Tests for query plan properties that determine scalability on a cluster."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import workspace
from orderlake.entities import LINES, ORDERS
from orderlake.features.customers import customer_features
from orderlake.features.orders import features_at_order
from orderlake.features.spec import FeatureSpec
from orderlake.plans import medallion
from orderlake.sources.lake import Lake
from orderlake.sources.silver import Deliveries
from tests.catalogue import QUERIES, STEPS
from tests.comparing import assert_rows

# Disable auto-broadcast and lower AQE thresholds so a few thousand rows form a skewed partition.
TINY_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
HEADER_FEATURES = (
    "last_order_date",
    "recency_days",
    "order_frequency",
    "promo_order_share",
    "mean_days_between_orders",
)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_physical_plan(df)


def generate_deliveries(spark, **overrides: str) -> Deliveries:
    """Generate 30,000 headers and lines; ``overrides`` are SQL over ``id`` and the ``hot`` flag."""
    column_exprs = {
        "order_id": "id",
        "line_id": "id",
        "customer_id": "id % 999",
        "order_date": "date_add(DATE '2024-01-01', int(id % 300))",
        "canal": "'tradicional'",
    } | overrides
    base_df = spark.range(30_000, numPartitions=8).withColumn(
        "hot", F.col("id") % 3 == 0
    )

    def read_entity(entity):
        exprs = (
            f"string({column_exprs.get(name, 1)}) AS {name}" for name in entity.columns
        )
        return base_df.selectExpr(*exprs, "'file' AS source_file")

    return Deliveries(read_entity)


def test_skewed_order_key_triggers_skew_join(spark, settings):
    settings(TINY_CLUSTER_CONF)
    deliveries = generate_deliveries(spark, order_id="if(hot, 0, id)")
    for df in (deliveries.fact, customer_features(deliveries, FeatureSpec(months=12))):
        assert "SortMergeJoin(skew=true)" in get_final_plan(df)


def test_skewed_customer_key_triggers_skew_join(spark, settings):
    settings(TINY_CLUSTER_CONF)
    deliveries = generate_deliveries(
        spark, customer_id="if(hot, 0, id % 999)", order_date="'2024-01-01'"
    )
    assert "skew=true" in get_final_plan(features_at_order(deliveries))


@pytest.mark.parametrize("entity", [ORDERS, LINES])
def test_deduplication_uses_partial_aggregation_before_shuffle(spark, entity):
    plan = get_physical_plan(generate_deliveries(spark).clean(entity))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_max")


def test_building_features_triggers_no_spark_jobs(spark, small):
    spark.sparkContext.setJobGroup("building", "")
    try:
        customer_features(Deliveries.from_extracts(spark, small))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("building") == []


def test_gold_pushes_down_filters_and_prunes_fact_columns(
    spark, settings, small, tmp_path
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    lake = Lake(spark, str(tmp_path))
    medallion.restore_bronze(Deliveries.from_extracts(spark, small), lake)
    medallion.build_silver(lake)
    plan = get_physical_plan(customer_features(lake.silver()))
    assert "EqualTo(canal,tradicional)" in plan and "GreaterThan(order_date," in plan
    assert not re.search("Join|Window|unit_price|product_id", plan)


def test_unused_line_columns_are_pruned(spark, small):
    plan = get_physical_plan(Deliveries.from_extracts(spark, small).sales("product_id"))
    assert "unit_price" not in plan and "product_category" not in plan


def test_fact_table_scans_lines_once(spark, small):
    plan = get_final_plan(Deliveries.from_extracts(spark, small).fact).split(
        "Initial Plan"
    )[0]
    assert len(re.findall(r"FileScan parquet \[[^\]]*line_id", plan)) == 1


@pytest.mark.parametrize("name", HEADER_FEATURES)
def test_header_features_do_not_scan_lines(spark, small, name):
    assert not any(
        LINES.name in file for file in STEPS[name](spark, small).inputFiles()
    )


@pytest.mark.parametrize(
    "name", ["dim_features", "daily_active_customers", "customer_abc"]
)
def test_plans_avoid_global_windows_cross_joins_and_python_udfs(spark, small, name):
    plan = get_physical_plan(QUERIES[name](spark, small))
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)
    assert not re.search(r"Sort \[.*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["dim_features", "fact_order_line", "csv_read_by_name", "unusual_orders"]
)
def test_large_join_side_is_not_broadcast_despite_small_size_estimate(
    spark, small, name
):
    assert "BuildLeft" not in get_final_plan(QUERIES[name](spark, small))


@pytest.mark.parametrize(
    "name", ["fact_order_line", "customer_abc", "similar_customers"]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, awkward, name):
    result_df = QUERIES[name](spark, awkward)
    expected = result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    spark.catalog.clearCache()
    assert expected
    assert_rows(result_df, expected)


def test_intermediate_tables_are_written_to_shared_folder(spark):
    file, *_ = workspace.materialize(spark.range(3)).inputFiles()
    assert workspace.shared_folder(spark).removeprefix("file:") in file


def test_scratch_tables_are_deleted_on_release_or_context_exit(spark):
    def exists_on_disk(df: DataFrame) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    with workspace.ScratchSpace(spark) as scratch:
        first_df = scratch.keep(spark.range(3))
        second_df = scratch.keep(spark.range(3))
        result_df = scratch.result(second_df)
        scratch.release(first_df, result_df)
        assert [exists_on_disk(df) for df in (first_df, second_df, result_df)] == [
            False,
            True,
            True,
        ]
    assert not exists_on_disk(second_df) and result_df.count() == 3


def test_temporary_tables_are_deleted_on_context_exit(spark):
    shared_dir = Path(workspace.shared_folder(spark).removeprefix("file:"))
    existing_df = workspace.materialize(spark.range(1))
    initial_paths = set(shared_dir.iterdir())
    with workspace.temporary_tables(spark):
        (temp_df,) = workspace.run_concurrently(
            spark, [lambda: workspace.materialize(existing_df)]
        )
        with workspace.ScratchSpace(spark) as scratch:
            result_df = scratch.result(temp_df)
        assert result_df.count() == 1
    assert set(shared_dir.iterdir()) == initial_paths and existing_df.count() == 1


def test_store_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        workspace.store(spark.range(3), str(tmp_path))
    assert (tmp_path / "precious.txt").exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=sc))

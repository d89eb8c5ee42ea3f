"""Test that per-task data size and shuffle volume stay small as tables grow."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from pathlib import Path

import pytest

from orderlake.entities import LINES
from orderlake.operators import modelling
from orderlake.plans import medallion
from orderlake.sources import files
from orderlake.sources.lake import Lake
from orderlake.sources.silver import Deliveries
from orderlake.streaming.base import estimate_state_partitions
from tests.catalogue import QUERIES, STEPS
from tests.comparing import assert_rows
from tests.samples import header
from tests.test_scaling import (
    TINY_CLUSTER_CONF,
    get_final_plan,
    generate_deliveries,
    get_physical_plan,
)

TEST_SPLIT_BYTES = 2048
LINE_CLEANING_QUERIES = (
    "fact_data_skipping",
    "clean_lines",
    "counted_lines",
    "joinable_lines",
    "customer_lifetime_value",
    "promo_uplift",
    "features_at_order",
    "order_amount_reconciliation",
)


def max_stage_tasks(spark, action: Callable[[], object]) -> int:
    """Run ``action`` and return the maximum task count across its stages."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def test_read_in_small_splits_preserves_data_and_session(
    spark, settings, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "SPLIT_BYTES", TEST_SPLIT_BYTES)
    settings({"spark.sql.files.maxPartitionBytes": "64m"})
    path = str(tmp_path / "table")
    spark.range(5000, numPartitions=1).write.parquet(path)
    df = files.read_in_small_splits(spark, path)
    assert (
        df.rdd.getNumPartitions() > 5 > spark.read.parquet(path).rdd.getNumPartitions()
    )
    assert df.sparkSession is spark and df.schema == spark.read.parquet(path).schema
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "64m"
    assert "GreaterThan(id,4997)" in get_physical_plan(df.where("id > 4997"))
    assert_rows(df.where("id > 4997"), [(4998,), (4999,)])


def test_silver_build_reads_bronze_in_small_splits(spark, small, tmp_path, monkeypatch):
    lake = Lake(spark, str(tmp_path))
    medallion.restore_bronze(Deliveries.from_extracts(spark, small), lake)
    monkeypatch.setattr(files, "SPLIT_BYTES", TEST_SPLIT_BYTES)
    input_bytes = sum(
        file.stat().st_size for file in Path(lake.path(LINES.name)).glob("*.parquet")
    )
    assert (
        max_stage_tasks(spark, lambda: medallion.build_silver(lake))
        >= input_bytes // TEST_SPLIT_BYTES
        > 8
    )
    fact_df = lake.read("fact_order_line").drop("ingestion_timestamp")
    assert_rows(fact_df, Deliveries.from_extracts(spark, small).fact.collect())


def test_silver_build_shuffles_lines_once(spark, awkward, tmp_path, monkeypatch):
    lake = Lake(spark, str(tmp_path))
    original_replace = Lake.replace
    plans = {}

    def capture_plan(self, table: str, df):
        plans[table] = get_physical_plan(df)
        return original_replace(self, table, df)

    medallion.restore_bronze(Deliveries.from_extracts(spark, awkward), lake)
    monkeypatch.setattr(Lake, "replace", capture_plan)
    fact_df = medallion.build_silver(lake)
    expected_df = lake.bronze().fact
    # Spark prefixes plan nodes on the left side of a join (here, the orders) with a colon.
    nodes = plans["fact_order_line"].splitlines()
    assert (
        sum("Exchange" in node for node in nodes if not node.lstrip().startswith(":"))
        == 1
    )
    assert plans["fact_order_line"].count("Join") == 1
    assert fact_df.dtypes == expected_df.dtypes
    assert_rows(fact_df, expected_df.collect())


def test_planned_fact_uses_skew_join_for_skewed_order_key(spark, settings, monkeypatch):
    settings(TINY_CLUSTER_CONF)
    monkeypatch.setattr(modelling, "HOT_LINES", 1000)
    deliveries = generate_deliveries(spark, order_id="if(hot, 0, id)")
    assert "SortMergeJoin(skew=true)" in get_final_plan(deliveries.planned_fact())
    assert not modelling.has_skewed_orders(
        generate_deliveries(spark, order_id="if(hot, NULL, id)").raw(LINES)
    )


def test_referential_integrity_check_uses_no_joins(spark, small):
    assert "Join" not in get_physical_plan(QUERIES["missing_references"](spark, small))


@pytest.mark.parametrize("name", LINE_CLEANING_QUERIES)
def test_lines_are_cleaned_in_small_splits(spark, small, monkeypatch, name):
    monkeypatch.setattr(files, "SPLIT_BYTES", TEST_SPLIT_BYTES)
    query = (QUERIES | STEPS)[name]
    input_bytes = Path(small, f"{LINES.name}.parquet").stat().st_size
    assert (
        max_stage_tasks(spark, lambda: query(spark, small).collect())
        >= input_bytes // TEST_SPLIT_BYTES
        > 8
    )


def test_similar_customers_shuffles_once_after_matching(spark, small):
    downstream_plan, _ = get_physical_plan(
        QUERIES["similar_customers"](spark, small)
    ).split("FlatMapGroups")
    assert downstream_plan.count("Exchange") == 1


def test_state_partitions_scale_with_input_size(spark, settings, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "SPLIT_BYTES", TEST_SPLIT_BYTES)
    settings({"spark.sql.shuffle.partitions": "1000"})
    cores = spark.sparkContext.defaultParallelism
    small_file = tmp_path / "few"
    large_dir = tmp_path / "many"
    small_file.write_bytes(bytes(10))
    large_dir.mkdir()
    for name in ("a", "b"):
        (large_dir / name).write_bytes(bytes(TEST_SPLIT_BYTES * cores))
    assert estimate_state_partitions(spark, str(small_file)) == cores
    assert (
        estimate_state_partitions(spark, str(small_file), str(large_dir))
        == 2 * cores + 1
    )
    settings({"spark.sql.shuffle.partitions": "1"})
    assert estimate_state_partitions(spark, str(small_file)) == 1
    assert estimate_state_partitions(spark, str(large_dir)) == 2 * cores

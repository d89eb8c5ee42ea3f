"""Test streaming against batch SQL across restarts, out-of-order data and mid-batch failures."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from orderlake.entities import LINES, LOAD_TIME, ORDERS, PRODUCTS
from orderlake.sources.silver import Deliveries
from orderlake.statements import load_statement
from orderlake.streaming.base import LiveTable, read_extract_stream
from orderlake.streaming.bronze import start_bronze_ingest
from orderlake.streaming.monitors import LineQualityMonitor, MissingLineAlerts
from orderlake.streaming.orders import LiveActivitySpells, LiveDailySales, LiveOrders
from tests.comparing import assert_matches_sql, assert_rows
from tests.samples import (
    FIRST_DELIVERY,
    edge_case_rows,
    header,
    line,
    write_csv,
    write_extracts,
)


class StreamHarness:
    """Simulates a scheduler by writing input files and running ``job`` until it has caught up."""

    def __init__(self, job: LiveTable, *entities):
        self.job, self.entities = job, entities
        self.landing = Path(job.root, "landing")
        self.landing.mkdir(parents=True)

    def land(self, **rows) -> None:
        """Write extracts and move them into the landing directory with an atomic rename."""
        batch_name = str(len(list(self.landing.iterdir())))
        Path(write_extracts(self.landing.parent / "incoming", **rows)).rename(
            self.landing / batch_name
        )

    def streams(self) -> list[DataFrame]:
        return [
            read_extract_stream(
                self.job.spark, f"{self.landing}/*/{entity.name}.parquet", entity
            )
            for entity in self.entities
        ]

    def run(self, final: bool = False) -> None:
        self.job.catch_up(*self.streams(), final=final)

    def deliver(self, **rows) -> None:
        self.land(**rows)
        self.run()

    def deliver_with_a_crash(self, **rows) -> None:
        """Fail after writing the micro-batch but before the checkpoint commit, then restart."""
        original_apply = self.job.apply

        def apply_then_fail(*args):
            original_apply(*args)
            raise RuntimeError("lost")

        self.job.apply = apply_then_fail
        with pytest.raises(StreamingQueryException, match="lost"):
            self.deliver(**rows)
        self.job.apply = original_apply
        self.run()

    def deliver_awkward_rows(self, sort_key) -> None:
        """Process edge-case rows in three batches ordered by ``sort_key``, replaying the second."""
        rows = edge_case_rows()
        sorted_rows = sorted(
            (
                (entity.name, row)
                for entity in self.entities
                for row in rows[entity.name]
            ),
            key=lambda item: sort_key(item[1]),
        )
        batch_size = len(sorted_rows) // 3 + 1
        for i, deliver in enumerate(
            (self.deliver, self.deliver_with_a_crash, self.deliver)
        ):
            batch = defaultdict(list)
            for entity_name, row in sorted_rows[i * batch_size : (i + 1) * batch_size]:
                batch[entity_name].append(row)
            deliver(**batch)


@pytest.fixture(autouse=True)
def little_state(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.mark.parametrize(
    ("kind", "entities", "expected"),
    [
        (LiveOrders, [ORDERS], "counted_orders"),
        (LiveDailySales, [ORDERS], "daily_totals"),
        (LiveActivitySpells, [ORDERS], "activity_spells"),
    ],
)
def test_out_of_order_stream_matches_batch_result(
    spark, awkward, root, kind, entities, expected
):
    job, rng = kind(spark, root), random.Random(5)
    StreamHarness(job, *entities).deliver_awkward_rows(lambda _: rng.random())
    assert_matches_sql(job.read(), awkward, load_statement(expected))


def test_quality_monitor_is_idempotent_on_batch_replay(spark, awkward, root):
    job = LineQualityMonitor(
        spark, root, Deliveries.from_extracts(spark, awkward).raw(PRODUCTS)
    )
    StreamHarness(job, LINES).deliver_awkward_rows(lambda row: str(row["line_id"]))
    assert_matches_sql(job.read(), awkward, load_statement("weekly_line_quality"))


def test_missing_line_alerts_are_written_exactly_once(spark, awkward, root):
    alerts = MissingLineAlerts(spark, root)
    StreamHarness(alerts, ORDERS, LINES).deliver_awkward_rows(
        lambda row: row["delivered_at"]
    )
    alerts.settle()
    assert_matches_sql(alerts.read(), awkward, load_statement("missing_line_alerts"))


def test_line_deadline_is_inclusive_across_batches(spark, root):
    alerts = MissingLineAlerts(spark, root)
    harness = StreamHarness(alerts, ORDERS, LINES)
    deadline = FIRST_DELIVERY + timedelta(days=14)
    headers = [
        header("in time"),
        header("missing"),
        header("invalid", amount=0, on=deadline),
    ]
    harness.deliver(orders_header=headers)
    harness.deliver(orders_detail=[line("in time", on=deadline)])
    assert alerts.read().collect() == []

    harness.run(final=True)
    assert_rows(alerts.read(), [("missing", FIRST_DELIVERY.date())])
    harness.deliver(orders_detail=[line("missing", on="2024-03-01")])
    assert_rows(alerts.read(), [("missing", FIRST_DELIVERY.date())])


def test_header_arriving_after_deadline_still_triggers_alert(spark, root):
    alerts = MissingLineAlerts(spark, root)
    harness = StreamHarness(alerts, ORDERS, LINES)
    harness.deliver(orders_detail=[line("other", on="2024-03-01")])
    harness.deliver(orders_header=[header("held up")])
    assert_rows(alerts.read(), [("held up", FIRST_DELIVERY.date())])


def test_late_arriving_order_merges_activity_spells(spark, root):
    job = LiveActivitySpells(spark, root)
    harness = StreamHarness(job, ORDERS)
    harness.deliver(
        orders_header=[header("O1", day="2024-02-29"), header("O2", day="2024-05-31")]
    )
    assert job.read().count() == 2
    harness.deliver(orders_header=[header("O3", day="2024-03-01")])
    assert_rows(job.read(), [("C1", date(2024, 2, 29), date(2024, 5, 31), 3)])


def test_uses_rocksdb_state_store_and_preserves_session_conf(spark, root):
    job = LiveOrders(spark, root)
    harness = StreamHarness(job, ORDERS)
    harness.land(orders_header=[header("O1")])
    query = job.start(*harness.streams())
    query.awaitTermination()
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_running_stream_picks_up_new_files(spark, root):
    job = LiveDailySales(spark, root)
    harness = StreamHarness(job, ORDERS)
    harness.land(orders_header=[header("O1", day="2024-04-30")])
    query = job.start(*harness.streams(), every="100 milliseconds")
    try:
        query.processAllAvailable()
        harness.land(orders_header=[header("O1", amount=7, on="2024-06-01")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.read(), [(date(2024, 5, 31), "tradicional", 1, 7.0, 0)])


def test_bronze_ingests_each_file_once_across_restarts(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    table_path = str(tmp_path / "bronze")
    first_batch = [
        header("007", ' a,"b" '),
        header("007", ' a,"b" '),
        header(None, "", amount="x"),
    ]
    second_batch = [header("O2", day="2024-01-01 a\nb", on="2023-01-01")]
    for rows in (first_batch, second_batch, []):
        write_csv(raw_dir, orders_header=rows, orders_detail=[line("O1")])
        query = start_bronze_ingest(
            spark, str(raw_dir), ORDERS, table_path, str(tmp_path / "progress")
        )
        query.awaitTermination()

    columns = (*ORDERS.columns, "file_name")
    expected = [
        tuple(row.get(name) or None for name in columns)
        for row in first_batch + second_batch
    ]
    bronze_df = spark.read.parquet(table_path)
    assert_rows(bronze_df.drop(LOAD_TIME), expected)
    assert bronze_df.select(LOAD_TIME).distinct().count() == 2

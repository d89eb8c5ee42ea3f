"""Tests that erased customers are purged from the lake's data files and never re-ingested.

All customer data is synthetic.
"""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderlake.entities import LINES, ORDERS
from orderlake.plans import erasure, medallion
from orderlake.sources.files import move_files
from orderlake.sources.lake import Lake, UnfinishedLayerError
from orderlake.streaming.bronze import start_bronze_ingest
from tests.comparing import assert_rows
from tests.samples import customer, header, line, product, write_csv
from tests.test_incremental import data_files

LATER = "2024-06-20"

# The reference date is 2024-05-31. Every row to be erased has "gone" in one of its IDs.
ERASED_ROWS = {
    "orders_header": [
        header("gone-1", "gone", "2023-05-31", canal="moderno"),
        header("gone-1", "gone", "2023-05-31", canal="moderno"),
        header("gone-2", "edge", "2024-05-01"),
        header("gone-2", "gone", "2022-01-01", on=LATER),
        header("credit", "gone", amount=-5),
        header("handed-over", "gone"),
        header(None, "gone", "2022-01-01", on=LATER),
    ],
    "orders_detail": [line("gone-1"), line("gone-1"), line("gone-2", qty_units=0)],
    "customers": [customer("gone", phone="555 0100"), customer("gone", on=LATER)],
    "products": [],
}
RETAINED_ROWS = {
    "orders_header": [
        header("O1", "active"),
        header("handed-over", "active", on=LATER),
        header("O2", "edge", "2023-06-01"),
        header("O3", "undated", None),
        header("O4", None, "2022-01-01"),
        header(None, "GONE"),
    ],
    "orders_detail": [line("O1"), line("handed-over"), line("credit"), line(None)],
    "customers": [customer("active"), customer("never ordered"), customer(None)],
    "products": [product("P1")],
}


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory) -> Path:
    base_dir = tmp_path_factory.mktemp("erasure")
    raw_dir = write_csv(
        base_dir / "raw",
        **{name: ERASED_ROWS[name] + RETAINED_ROWS[name] for name in ERASED_ROWS},
    )
    # Both records are intentionally truncated.
    Path(raw_dir, "orders_detail_9.csv").write_text(
        ",".join(LINES.columns) + "\ngone-1,9\nO1,9\n"
    )
    medallion.refresh(raw_dir, Lake(spark, str(base_dir / "lake")))
    return base_dir


@pytest.fixture
def lake(spark, refreshed, tmp_path) -> Lake:
    return Lake(spark, str(shutil.copytree(refreshed / "lake", tmp_path / "lake")))


def assert_no_erased_rows_on_disk(lake: Lake) -> None:
    files = data_files(Path(lake.root)) - data_files(Path(lake.root, "suppression"))
    assert [
        file for file in files if "gone" in str(pq.read_table(file).to_pylist())
    ] == []
    assert lake.is_consistent()


def test_later_loads_do_not_reingest_erased_rows(spark, lake, refreshed, tmp_path):
    raw_dir = shutil.copytree(refreshed / "raw", tmp_path / "raw")
    lake.suppression.add(
        lake.read(ORDERS.name), erasure.expired_customers(lake.silver())
    )
    assert not lake.is_consistent()
    medallion.refresh(str(refreshed / "raw"), lake, resume=True)
    assert_no_erased_rows_on_disk(lake)

    new_header = header("gone-3", "gone", on="2024-07-01")
    new_line = line("gone-3", on="2024-07-01")
    write_csv(raw_dir, orders_header=[new_header], orders_detail=[new_line])
    medallion.refresh(str(raw_dir), lake, by_name=True)
    sink_dir = f"{lake.root}/streamed"
    checkpoint_dir = str(tmp_path / "progress")
    start_bronze_ingest(
        spark,
        str(raw_dir),
        ORDERS,
        sink_dir,
        checkpoint_dir,
        suppression=lake.suppression,
    ).awaitTermination()
    assert_no_erased_rows_on_disk(lake)
    for orders_df in (lake.read(ORDERS.name), spark.read.parquet(sink_dir)):
        assert orders_df.count() == len(RETAINED_ROWS["orders_header"])


def test_interrupted_erasure_is_completed_and_staged_copy_purged(
    spark, lake, tmp_path, monkeypatch
):
    def remove_orders_and_fail(*_) -> None:
        Path(lake.path(ORDERS.name)).rename(tmp_path / "lost")
        raise RuntimeError("killed")

    def make_customers_df(*ids: str | None):
        return spark.createDataFrame(
            [(customer_id,) for customer_id in ids], "customer_id string"
        )

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="killed"):
        patched.setattr(Lake, "replace_bronze", remove_orders_and_fail)
        erasure.erase_customers(lake, make_customers_df("undated", None))
    with pytest.raises(UnfinishedLayerError):
        medallion.build_silver(lake)

    erasure.erase_customers(lake, make_customers_df("gone"))
    assert_no_erased_rows_on_disk(lake)
    expected = [
        (row["customer_id"],)
        for row in RETAINED_ROWS["orders_header"]
        if row["order_id"] != "O3"
    ]
    assert_rows(lake.read(ORDERS.name).select("customer_id"), expected)


def test_staged_files_are_committed_unchanged_after_crash(lake, monkeypatch):
    def move_files_and_fail(*args) -> None:
        move_files(*args)
        raise RuntimeError("killed")

    def list_file_names(subdir: str) -> set[str]:
        return {
            file.name for file in Path(lake.root, "bronze", subdir).glob("*.parquet")
        }

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="killed"):
        patched.setattr("orderlake.sources.lake.move_files", move_files_and_fail)
        erasure.erase_expired(lake)
    staged_files = list_file_names(f"_staged/{LINES.name}")
    assert staged_files and not lake.is_consistent()

    lake.finish_rewrite()
    assert staged_files <= list_file_names(LINES.name)
    erasure.complete_erasures(lake)
    assert_no_erased_rows_on_disk(lake)
    for name, rows in RETAINED_ROWS.items():
        has_truncated_row = name == LINES.name
        assert lake.read(name).count() == len(rows) + has_truncated_row

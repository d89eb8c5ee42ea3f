"""Tests that incremental updates match a full rebuild and leave unaffected files untouched."""

from __future__ import annotations

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake.entities import CUSTOMERS
from orderlake.plans.dimensions import DimensionStore
from orderlake.sources.silver import Deliveries
from tests.comparing import assert_rows
from tests.samples import customer, header


def files_by_folder(path: str) -> dict[str, set[str]]:
    partitions = Path(path).glob("*=*")
    return {
        partition.name: {file.name for file in partition.glob("*.parquet")}
        for partition in partitions
    }


def data_files(path: Path) -> set[Path]:
    return set(path.rglob("*.parquet"))


def split_into_batches(spark, extracts_dir: str, num_batches: int) -> list[Deliveries]:
    """Split deliveries into non-chronological batches by hashing the source file name."""
    deliveries = Deliveries.from_extracts(spark, extracts_dir)
    bucket = F.pmod(F.hash("source_file"), F.lit(num_batches))
    return [deliveries.where(bucket == i) for i in range(num_batches)]


def test_merging_stale_or_duplicate_records_rewrites_no_files(spark, deliver, tmp_path):
    dimension = DimensionStore(spark, str(tmp_path / "customers"), CUSTOMERS)
    current_rows = [customer("C1", phone="2", on="2024-02-01"), customer(None)]
    dimension.merge(deliver(customers=current_rows))
    files_before = data_files(tmp_path / "customers")
    dimension.merge(deliver(customers=[customer("C1", phone="9"), *current_rows]))
    assert data_files(tmp_path / "customers") == files_before


def test_dimension_is_compacted_only_when_changes_exceed_threshold(
    spark, deliver, tmp_path
):
    dimension = DimensionStore(
        spark, str(tmp_path / "customers"), CUSTOMERS, change_share=0.1
    )
    dimension.merge(deliver(customers=[customer(f"C{n}") for n in range(100)]))
    for start, base_version in ((0, 0), (6, 1)):
        updates = [
            customer(f"C{n}", phone="1", on="2024-02-01")
            for n in range(start, start + 6)
        ]
        dimension.merge(deliver(customers=updates))
        assert dimension.table.base.latest_version() == base_version
        phone_counts_df = dimension.read().groupBy("phone").count()
        assert_rows(phone_counts_df, [("1", start + 6), (None, 94 - start)])
    assert dimension.table.changes.read().count() == 0

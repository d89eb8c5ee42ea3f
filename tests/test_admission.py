"""Tests that loading by column name accounts for every record.

All schema drift and malformed records are synthetic.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from orderlake.entities import CUSTOMERS, LINES, LOAD_TIME, ORDERS
from orderlake.plans import medallion
from orderlake.sources.framing import LINE_BY_LINE
from orderlake.sources.lake import Lake
from orderlake.statements import load_statement
from orderlake.workspace import shared_folder
from tests.comparing import assert_matches_sql, assert_rows
from tests.samples import EDGE_CASE_FILES, edge_case_rows, write_csv

LANDING_FILES = EDGE_CASE_FILES | {
    "orders_detail_1.csv": [
        "line_id,ORDER_ID,qty_units",
        "1,O1,2",
        '2,O1,"3',
        '4"',
        "1,O1,2",
    ],
    "orders_detail_2.csv": ["order_id,qty_units", "O1,5", "", "O1"],
    "orders_detail_3.csv": ["order_id,line_id,x\rO1,7,x"],
}


def write_files(output_dir: Path, files: dict[str, list[str]]) -> str:
    output_dir.mkdir()
    for name, lines in files.items():
        (output_dir / name).write_bytes("\n".join(lines).encode())
    return str(output_dir)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory) -> Lake:
    base_dir = tmp_path_factory.mktemp("admission")
    lake = Lake(spark, str(base_dir / "lake"))
    raw_dir = write_files(base_dir / "raw", LANDING_FILES)
    medallion.load_bronze(raw_dir, lake, by_name=True, framing=LINE_BY_LINE)
    return lake


def test_each_record_is_loaded_quarantined_or_rejected_exactly_once(lake):
    expected = {
        "orders_header_1.csv": (2, 5, 0),
        "orders_header_3.csv": (0, 0, 1),
        "orders_header_4.csv": (0, 1, 0),
        "orders_header_5.csv": (0, 0, 0),
        "orders_detail.csv": (0, 0, 4),
        "orders_detail_1.csv": (2, 2, 0),
        "orders_detail_2.csv": (0, 0, 2),
        "orders_detail_3.csv": (0, 0, 0),
        "products_1.csv": (0, 0, 3),
        "customers_1.csv": (1, 3, 0),
        "customers_2.csv": (1, 0, 0),
    }
    assert_rows(
        medallion.reconcile_load(lake),
        [(name, *counts) for name, counts in expected.items()],
    )
    for name, counts in expected.items():
        assert sum(counts) == len(
            [line for line in LANDING_FILES[name] if line.strip(" ")][1:]
        )


def test_rejected_files_are_recorded_with_reasons(lake):
    assert_rows(
        lake.refused_files()["file_name", "reason", "missing_columns"],
        [
            ("orders_header_3.csv", "missing_key", "order_id"),
            ("orders_header_5.csv", "no_header", None),
            ("orders_detail.csv", "missing_key", "order_id,line_id"),
            ("orders_detail_2.csv", "missing_key", "line_id"),
            ("orders_detail_3.csv", "bad_header", None),
            ("products_1.csv", "bad_header", None),
        ],
    )


def test_columns_map_to_first_matching_header_and_preserve_values(lake):
    assert_rows(
        lake.read(CUSTOMERS.name).drop(LOAD_TIME),
        [
            ("C1", None, None, None, None, "1", 'a, "b" \\', "customers_1.csv"),
            ("C2", "n", "c", "z", "t", "p", None, "customers_2.csv"),
        ],
    )
    repeated_headers_df = lake.quarantine().where("reason = 'repeated_header'")[
        "file_name", "line_no"
    ]
    assert_rows(
        repeated_headers_df, [("orders_header_1.csv", 7), ("customers_1.csv", 3)]
    )


def test_refresh_ignores_column_order_and_overwrites_previous_load(
    spark, awkward, tmp_path
):
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    lake = Lake(spark, str(tmp_path / "lake"))
    paths_before = set(shared_dir.iterdir())
    old_raw_dir = write_files(tmp_path / "old", LANDING_FILES)
    medallion.load_bronze(old_raw_dir, lake, by_name=True, framing=LINE_BY_LINE)

    files = {"customers.csv": ["customer_id"], "products.csv": ["product_id"]}
    rows = edge_case_rows()
    for entity in (ORDERS, LINES):
        for row in rows[entity.name]:
            offset = row["delivered_at"].day % len(entity.columns)
            columns = [*entity.columns[offset:], "route", *entity.columns[:offset]]
            lines = files.setdefault(row["file_name"], [",".join(columns).upper()])
            lines.append(",".join(f'"{row.get(name) or ""}"' for name in columns))
    features_df = medallion.refresh(
        write_files(tmp_path / "new", files), lake, by_name=True
    )

    fact_df = lake.read("fact_order_line").drop(LOAD_TIME)
    assert_matches_sql(fact_df, awkward, load_statement("fact_order_line"))
    assert_matches_sql(features_df, awkward, load_statement("dim_features"))
    assert lake.quarantine().isEmpty() and lake.refused_files().isEmpty()
    assert lake.read(CUSTOMERS.name).isEmpty()
    assert set(shared_dir.iterdir()) == paths_before


def test_load_fails_when_entity_has_no_files(spark, tmp_path):
    raw_dir = Path(write_csv(tmp_path / "raw"))
    lake = Lake(spark, str(tmp_path / "lake"))
    (raw_dir / "products.csv").rename(raw_dir / "PRODUCTS.csv")
    with pytest.raises(FileNotFoundError, match=r"products\*\.csv"):
        medallion.refresh(str(raw_dir), lake, by_name=True)
    assert not Path(lake.root).exists()

"""End-to-end refresh tests on real CSV files, with hand-computed expected tables."""

from __future__ import annotations

from datetime import date, datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderlake.__main__ import main
from orderlake.entities import ENTITIES, LOAD_TIME, ORDERS
from orderlake.features.spec import FeatureSpec
from orderlake.plans import medallion
from orderlake.quality.values import UnreadableValuesError
from orderlake.sources.csv_files import read_csv, read_lines
from orderlake.sources.lake import LAYER_BY_TABLE, Lake, UnfinishedLayerError
from orderlake.sources.landing import HeaderMismatchError
from orderlake.statements import load_statement
from tests.comparing import assert_matches_sql, assert_rows
from tests.samples import (
    edge_case_rows,
    customer,
    header,
    make_landing_lines,
    line,
    product,
    write_csv,
)

LATER = "2024-06-20"

SAMPLE_ROWS = {
    "orders_header": [
        header("O01", "C1", "2024-01-10", 100),
        header("O02", "C1", "2024-02-29", 200, flag_promo_pedido=1),
        header("O03", "C1", "2024-03-01", 300, flag_promo_pedido=1),
        header("O03", "C1", "2024-03-01", -300, on=LATER),
        header("O04", "C1", "2024-05-21", 500),
        header("O04", "C1", "2024-05-21", 500, on=LATER),
        header("O05", "C1", "2024-05-31", 900, canal="moderno"),
        header("O06", "C2", "2023-12-01", 80),
        header("O07", "C3", "2024-04-10", 60),
        header("O08", "C3", "2024-04-10", 40, flag_promo_pedido=2),
        header("O09", "C4", "2024-06-15", -50),
        header("O10", "C5", "2024-05-05", 70, canal="Tradicional"),
        header("O11", "C6", None, 30),
    ],
    "orders_detail": [
        line("O02", 1, total=200, product_category="cereal"),
        line("O03", 1, total=300, product_category="pasta"),
        line("O03", 2, total=300, product_category="sauce"),
        line("O03", 2, total=300, product_category="sauce"),
        line("O04", 1, total=500, product_category="pasta"),
        line("O04", 2, total=500, qty_units=2.5),
        line("O04", 3, total=500, product_category="snacks", qty_units=0),
        line("O07", 1, total=60, product_category="snacks"),
        line("O08", 1, total=40, product_category="sauce", qty_units=-1),
        line("O99", 1),
    ],
    "customers": [customer("C1"), customer("C1"), customer("C7")],
    "products": [product("P1")],
}

# The anchor date is 31 May, set by an order in another channel, so the window starts after
# 29 February. O08 has no valid line, so it counts as an order but adds no sales.
# The gaps between C1's orders are 50, 1 and 81 days.
EXPECTED_FEATURES = [
    ("C1", 800.0, 2, 400.0, 0.5, date(2024, 5, 21), 10, 44.0, 2),
    ("C2", 0.0, 0, 0.0, 0.0, date(2023, 12, 1), 182, 0.0, 0),
    ("C3", 60.0, 2, 30.0, 0.5, date(2024, 4, 10), 51, 0.0, 1),
    ("C6", 0.0, 0, 0.0, 0.0, None, None, 0.0, 0),
]
EXPECTED_ROW_COUNTS = dict(zip(LAYER_BY_TABLE, (13, 10, 3, 1, 12, 2, 1, 183, 4)))


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def story(tmp_path) -> str:
    return write_csv(tmp_path / "story", **SAMPLE_ROWS)


def sizes(lake: Lake) -> dict[str, int]:
    return {
        row.table_name: row.row_count
        for row in medallion.count_table_rows(lake).collect()
    }


def list_layer_files(lake: Lake, layer: str) -> set[Path]:
    return set(Path(lake.root, layer).glob("*/*.parquet"))


def test_refresh_overwrites_previous_run(lake, story, tmp_path):
    features = medallion.refresh(
        write_csv(tmp_path / "other", **edge_case_rows()), lake
    )
    assert features.count() > 20
    assert_rows(medallion.refresh(story, lake, strict=True), EXPECTED_FEATURES)
    assert sizes(lake) == EXPECTED_ROW_COUNTS
    assert lake.is_consistent()


def test_bronze_preserves_raw_values(lake, tmp_path, extracts):
    rows = edge_case_rows()
    rows["products"].append(product("P9") | {"file_name": "products 100%+ñ.csv"})
    raw_dir = write_csv(tmp_path / "raw", **rows)
    Path(raw_dir, "archive").mkdir()
    for name in (
        "old_products.csv",
        "products.csv.tmp",
        "PRODUCTS.CSV",
        "archive/products.csv",
    ):
        Path(raw_dir, name).write_text("other,columns\n1,2\n")
    loaded_at = datetime(2025, 7, 1, tzinfo=timezone.utc)

    medallion.load_bronze(raw_dir, lake, load_time=loaded_at)

    for entity in ENTITIES:
        bronze_df = lake.read(entity.name)
        columns = (*entity.columns, "file_name")
        expected = [
            tuple(row.get(name) or None for name in columns)
            for row in rows[entity.name]
        ]
        assert_rows(bronze_df.drop(LOAD_TIME), expected)
        assert bronze_df.where(F.col(LOAD_TIME) != loaded_at).count() == 0
    medallion.build_silver(lake)
    assert_matches_sql(
        medallion.build_gold(lake), extracts(**rows), load_statement("dim_features")
    )


def test_manifest_counts_rows_nulls_and_characters(lake, tmp_path):
    raw_dir = write_csv(
        tmp_path / "raw", products=[product("😀", brand=" a "), product(None)]
    )
    medallion.load_bronze(raw_dir, lake)
    assert_rows(
        medallion.bronze_manifest(lake),
        [("products", "products_20240101.csv", 2, 10, 4)],
    )


def test_header_only_files_produce_empty_tables(lake, tmp_path):
    features = medallion.refresh(write_csv(tmp_path / "raw"), lake)
    assert len(features.columns) == 9
    assert set(sizes(lake).values()) == {0}


def test_resumed_refresh_skips_completed_layers(lake, story, tmp_path):
    def fail_after_silver(layer: str) -> None:
        if layer == "silver":
            raise SimulatedFailure

    medallion.refresh(
        write_csv(tmp_path / "older", orders_header=[header("O1", "Old")]), lake
    )
    with pytest.raises(SimulatedFailure):
        medallion.refresh(story, lake, on_layer=fail_after_silver)
    assert not lake.is_consistent()
    completed_files = list_layer_files(lake, "bronze") | list_layer_files(
        lake, "silver"
    )

    assert_rows(medallion.refresh(story, lake, resume=True), EXPECTED_FEATURES)
    assert (
        list_layer_files(lake, "bronze") | list_layer_files(lake, "silver")
        == completed_files
    )
    assert lake.is_consistent()

    write_csv(Path(story), **SAMPLE_ROWS | {"products": [product("P2", on=LATER)]})
    medallion.refresh(story, lake, resume=True)
    assert sizes(lake) == EXPECTED_ROW_COUNTS | {"products": 2, "dim_product": 2}


def test_partially_written_layer_blocks_downstream_build(lake, story):
    medallion.load_bronze(story, lake)
    with pytest.raises(SimulatedFailure), lake.rebuilding("bronze"):
        lake.replace(ORDERS.name, lake.spark.range(1))
        raise SimulatedFailure
    with pytest.raises(UnfinishedLayerError):
        medallion.build_silver(lake)
    assert_rows(medallion.refresh(story, lake, resume=True), EXPECTED_FEATURES)


def test_missing_entity_fails_load_before_any_write(lake, tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "orders_header.csv").write_text("order_id\nO1\n")
    with pytest.raises(FileNotFoundError, match=r"orders_detail\*\.csv"):
        medallion.load_bronze(str(raw_dir), lake)
    assert not Path(lake.root).exists()


def test_reordered_csv_headers_are_rejected(spark, lake, story):
    Path(story, "orders_header_9.csv").write_text(
        ",".join(ORDERS.columns[::-1]) + "\n1,2,3\n"
    )
    with pytest.raises(HeaderMismatchError, match="orders_header_9.csv is reordered"):
        medallion.load_bronze(story, lake, strict=True)
    with pytest.raises(Exception, match="CSV header does not conform|FAILED_READ_FILE"):
        read_csv(spark, story, ORDERS).collect()


def test_strict_mode_rejects_unparseable_values_before_writing_silver(lake, tmp_path):
    # The date is intentionally malformed.
    raw_dir = write_csv(tmp_path / "raw", orders_header=[header("O1", day="31/01")])
    medallion.load_bronze(raw_dir, lake)
    with pytest.raises(UnreadableValuesError, match="'31/01' in column order_date"):
        medallion.build_silver(lake, strict=True)
    assert not Path(lake.root, "silver").exists()
    assert medallion.build_silver(lake).first().order_date is None


def test_refresh_tolerates_extra_missing_and_relocated_columns(lake, tmp_path):
    files = {
        "orders_header.csv": "order_id,order_date,flag_promo_pedido,order_net_amount,route\n"
        "O1,2024-05-31,1,10,r7\n",
        "orders_detail.csv": "order_id,line_id,customer_id,canal,product_category,qty_units,"
        "order_net_amount_replicated\nO1,1,C1,tradicional,tea,2,10\n",
        "customers.csv": "customer_id,region\nC1,south\n",
        "products.csv": "product_id\nP1\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    expected = [("C1", 10.0, 1, 10.0, 1.0, date(2024, 5, 31), 0, 0.0, 1)]
    assert_rows(medallion.refresh(str(tmp_path), lake), expected)
    assert lake.read("fact_order_line").first().route == "r7"


def test_channel_window_and_as_of_date_are_configurable(lake, story):
    spec = FeatureSpec(
        channel="moderno", months=1, as_of=date(2024, 6, 29), undefined_gap=None
    )
    features = medallion.refresh(story, lake, spec)
    assert features.columns[1] == "ventas_total_1m"
    assert_rows(features, [("C1", 0.0, 1, 0.0, 0.0, date(2024, 5, 31), 29, None, 0)])


def test_cli_runs_refresh(lake, story, capsys):
    main([story, lake.root, "--as-of", "2024-05-31", "--strict"])
    assert_rows(lake.read("dim_features"), EXPECTED_FEATURES[:3])
    assert capsys.readouterr().out.splitlines()[-1] == "gold is in place"


def test_line_numbers_continue_across_file_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        f"products_{size}.csv": ["", *(f"line {n}" for n in range(size))]
        for size in (2, 300)
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    assert_rows(
        read_lines(spark, str(tmp_path)),
        [tuple(row.values()) for row in make_landing_lines(files)],
    )


def test_read_csv_preserves_multiline_records_and_splits_every_file(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    single_line = [header(f"P{n}", 'a "b"') for n in range(100)]
    multiline = [
        header(f"B{n}", day='2024-01-01 a\nb,"c"\n', on="2024-02-01")
        for n in range(100)
    ]
    records = read_csv(
        spark, write_csv(tmp_path, orders_header=single_line + multiline), ORDERS
    )
    columns = (*ORDERS.columns, "file_name")
    assert_rows(
        records, [tuple(map(row.get, columns)) for row in single_line + multiline]
    )
    splits = records.withColumn("task", F.spark_partition_id()).groupBy("source_file")
    splits = splits.agg(F.count_distinct("task") > 1)
    assert_rows(
        splits, [(single_line[0]["file_name"], True), (multiline[0]["file_name"], True)]
    )


def test_load_by_name_aligns_columns_and_quarantines_malformed_lines(lake, tmp_path):
    # Two lines are intentionally malformed: one has too few fields, the other an unclosed quote.
    lines = ["CANAL,order_id,route", "moderno,O2,r7", "moderno,O3", 'moderno,"O4,r7']
    raw_dir = write_csv(tmp_path / "raw", orders_header=[header("O1")])
    Path(raw_dir, "orders_header_9.csv").write_text("\n".join(lines))
    medallion.load_bronze(raw_dir, lake, by_name=True)
    bronze_df = lake.read(ORDERS.name)
    assert bronze_df.columns == [*ORDERS.columns, LOAD_TIME, "source_file"]
    assert_rows(
        bronze_df.select("order_id", "canal"),
        [("O1", "tradicional"), ("O2", "moderno")],
    )
    reasons = lake.quarantine().select("line_no", "reason")
    assert_rows(reasons, [(3, "too_few_fields"), (4, "bad_quotes")])

"""Tests that a malformed CSV quote affects only its own line. Injected corruption is synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from orderlake.entities import LINES, LOAD_TIME, ORDERS, PRODUCTS
from orderlake.operators.scans import with_running_aggregate
from orderlake.plans import medallion
from orderlake.plans.recovery import RecoveredBronze
from orderlake.sources.csv_files import read_csv
from orderlake.sources.framing import MalformedRecordsError, FramingConfig
from orderlake.sources.lake import Lake
from orderlake.streaming import bronze
from tests.comparing import assert_rows
from tests.samples import header, write_csv

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}

MIXED_FILE = "orders_header [1].csv"
MIXED_LINES = [
    ",".join(ORDERS.columns),
    'O1,"two\r\nlines",,,,1,',
    'O2,"never closed,,,,2,',
    "O3,C3,,,,3,",
    'O4,"""a"",\n\n  \r\nb","c\rd\r",,,4,"\n"',
    "",
    "O5,short",
    'O6,C6,,,,6,"open to the end',
    "O7,C7,,,,7,",
]
MIXED_RECORDS = [
    ("O1", "two\r\nlines", None, None, None, "1", None),
    ("O2", "never closed,,,,2,", None, None, None, None, None),
    ("O3", "C3", None, None, None, "3", None),
    ("O4", '"a",\n\n  \r\nb', "c\rd\r", None, None, "4", "\n"),
    ("O5", "short", None, None, None, None, None),
    ("O6", "C6", None, None, None, "6", "open to the end"),
    ("O7", "C7", None, None, None, "7", None),
]


def parse_fields(text: str) -> list[str | None] | None:
    """Parse one record's fields character by character. Return None if its quoting is invalid."""
    fields, state = [""], "start"
    for character in text:
        if state == "quoted" and character == '"':
            state = "closed"
        elif state == "quoted":
            fields[-1] += character
        elif character == ",":
            state = "start"
            fields.append("")
        elif character == '"' and state != "bare":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif character in '"\n' or state == "closed":
            return None
        else:
            state, fields[-1] = "bare", fields[-1] + character
    return None if state == "quoted" else [field or None for field in fields]


def parse_records_sequentially(content: str) -> list[tuple]:
    """Parse CSV content by brute force, trying successively longer line spans for each record.

    Return a (start line, line count, fields, malformed text) tuple per record.
    """
    lines, records, offset, num_columns = (
        re.findall(r"[^\n]*\n|[^\n]+", content),
        [],
        0,
        None,
    )
    while offset < len(lines):
        spans, line_count = [
            re.sub(r"\r?\n\Z", "", span) for span in accumulate(lines[offset:])
        ], 1
        if spans[0].strip(" ") and num_columns is None:
            num_columns = spans[0].count(",") + 1
        elif spans[0].strip(" "):
            candidates = (
                (n, parse_fields(span), None) for n, span in enumerate(spans, 1)
            )
            valid_records = (
                record for record in candidates if len(record[1] or ()) == num_columns
            )
            line_count, *parsed = next(valid_records, (1, None, spans[0]))
            records.append((offset + 1, line_count, *parsed))
        offset += line_count
    return records


def write_mixed_delivery(output_dir: Path) -> str:
    raw_dir = write_csv(output_dir)
    (output_dir / MIXED_FILE).write_bytes("\r\n".join(MIXED_LINES).encode())
    return raw_dir


def test_records_match_sequential_reference_parser(spark, settings, tmp_path):
    settings(SMALL_SPLITS_CONF)
    rng = random.Random(5)
    raw_dir = Path(write_csv(tmp_path / "raw"))
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "a",
        "é",
        " ",
        "\n",
        "\r\n",
        ',"',
        '",',
        'x,"\n',
        "b,c\n",
    ]
    sizes = [30] * 40 + [900] * 3
    contents = [
        "\n \r\nh,i\n" + "".join(rng.choices(tokens, k=size)) + "\n" for size in sizes
    ]
    # Ambiguous quoting: each line could either close the previous record or open a new one.
    contents.append("h,i\n" + 'x,"\n' * 301)
    files = {f"products_{i}.csv": content for i, content in enumerate(contents)}
    for name, content in files.items():
        (raw_dir / name).write_bytes(content.encode())

    recovered = RecoveredBronze(spark, str(tmp_path / "bronze"))
    recovered.load(str(raw_dir), framing=FramingConfig(block=7))
    settings({"spark.sql.files.maxPartitionBytes": "128m"})

    expected = [
        (name, *record)
        for name in files
        for record in parse_records_sequentially(files[name])
    ]
    assert (
        sum(row[2] > 2 for row in expected) > 3
        and sum(row[3] is None for row in expected) > 100
    )
    assert_rows(recovered.listing(), expected)
    assert (
        recovered.records(PRODUCTS).select(LOAD_TIME, "header").distinct().count() == 1
    )


def test_quote_closed_beyond_line_limit_does_not_merge_records(spark, tmp_path):
    raw_dir = write_csv(tmp_path / "raw")
    Path(raw_dir, "products.csv").write_text('h,i\n1,"a\n2,b\n3,c"\n4,"d\ne"\n')
    recovered = RecoveredBronze(spark, str(tmp_path / "bronze"))
    with pytest.raises(
        MalformedRecordsError, match="line 2 of products.csv has bad_quotes"
    ):
        recovered.load(raw_dir, framing=FramingConfig(longest_record=2), strict=True)
    assert not Path(recovered.root).exists()

    recovered.load(raw_dir, framing=FramingConfig(longest_record=2))
    assert_rows(
        recovered.records(PRODUCTS).select("fields"), [(["2", "b"],), (["4", "d\ne"],)]
    )
    assert_rows(recovered.damaged()["line_no", "line_text"], [(2, '1,"a'), (4, '3,c"')])


def test_load_keeps_malformed_records_by_default_and_fails_in_strict_mode(
    spark, tmp_path
):
    raw_dir = write_mixed_delivery(tmp_path / "raw")
    lake = Lake(spark, str(tmp_path / "lake"))
    with pytest.raises(
        MalformedRecordsError, match=r"3 line\(s\) are damaged; line 4 of"
    ):
        medallion.refresh(raw_dir, lake, strict=True)
    assert not Path(lake.root).exists()

    medallion.load_bronze(raw_dir, lake)
    assert_rows(lake.read(ORDERS.name).select(*ORDERS.columns), MIXED_RECORDS)
    reasons = [(4, "bad_quotes"), (12, "too_few_fields"), (13, "bad_quotes")]
    assert_rows(lake.quarantine()["line_no", "reason"], reasons)


def test_stream_ingests_exactly_once_after_crash(spark, tmp_path, monkeypatch):
    raw_dir = write_mixed_delivery(tmp_path / "raw")
    table_dir = tmp_path / "bronze"
    write_csv(Path(raw_dir), orders_header=[header("O8")])

    def run_ingest(**options) -> None:
        paths = str(table_dir), str(tmp_path / "progress")
        bronze.start_bronze_ingest(
            spark, raw_dir, ORDERS, *paths, **options
        ).awaitTermination()

    def move_one_file_and_fail(*_) -> None:
        first_file, _, *_ = sorted(table_dir.glob("_staged/*.parquet"))
        first_file.rename(table_dir / first_file.name)
        raise RuntimeError("killed")

    with pytest.raises(StreamingQueryException, match="are damaged"):
        run_ingest(strict=True)
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="killed"
    ):
        patched.setattr(bronze, "move_files", move_one_file_and_fail)
        run_ingest()
    run_ingest()
    valid_row = tuple(map(header("O8").get, ORDERS.columns))
    assert_rows(
        spark.read.parquet(str(table_dir)).select(*ORDERS.columns),
        [*MIXED_RECORDS, valid_row],
    )


def test_detail_files_with_unclosed_quotes_lose_no_records(spark, large, tmp_path):
    files = defaultdict(list)
    for row in (
        pq.read_table(f"{large}/landing_lines.parquet").sort_by("line_no").to_pylist()
    ):
        files[row["file_name"]].append(row["line_text"])
    expected = []
    for name, (header_line, *lines) in files.items():
        if Path(name).match(LINES.file_pattern) and header_line == ",".join(
            LINES.columns
        ):
            (tmp_path / name).write_text(
                "\n".join([header_line, *lines]), encoding="utf-8"
            )
            expected += [(name, line) for line in lines if line.strip(" ")]
    assert any(line.count('"') % 2 for _, line in expected)
    records_df = read_csv(spark, str(tmp_path), LINES)
    assert_rows(records_df.select("source_file"), [(name,) for name, _ in expected])


def test_reads_carriage_return_line_endings(spark, tmp_path):
    (tmp_path / "products.csv").write_bytes(b"product_id,brand\rP1,a\rP2,b\r")
    assert_rows(
        read_csv(spark, str(tmp_path), PRODUCTS).select("brand"), [("a",), ("b",)]
    )


def test_running_aggregate_carries_across_blocks_and_gaps(spark):
    rows = [(group, pos) for group in "ab" for pos in (0, 1, 2, 3, 7, 40, 41)]
    df = spark.createDataFrame(rows, "group string, at long")
    result_df = with_running_aggregate(
        df, "sum", F.sum, F.col("at"), within="group", position="at", block=3
    )
    assert_rows(
        result_df,
        [(g, pos, sum(n for h, n in rows if h == g and n <= pos)) for g, pos in rows],
    )

"""Test that WARC revisit resolution follows HTTP cache semantics. All records are synthetic."""

from __future__ import annotations

import gzip
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from orderlake.llm.warc import canonical_url, parse_records, read_warc, resolve_revisits
from tests.comparing import assert_rows

START = datetime(2024, 3, 1)
URL = "http://a.org"


def record(
    name, url, minute, status=200, headers=(), body=b"", warc_headers=()
) -> bytes:
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body
    date = (
        "never"
        if minute is None
        else f"{START + timedelta(minutes=minute):%Y-%m-%dT%H:%M:%SZ}"
    )
    fields = [
        f"WARC-Type: {'revisit' if status == 304 else 'response'}",
        f"WARC-Record-ID: {name}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {date}",
        *warc_headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.1", *fields, "", ""]).encode() + block + b"\r\n\r\n"


def resolved(spark, records):
    raw_df = spark.createDataFrame(
        [(raw_record, "own") for raw_record in records], "record binary, length string"
    )
    return resolve_revisits(
        parse_records(raw_df).withColumns({"url": F.lit(1), "row": F.lit(1)})
    )


def test_canonicalizes_url_variants(spark):
    expected = {
        "HTTP://User@WWW.Example.org:80/Path/?b=2&utm_source=x&a=1#top": "example.org/Path?a=1&b=2",
        "https://example.org./Path?a=1&b=2": "example.org/Path?a=1&b=2",
        "https://example.org:8080/": "example.org:8080",
        "https://example.org/?utm_medium=x": "example.org",
        "dns:example.org": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert_rows(
        urls_df.select("url", canonical_url(F.col("url"))), list(expected.items())
    )


def test_cache_validators_determine_resolution(spark):
    date, later_date = (
        f"Last-Modified: {day} Mar 2024 00:00:00 GMT" for day in ("Fri, 01", "Sat, 02")
    )
    cases = [
        (['ETag: "a"'], ['etag:  "a"'], "resolved"),
        (['ETag: "a"'], ['ETag: W/"a"'], "resolved"),
        (['ETag: W/"a"'], ['ETag: "a"'], "validator_mismatch"),
        (['ETag: "a"', date], ['ETag: "b"', date], "validator_mismatch"),
        (['ETag: "a"', date], [date], "resolved"),
        ([date], [later_date], "validator_mismatch"),
        ([date], [], "no_validator"),
        ([], [], "resolved"),
    ]
    records = []
    for n, (cached_headers, revisit_headers, _) in enumerate(cases):
        records.append(
            record("full", f"http://www.site{n}.org/", 0, 200, cached_headers, b"page")
        )
        records.append(record(n, f"<https://site{n}.org#x>", 5, 304, revisit_headers))
    expected_bodies = {"resolved": "page"}
    assert_rows(
        resolved(spark, records).selectExpr(
            "record_id", "resolution", "string(payload)"
        ),
        [
            (str(n), resolution, expected_bodies.get(resolution))
            for n, (*_, resolution) in enumerate(cases)
        ],
    )


def test_merges_only_allowed_headers_and_preserves_body(spark):
    cached_headers = [
        "Content-Length: 9",
        "Vary: a",
        "Vary: b",
        "Server: old",
        "X-Hop: old",
    ]
    cached_headers.append("X-Long: a\r\n b")
    revisit_headers = [
        "Content-Length: 0",
        "VARY: c",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Age: 5",
    ]
    body = b"\xff\x00\r\n\r\n" + bytes(range(256)) * 4000
    records = [
        record("a", URL, 0, 200, cached_headers, body),
        record("b", URL, 1, 304, revisit_headers),
    ]
    (revisit,) = resolved(spark, records).collect()
    assert bytes(revisit.payload) == body
    assert [": ".join(field) for field in revisit.headers] == [
        *("content-length: 9", "server: old", "x-hop: old", "x-long: a b"),
        *("vary: c", "age: 5"),
    ]


def test_revisit_resolves_to_latest_preceding_full_response(spark):
    rng = random.Random(8)
    captures = [
        (
            f"r{n:03}",
            f"http://{rng.choice('aaabc')}.org",
            rng.randrange(0, 900, 20),
            status,
        )
        for n, status in enumerate(rng.choices([200, 304, 404], [2, 5, 1], k=200))
    ]
    captures += captures[:20]

    def find_original_id(target_url: str, revisit_minute: int) -> str | None:
        responses = [
            (minute, name)
            for name, url, minute, status in captures
            if (url, status) == (target_url, 200)
        ]
        return max(
            (response for response in responses if response[0] < revisit_minute),
            default=(0, None),
        )[1]

    result_df = resolved(spark, [record(*capture) for capture in captures])
    expected = [
        (name, find_original_id(url, minute))
        for name, url, minute, status in captures
        if status == 304
    ]
    assert_rows(result_df.select("record_id", "original_id"), expected)


def test_corrupt_records_are_tolerated_and_not_used_as_originals(spark):
    records = [
        None,
        b"",
        b"\xff\xfe not a record",
        record("cut", URL, 1, body=b"x" * 50)[:-30],
        record("truncated", URL, 2, warc_headers=["WARC-Truncated: length"]),
        record("undated", URL, None),
        record("after the damaged", URL, 9, 304),
        record("no date", URL, None, 304),
        record("no url", "", 9, 304),
    ]
    revisit_ids = ("after the damaged", "no date", "no url")
    result_df = resolved(spark, records).select(
        "record_id", "resolution", "headers", "payload"
    )
    assert_rows(
        result_df, [(record_id, "no_original", None, None) for record_id in revisit_ids]
    )
    assert resolved(spark, []).collect() == []


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_splits_files_by_content_length(spark, tmp_path, pack):
    inner = record("inner", "http://b.org", 0)
    records = [record("outer", URL, 0, body=inner), record("next", URL, 1, 304)]
    (tmp_path / "crawl.warc").write_bytes(b"".join(map(pack, records)))
    (revisit,) = resolve_revisits(
        parse_records(read_warc(spark, str(tmp_path)))
    ).collect()
    assert (revisit.record_id, revisit.original_id, bytes(revisit.payload)) == (
        "next",
        "outer",
        inner,
    )


def test_reader_recovers_from_corruption_and_reports_byte_ranges(spark, tmp_path):
    # The archive is corrupted on purpose for the test.
    bodies = [
        random.Random(n).randbytes(size)
        for n, size in enumerate([9, 70_000, 9, 9, 900])
    ]
    records = [record(str(n), URL, n, body=body) for n, body in enumerate(bodies)]
    members = [gzip.compress(raw_record) for raw_record in records]
    corrupt_member = members[2][:30] + bytes([members[2][30] ^ 0xFF]) + members[2][31:]
    parts = [
        b"..",
        members[0],
        b"junk",
        members[1],
        corrupt_member,
        members[3],
        members[4][:-200],
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(parts))

    raw_df = read_warc(spark, str(tmp_path))
    parsed_df = parse_records(raw_df.dropna(subset=["record"]))
    assert_rows(
        parsed_df["record_id", "complete"],
        [(record_id, record_id != "4") for record_id in "0134"],
    )
    assert parsed_df.where("record_id = '1'").first().payload == bodies[1]
    corrupt_ranges = [(sum(map(len, parts[:n])), len(parts[n])) for n in (0, 2, 4, 6)]
    assert_rows(raw_df["damaged_at", "damaged_bytes"].dropna(), corrupt_ranges)

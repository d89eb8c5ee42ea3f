"""Read WARC records and resolve "not modified" revisits to their original responses.

A crawler that receives a 304 stores a revisit record without a body. The page is restored from the
latest earlier full response for the same URL, provided the validators match, with its headers
updated as in an HTTP cache (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderlake.llm.gzip_members import MAGIC, GzipMemberReader
from orderlake.llm.texts import BLOCK_ROWS
from orderlake.operators.joins import lookup, disable_broadcast
from orderlake.workspace import materialize

# Headers that a 304 never updates, as they describe the stored body or are hop-by-hop.
NON_UPDATABLE_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

_BLANK_LINE = "\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"^content-length:[ \t]*(\d{1,10})\s*$", re.I | re.M)
_RECORD_OR_MEMBER = re.compile(b"WARC/|(?P<member>%s)" % MAGIC.pattern)
_BATCH_BYTES = 8 << 20
_READ_SCHEMA = pa.schema(
    {
        "file": "string",
        "record": "binary",
        "damaged_at": "int64",
        "damaged_bytes": "int64",
    }
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into rows of ``file`` and binary ``record``.

    Each file is read by a single task and must be under 2 GB, as WARC files usually are. Bytes
    between records are skipped, and a truncated record is returned as is. After invalid bytes or
    a corrupt gzip member, reading resumes at the next member. Each corrupt range is reported as a
    row with a null record, its offset in ``damaged_at`` and its length in ``damaged_bytes``.
    """

    def extract_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for rows in _batch_rows(
                    _scan_file(memoryview(content.as_buffer()).cast("B"))
                ):
                    yield pa.RecordBatch.from_pylist(
                        [{"file": file_path} | row for row in rows], _READ_SCHEMA
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(extract_records, from_arrow_schema(_READ_SCHEMA))


def _scan_file(content: memoryview) -> Iterator[dict]:
    """Yield a file's records and corrupt byte ranges.

    The file is treated as gzipped if a gzip member appears before any WARC record.
    """
    first_match = _RECORD_OR_MEMBER.search(content)
    if not (first_match and first_match["member"]):
        stream = io.BufferedReader(pa.BufferReader(content))
        yield from ({"record": record} for record in _iter_records(stream))
        return
    offset = 0
    while offset < len(content):
        reader = GzipMemberReader(content, offset)
        yield from (
            {"record": record} for record in _iter_records(io.BufferedReader(reader))
        )
        if reader.damaged is None:
            return
        yield {"damaged_at": reader.damaged.start, "damaged_bytes": len(reader.damaged)}
        offset = reader.damaged.stop


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield records framed by Content-Length, so a body may hold anything, even another record."""
    header = b""
    for line in stream:
        if header or line.startswith(b"WARC/"):
            header += line
        if header and not line.strip():
            length_match = _CONTENT_LENGTH.search(header)
            yield header + stream.read(int(length_match[1]) if length_match else 0)
            header = b""
    if header:
        yield header


def _batch_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("record", b""))
        if batch_bytes >= _BATCH_BYTES or len(batch) >= BLOCK_ROWS:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each raw ``record`` into columns, using null for missing or malformed fields.

    The columns are ``record_id``, ``record_type``, ``profile``, ``target_uri``, ``captured_at``,
    ``complete`` (the block has its declared length and is not marked as truncated), and the HTTP
    message's ``status``, ``http_head`` and binary ``payload``.
    """
    warc_head = F.col("warc_head")
    length = F.col("length")
    parsed = records.select("record", _header_block(F.col("record")).alias("warc_head"))
    declared_length = _header_value(warc_head, "Content-Length").try_cast("int")
    parsed = parsed.withColumn("length", declared_length).select(
        warc_head,
        length,
        F.substring("record", F.octet_length(warc_head) + 5, length).alias("block"),
    )
    parsed = parsed.withColumn("http_head", _header_block(F.col("block")))
    status = F.regexp_extract("http_head", r"^HTTP/\S+ +(\d{3})", 1).try_cast("int")
    is_complete = (F.octet_length("block") == length) & _header_value(
        warc_head, "WARC-Truncated"
    ).isNull()
    return parsed.select(
        _header_value(warc_head, "WARC-Record-ID").alias("record_id"),
        F.lower(_header_value(warc_head, "WARC-Type")).alias("record_type"),
        _header_value(warc_head, "WARC-Profile").alias("profile"),
        F.btrim(_header_value(warc_head, "WARC-Target-URI"), F.lit("<>")).alias(
            "target_uri"
        ),
        _header_value(warc_head, "WARC-Date")
        .try_cast("timestamp")
        .alias("captured_at"),
        F.coalesce(is_complete, F.lit(False)).alias("complete"),
        status.alias("status"),
        F.when(status.isNotNull(), F.make_valid_utf8("http_head")).alias("http_head"),
        F.substring("block", F.octet_length("http_head") + 5, length).alias("payload"),
    )


def canonical_url(url: Column) -> Column:
    """Normalise an HTTP(S) URL to its canonical form, or return null for anything else.

    The scheme, user info, ``www.``, default port, fragment, trailing slash and tracking parameters
    are removed, the host is lower-cased and the remaining parameters are sorted. Path and query
    keep their case.
    """
    pattern = r"(?is)^\s*https?://(?:[^/?#@]*@)?(?:www\.)?([^/?#\s]+)([^?#\s]*)(?:\?([^#\s]*))?"
    host, path, query = (F.regexp_extract(url, pattern, group) for group in (1, 2, 3))
    parameters = F.filter(
        F.split(query, "&"), lambda param: ~param.rlike("^($|utm_|gclid=|fbclid=)")
    )
    return F.concat(
        F.nullif(F.regexp_replace(F.lower(host), r"\.?(:(80|443))?$", ""), F.lit("")),
        F.rtrim(path, F.lit("/")),
        F.rtrim(
            F.concat(F.lit("?"), F.array_join(F.sort_array(parameters), "&")),
            F.lit("?"),
        ),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the parsed ``records``, joined to its original.

    The original is the latest complete response with status 200 and the same canonical URL that
    was captured strictly earlier. Ties are broken by the highest record id. The ``resolution`` is
    one of:

    * ``resolved``: ``headers`` are the original's with the updatable ones refreshed, and
      ``payload`` is its body. Both are null for every other resolution.
    * ``no_original``: no original exists, or the revisit has no valid URL or date.
    * ``validator_mismatch``: the ETags or, if the revisit has none, the Last-Modified dates differ.
      There is no fallback to an older response, as the page has changed since.
    * ``no_validator``: the revisit has no validator although the original has one.

    The other columns are ``record_id``, ``url``, ``captured_at``, ``original_id`` and
    ``original_at``. Duplicate revisits produce duplicate rows; duplicate responses count once.
    Bodies are never truncated, extra input columns are ignored, and empty input returns no rows.
    """
    record_type = F.col("record_type")
    status = F.col("status")
    is_full_response = (record_type == "response") & (status == 200) & F.col("complete")
    is_revisit = (record_type == "revisit") & (
        (status == 304) | F.col("profile").endswith("server-not-modified")
    )
    captures = materialize(
        records.select(
            F.monotonically_increasing_id().alias("row"),
            F.when(is_full_response, True).when(is_revisit, False).alias("full"),
            "record_id",
            canonical_url(F.col("target_uri")).alias("url"),
            "captured_at",
            "http_head",
            F.when(is_full_response, F.col("payload")).alias("payload"),
        ).where(F.col("full").isNotNull())
    )
    revisits = captures.where(~F.col("full")).drop("row", "full", "payload")
    originals = captures.where("full").select(
        "row",
        F.col("record_id").alias("original_id"),
        F.col("captured_at").alias("original_at"),
        F.col("http_head").alias("stored_head"),
        "payload",
    )
    joined = lookup(
        revisits, _as_of_join_responses(captures), ["url", "captured_at"], "left"
    )
    joined = lookup(joined, disable_broadcast(originals), "row", "left").withColumn(
        "resolution", _resolution_status(F.col("stored_head"), F.col("http_head"))
    )
    is_resolved = F.col("resolution") == "resolved"
    joined = joined.withColumns(
        {
            "stored": _parse_headers(F.col("stored_head")),
            "fresh": _parse_headers(F.col("http_head")),
        }
    )
    joined = joined.withColumn(
        "fresh", _filter_updatable_headers(F.col("fresh"), F.col("http_head"))
    )
    return joined.select(
        "record_id",
        "url",
        "captured_at",
        "resolution",
        "original_id",
        "original_at",
        F.when(is_resolved, _merge_headers(F.col("stored"), F.col("fresh"))).alias(
            "headers"
        ),
        F.when(is_resolved, F.col("payload")).alias("payload"),
    )


def _as_of_join_responses(captures: DataFrame) -> DataFrame:
    """Return the ``row`` id of the latest earlier response for each revisit URL and timestamp.

    Captures are first aggregated by URL and timestamp. One window then runs within each hour and
    another across hours, so even a URL with a third of all records is never sorted in one task.
    """
    version = F.struct("captured_at", "record_id", F.xxhash64("http_head"), "row")
    by_timestamp = (
        captures.dropna(subset=["url", "captured_at"])
        .groupBy("url", "captured_at")
        .agg(
            F.max(F.when(F.col("full"), version)).alias("response"),
            F.bool_or(~F.col("full")).alias("revisited"),
        )
        .withColumn("hour", F.floor(F.unix_seconds("captured_at") / 3600))
    )

    def get_previous_response(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.max("response").over(window.rowsBetween(Window.unboundedPreceding, -1))

    by_hour = by_timestamp.groupBy("url", "hour").agg(
        F.max("response").alias("response")
    )
    before_hour = by_hour.select(
        "url", "hour", get_previous_response("hour", "url").alias("carried")
    )
    within_hour = by_timestamp.withColumn(
        "within", get_previous_response("captured_at", "url", "hour")
    )
    return (
        within_hour.where("revisited")
        .join(disable_broadcast(before_hour), ["url", "hour"])
        .select(
            "url", "captured_at", F.coalesce("within", "carried")["row"].alias("row")
        )
    )


def _header_block(message: Column) -> Column:
    return F.substring_index(message.cast("string"), _BLANK_LINE, 1)


def _header_value(head: Column, name: str) -> Column:
    return F.nullif(
        F.trim(F.regexp_extract(head, rf"(?i)\n{name}:\s*?([^\r\n]*)", 1)), F.lit("")
    )


def _parse_headers(head: Column) -> Column:
    """Parse a header block into ordered name/value structs, lower-casing names and unfolding lines."""
    lines = F.split(
        F.regexp_replace(F.coalesce(head, F.lit("")), r"\r?\n[ \t]+", " "), r"\r?\n"
    )
    return F.transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        lambda line: F.struct(
            F.lower(F.trim(F.substring_index(line, ":", 1))).alias("name"),
            F.trim(F.substr(line, F.instr(line, ":") + 1)).alias("value"),
        ),
    )


def _resolution_status(stored_head: Column, revisit_head: Column) -> Column:
    """Compare the cache validators of a revisit and its original to determine the resolution.

    A strong ETag on the revisit must match exactly; a weak one also matches its strong form.
    """
    old_etag = _header_value(stored_head, "ETag")
    new_etag = _header_value(revisit_head, "ETag")
    old_date = _header_value(stored_head, "Last-Modified")
    new_date = _header_value(revisit_head, "Last-Modified")
    etags_match = (new_etag == old_etag) | (new_etag == F.concat(F.lit("W/"), old_etag))
    validators_match = F.when(new_etag.isNotNull(), etags_match).otherwise(
        new_date == old_date
    )
    lacks_validator = new_etag.isNull() & new_date.isNull()
    return (
        F.when(stored_head.isNull(), "no_original")
        .when(
            validators_match
            | (lacks_validator & old_etag.isNull() & old_date.isNull()),
            "resolved",
        )
        .when(lacks_validator, "no_validator")
        .otherwise("validator_mismatch")
    )


def _filter_updatable_headers(headers: Column, head: Column) -> Column:
    hop_by_hop = F.split(
        F.lower(F.coalesce(_header_value(head, "Connection"), F.lit(""))), r"\s*,\s*"
    )
    excluded_names = F.concat(F.lit(list(NON_UPDATABLE_HEADERS)), hop_by_hop)
    return F.filter(
        headers, lambda header: ~F.array_contains(excluded_names, header["name"])
    )


def _merge_headers(stored: Column, updates: Column) -> Column:
    unchanged = F.filter(
        stored, lambda header: ~F.array_contains(updates["name"], header["name"])
    )
    return F.concat(unchanged, updates)

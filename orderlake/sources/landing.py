"""Parsing and validation of landing files with unreliable schemas, given as one row per line.

The input has ``file_name``, ``line_no`` and ``line_text``; :func:`csv_files.read_lines` builds it
from a folder. Lines containing only spaces are skipped, and a file's first remaining line is its
header. Headers are found by aggregation and joined back, so no task has to hold a whole file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.entities import ENTITIES, SOURCE_FILE, Entity
from orderlake.functions.csv_text import (
    CSV_DIALECT,
    ascii_lower,
    is_non_blank,
    header_names,
    is_well_quoted,
    split_fields,
    unquote,
    without_byte_order_mark,
)
from orderlake.functions.parsing import read_text
from orderlake.operators.joins import lookup


class HeaderMismatchError(ValueError):
    """Raised when a file's header does not list its entity's columns in the expected order."""


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that were archived as ``landing_lines.parquet`` in a folder of extracts."""
    schema = "file_name string, line_no bigint, line_text string"
    return spark.read.schema(schema).parquet(f"{folder}/landing_lines.parquet")


def read_by_position(lines: DataFrame, entity: Entity) -> DataFrame:
    """Parse the entity's records by position into strings plus ``source_file``, ignoring headers.

    As in a plain CSV read, short records are padded with nulls and long ones are truncated.
    """
    records = _extract_records(lines.where(matches_entity(entity)))
    fields = F.from_csv("line_text", F.lit(entity.text_schema.toDDL()), CSV_DIALECT)
    return records.select(fields.alias("fields"), "file_name").select(
        "fields.*", F.col("file_name").alias(SOURCE_FILE)
    )


def read_by_name(lines: DataFrame, entity: Entity) -> DataFrame:
    """Parse the entity's records, resolving columns by name against each file's header.

    Matching ignores ASCII case and column order. Missing columns are null. Unknown columns and
    repeated header lines are dropped.
    """
    header_columns = header_names(F.col("header"))
    positions = F.array(
        *(F.array_position(header_columns, name).cast("int") for name in entity.columns)
    )
    records = (
        _extract_records(lines.where(matches_entity(entity)), positions=positions)
        .where(~F.col("line_text").eqNullSafe(F.col("header")))
        .withColumn("fields", split_fields(F.col("line_text")))
    )
    # A missing column has position 0, which becomes index -1 and yields null.
    values = (
        read_text(unquote(F.get("fields", F.col("positions")[index] - 1))).alias(name)
        for index, name in enumerate(entity.columns)
    )
    return records.select("file_name", "line_no", *values)


def check_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``entity``, header ``status``, ``missing_columns`` and record count.

    The status is ``ok``, ``reordered``, ``different``, or ``ignored`` for a file that matches
    no entity. The comparison ignores quotes and ASCII case.
    """
    header_columns = F.split(ascii_lower(F.translate("header", '"', "")), ",")
    headers = _extract_headers(lines).withColumns(
        {
            "entity": by_entity(lambda entity: F.lit(entity.name)),
            "expected": by_entity(lambda entity: F.lit(list(entity.columns))),
            "names": F.coalesce(header_columns, F.array()),
        }
    )
    status = (
        F.when(F.col("entity").isNull(), "ignored")
        .when(F.col("names") == F.col("expected"), "ok")
        .when(F.sort_array("names") == F.sort_array("expected"), "reordered")
        .otherwise("different")
    )
    missing_columns = read_text(F.array_join(F.array_except("expected", "names"), ","))
    return headers.select(
        "file_name",
        "entity",
        status.alias("status"),
        missing_columns.alias("missing_columns"),
        "record_count",
    )


def require_matching_headers(lines: DataFrame) -> None:
    """Raise :class:`HeaderMismatchError` unless every entity file's header is ``ok``."""
    mismatched = check_headers(lines).where(
        F.col("status").isin("reordered", "different")
    )
    count, first = mismatched.agg(
        F.count("*"), F.min(F.struct("file_name", "status"))
    ).first()
    if count:
        raise HeaderMismatchError(
            f"{count} file(s) have an unexpected header; {first.file_name} is {first.status}."
        )


def malformed_records(lines: DataFrame) -> DataFrame:
    """Return entity file lines a permissive read would pad, truncate or misparse, with reasons."""
    header, line = F.col("header"), F.col("line_text")
    header_width = F.when(is_well_quoted(header), F.size(split_fields(header)))
    records = _extract_records(
        lines.where(by_entity(lambda _: F.lit(True))), header_width=header_width
    )
    num_fields = F.size(split_fields(line))
    reason = (
        F.when(line == header, "repeated_header")
        .when(~is_well_quoted(line), "bad_quotes")
        .when(num_fields < F.col("header_width"), "too_few_fields")
        .when(num_fields > F.col("header_width"), "too_many_fields")
    )
    return records.select(
        "file_name", "line_no", reason.alias("reason"), "line_text"
    ).where(F.col("reason").isNotNull())


def matches_entity(entity: Entity) -> Column:
    """Return whether ``file_name`` matches the entity's file pattern."""
    file_name = F.col("file_name")
    return file_name.startswith(entity.name) & file_name.endswith(".csv")


def by_entity(value_fn: Callable[[Entity], Column]) -> Column:
    """Return ``value_fn`` applied to the file's entity, or null if no entity matches."""
    return F.coalesce(
        *(F.when(matches_entity(entity), value_fn(entity)) for entity in ENTITIES)
    )


def _has_text() -> Column:
    return is_non_blank(F.col("line_text"))


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``header`` and ``header_no``, null if the file is blank."""
    file_stats = lines.groupBy("file_name").agg(
        F.min(F.when(_has_text(), F.struct("line_no", "line_text"))).alias("first"),
        F.count_if(_has_text()).alias("filled_lines"),
    )
    return file_stats.select(
        "file_name",
        F.col("first.line_no").alias("header_no"),
        without_byte_order_mark(F.col("first.line_text")).alias("header"),
        F.greatest(F.col("filled_lines") - 1, F.lit(0)).alias("record_count"),
    )


def _extract_records(lines: DataFrame, **header_exprs: Column) -> DataFrame:
    """Return the lines after each file's ``header``, with ``header_exprs`` computed once per file."""
    headers = _extract_headers(lines).withColumns(header_exprs)
    # Null-safe comparisons keep this an outer join, which stops Spark from broadcasting the lines.
    with_header = lookup(lines.where(_has_text()), headers, "file_name", "left")
    return with_header.where(~F.col("line_no").eqNullSafe(F.col("header_no")))

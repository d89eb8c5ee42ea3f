"""Read landed files as numbered text lines. Lines end in LF or CRLF; files are read in splits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.entities import ENTITIES, Entity
from orderlake.functions.csv_text import (
    field_count,
    is_non_blank,
    occurrences,
    without_byte_order_mark,
)
from orderlake.operators.joins import lookup
from orderlake.workspace import ScratchSpace


def file_pattern(entities: Sequence[Entity] = ENTITIES) -> str:
    """Return a glob that matches the file names of any of ``entities``."""
    return "{" + ",".join(entity.file_pattern for entity in entities) + "}"


def file_name() -> Column:
    """Return a row's decoded file name. Spark percent-encodes it but leaves plus signs as is."""
    name = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name)


def scan_text(
    spark: SparkSession, folder: str | list[str], entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Read one row per line: ``file``, ``file_name``, ``split``, ``line_text`` and ``ending``."""
    line = F.col("value")
    is_crlf = line.endswith("\r")
    return spark.read.text(
        folder, lineSep="\n", pathGlobFilter=file_pattern(entities)
    ).select(
        F.col("_metadata.file_path").alias("file"),
        file_name().alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.when(is_crlf, F.substring(line, 1, F.length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
        F.when(is_crlf, "\r\n").otherwise("\n").alias("ending"),
    )


@dataclass(frozen=True)
class TextFiles:
    """Text files with numbered lines. The first non-blank line of each file is its header.

    Attributes:
        files: ``file``, ``file_name`` and ``header`` (BOM stripped; null for a blank file).
        lines: every line with its 1-based ``line_no`` and its header's ``header_no`` and ``width``.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def number(cls, text_df: DataFrame, scratch: ScratchSpace) -> TextFiles:
        """Assign per-file line numbers to the output of :func:`scan_text`.

        Lines are numbered within each split and offset by the preceding splits, which avoids
        sending a whole file through one task. They are materialized because a rescan may produce
        different splits.
        """
        text_df = scratch.keep(
            text_df.withColumn("position", F.monotonically_increasing_id())
        )
        non_blank_line = F.when(
            is_non_blank(F.col("line_text")), F.struct("position", "line_text")
        )
        splits = text_df.groupBy("file", "file_name", "split").agg(
            F.min("position").alias("first"),
            F.count("*").alias("lines"),
            F.min(non_blank_line).alias("top"),
        )
        file_window = Window.partitionBy("file")
        lines_before = F.sum("lines").over(file_window.orderBy("split")) - F.col(
            "lines"
        )
        header_candidate = F.struct(
            (F.col("top.position") + F.col("shift")).alias("line_no"), "top.line_text"
        )
        header = F.min(F.when(F.col("top").isNotNull(), header_candidate)).over(
            file_window
        )
        column_count = F.coalesce(
            field_count(F.col("header")), occurrences(F.col("header"), ",") + 1
        )
        splits = scratch.keep(
            splits.withColumn("shift", lines_before - F.col("first") + 1)
            .withColumn("header_no", header["line_no"])
            .withColumn("header", without_byte_order_mark(header["line_text"]))
            .withColumn("width", column_count)
            .drop("first", "lines", "top")
        )
        lines = lookup(
            text_df, splits.drop("file_name", "header"), ["file", "split"], "left"
        )
        lines = lines.withColumn("line_no", F.col("position") + F.col("shift"))
        files = splits.where(F.col("split") == 0).select("file", "file_name", "header")
        return cls(files, lines.drop("split", "position", "shift"))

    @property
    def body(self) -> DataFrame:
        """The lines after each file's header, including blank lines."""
        # A null-safe predicate preserves the outer join, so Spark never broadcasts the lines.
        return self.lines.where(F.col("line_no") > F.zeroifnull("header_no"))

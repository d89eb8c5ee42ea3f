"""CSV record framing that distinguishes quoted line breaks from unbalanced quotes.

A *well-formed* record is the shortest sequence of lines that is correctly quoted, has line breaks
only inside quotes and has as many fields as the header. A line that does not start one becomes a
single *malformed* record and parsing resumes on the next line, so a bad line never affects others.
Blank lines outside records are skipped.

This does not require one sequential task per file. Only a line with an odd number of quotes can
open a multiline record, and only the next such line can close it. Each span between two such lines
is therefore validated independently, by aggregating per-line counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.csv_text import (
    field_count,
    field_values,
    is_non_blank,
    occurrences,
)
from orderlake.operators.joins import lookup
from orderlake.operators.scans import BLOCK_SIZE, with_running_aggregate
from orderlake.workspace import ScratchSpace


class MalformedRecordsError(ValueError):
    """Raised when some lines do not belong to any well-formed record."""


@dataclass(frozen=True)
class FramingConfig:
    """Size limits for record framing.

    Attributes:
        longest_record: maximum lines per record. A quote not closed within this limit is malformed,
            and the following lines are parsed as separate records. 1 disables multiline records.
        block: maximum number of lines sorted together. Does not affect the result.
    """

    longest_record: int = 100_000
    block: int = BLOCK_SIZE


LINE_BY_LINE = FramingConfig(longest_record=1)


def frame_records(
    lines: DataFrame, scratch: ScratchSpace, framing: FramingConfig = FramingConfig()
) -> DataFrame:
    """Group ``lines`` into records, assigning each non-blank line to exactly one.

    ``lines`` holds the lines after the header, with ``file``, ``file_name``, ``line_no``,
    ``line_text``, ``ending`` and the header's ``width``. Each record has its file, ``first_line``,
    ``line_count``, ``text``, and either ``fields`` or a ``fault``: ``bad_quotes``,
    ``too_few_fields`` or ``too_many_fields``. Empty fields become null; all others are unchanged.
    """
    file_columns = ["file", "file_name", "width"]
    multiline_records = None
    if framing.longest_record > 1:
        multiline_index, index_count = scratch.keep_counted(
            _find_multiline_records(lines, scratch, framing)
        )
        if index_count:
            multiline_records = _concat_record_lines(
                lookup(lines, multiline_index, ["file", "line_no"]), file_columns
            )
            lines = lookup(lines, multiline_index, ["file", "line_no"], "anti")
    records = lines.where(is_non_blank(F.col("line_text"))).select(
        *file_columns,
        F.col("line_no").alias("first_line"),
        F.lit(1).cast("long").alias("line_count"),
        F.col("line_text").alias("text"),
    )
    if multiline_records is not None:
        records = records.unionByName(multiline_records)

    num_fields = F.col("count")
    header_width = F.col("width")
    error_reason = (
        F.when(num_fields.isNull(), "bad_quotes")
        .when(num_fields < header_width, "too_few_fields")
        .when(num_fields > header_width, "too_many_fields")
    )
    fields = F.when(num_fields == header_width, field_values(F.col("text")))
    with_field_count = records.withColumn("count", field_count(F.col("text")))
    return with_field_count.withColumns({"fields": fields, "fault": error_reason}).drop(
        "count", "width"
    )


def damaged_lines(records: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line_no``, ``reason`` and ``line_text`` for each malformed record."""
    malformed = records.dropna(subset=["fault"]).select(
        "file_name", "first_line", "fault", "text"
    )
    return malformed.toDF("file_name", "line_no", "reason", "line_text")


def require_well_formed(malformed: DataFrame) -> None:
    """Raise :class:`MalformedRecordsError` if the output of :func:`damaged_lines` is not empty."""
    error_details = F.struct("file_name", "line_no", "reason")
    count, first = malformed.agg(F.count("*"), F.min(error_details)).first()
    if count:
        raise MalformedRecordsError(
            f"{count} line(s) are damaged; line {first.line_no} of {first.file_name} "
            f"has {first.reason}."
        )


def _find_multiline_records(
    lines: DataFrame, scratch: ScratchSpace, framing: FramingConfig
) -> DataFrame:
    """Map each ``file`` and ``line_no`` in a multiline record to that record's ``first_line``.

    A line that closes a record cannot also open the next. In a run of consecutive valid spans,
    only the first, third and so on are selected, as a sequential parser would do.
    """
    spans = with_running_aggregate(
        scratch.keep(_find_quote_spans(lines, framing)),
        "last_unsound",
        F.max,
        F.when(~F.col("sound"), F.col("stretch")),
        within="file",
        position="stretch",
        block=framing.block,
    )
    record_spans = spans.where((F.col("stretch") - F.col("last_unsound")) % 2 == 1)
    line_no = F.explode(F.sequence("first_line", "last_line")).alias("line_no")
    return record_spans.select("file", line_no, "first_line")


def _find_quote_spans(lines: DataFrame, framing: FramingConfig) -> DataFrame:
    """Find the spans between lines with odd quote counts, and flag the valid ones as ``sound``.

    Span n (column ``stretch``) runs from a file's nth such line to the next. Span 0, before the
    first such line, is never valid. Lines without quotes cannot affect the result and are skipped.
    """
    line = F.col("line_text")
    has_odd_quotes = F.col("odd")
    quote = F.lit('"')
    quoted_lines = lines.where(line.contains('"')).withColumn(
        "odd", occurrences(line, '"') % 2 == 1
    )
    # Add the quotes that neighbouring lines would supply, so each line parses independently.
    balanced_continuation = F.concat(
        quote, line, F.when(has_odd_quotes, "").otherwise(quote)
    )
    line_stats = quoted_lines.select(
        "file",
        "width",
        "line_no",
        "odd",
        F.when(has_odd_quotes, field_count(F.concat(line, quote))).alias(
            "fields_if_opening"
        ),
        (field_count(balanced_continuation) - 1).alias("fields_if_resuming"),
    )
    line_stats = with_running_aggregate(
        line_stats,
        "nth",
        F.sum,
        has_odd_quotes.cast("int"),
        within="file",
        position="line_no",
        block=framing.block,
    )

    def build_entry(span_id: Column, count_column: str) -> Column:
        return F.struct(span_id.alias("stretch"), F.col(count_column).alias("fields"))

    span_no = F.col("nth")
    boundary_entries = F.array(
        build_entry(span_no - 1, "fields_if_resuming"),
        build_entry(span_no, "fields_if_opening"),
    )
    span_entries = F.when(has_odd_quotes, boundary_entries).otherwise(
        F.array(build_entry(span_no, "fields_if_resuming"))
    )
    first_line = F.min("line_no")
    last_line = F.max("line_no")
    is_valid = (
        (F.count_if(has_odd_quotes) == 2)
        & F.bool_and(F.col("fields").isNotNull())
        & F.sum("fields").eqNullSafe(F.max("width"))
        & (last_line - first_line < framing.longest_record)
    )
    return (
        line_stats.select("file", "width", "line_no", "odd", F.inline(span_entries))
        .groupBy("file", "stretch")
        .agg(
            first_line.alias("first_line"),
            last_line.alias("last_line"),
            is_valid.alias("sound"),
        )
    )


def _concat_record_lines(record_lines: DataFrame, file_columns: list[str]) -> DataFrame:
    """Concatenate each record's lines into ``text``, preserving the line endings between them."""
    line_with_ending = F.concat("line_text", "ending").alias("text")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", line_with_ending)))
    text = F.regexp_replace(F.array_join(sorted_lines["text"], ""), r"\r?\n\z", "")
    return record_lines.groupBy(*file_columns, "first_line").agg(
        F.count("*").alias("line_count"), text.alias("text")
    )

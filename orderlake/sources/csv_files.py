"""Readers for raw CSV files in a landing folder."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.entities import ENTITIES, LOAD_TIME, SOURCE_FILE, Entity
from orderlake.functions.csv_text import (
    CSV_DIALECT,
    field_count,
    field_values,
    is_non_blank,
)
from orderlake.sources.framing import FramingConfig, damaged_lines, frame_records
from orderlake.sources.landing import HeaderMismatchError, matches_entity
from orderlake.sources.text_files import TextFiles, file_name, file_pattern, scan_text
from orderlake.workspace import (
    ScratchSpace,
    distinct_values,
    create_empty_df,
    run_concurrently,
)

MALFORMED_LINES_SCHEMA = (
    "file_name string, line_no long, reason string, line_text string"
)
REJECTED_FILES_SCHEMA = "file_name string, entity string, reason string, missing_columns string, record_count long"

_NO_FILES_ERROR_CLASSES = ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND")


@dataclass(frozen=True)
class LoadResult:
    """The result of loading a landing folder.

    Attributes:
        records: each entity's rows as string columns, with their ``source_file``.
        malformed: malformed lines, with ``file_name``, ``line_no`` and ``reason``.
        refused: files rejected entirely, with their ``reason`` and ``record_count``.
    """

    records: Mapping[Entity, DataFrame]
    malformed: DataFrame
    refused: DataFrame


def read_csv(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Read the entity's files as string columns named by the header, adding ``source_file``.

    ``folder`` may be a glob of several folders. See :func:`load_by_position` for malformed lines.
    """
    with ScratchSpace(spark) as scratch:
        result = load_by_position(spark, folder, scratch, [entity], keep=scratch.result)
        return result.records[entity]


def load_by_position(
    spark: SparkSession,
    folder: str | list[str],
    scratch: ScratchSpace,
    entities: Sequence[Entity] = ENTITIES,
    framing: FramingConfig = FramingConfig(),
    *,
    declared: bool = False,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> LoadResult:
    """Load all records of ``entities`` by position. Each entity's files must share one header.

    Quoted line breaks are preserved within a record. A malformed line is loaded as one record,
    padded or truncated as in permissive mode, and is also reported as malformed. An initial scan
    finds files with lines that are not valid single-line records. Only those files go through
    record framing; the rest use Spark's built-in CSV reader.

    Args:
        declared: use the entity's declared schema instead of inferring columns from the header.
        keep: materializes the framed records, by default for the lifetime of ``scratch``.

    Raises:
        FileNotFoundError: if no file matches an entity's pattern.
        HeaderMismatchError: if a framed file's header differs. Other files fail at read time.
    """
    read_tasks = [
        partial(open_csv, spark, folder, entity, declared) for entity in entities
    ]
    *entity_dfs, irregular_paths = run_concurrently(
        spark,
        [
            *read_tasks,
            lambda: _find_irregular_files(scan_text(spark, folder, entities)),
        ],
    )
    is_regular = ~F.col("_metadata.file_path").isin(irregular_paths)
    records = {
        entity: df.where(is_regular).withColumn(SOURCE_FILE, file_name())
        for entity, df in zip(entities, entity_dfs)
    }
    if not irregular_paths:
        return LoadResult(
            records,
            create_empty_df(spark, MALFORMED_LINES_SCHEMA),
            create_empty_df(spark, REJECTED_FILES_SCHEMA),
        )

    irregular_text = scan_text(spark, folder, entities).where(
        F.col("file").isin(irregular_paths)
    )
    irregular_text = TextFiles.number(irregular_text, scratch)
    _require_headers(
        irregular_text.files,
        {entity: df.columns for entity, df in zip(entities, entity_dfs)},
    )
    framed_records = (keep or scratch.keep)(
        frame_records(irregular_text.body, scratch, framing)
    )
    for entity, df in zip(entities, entity_dfs):
        entity_records = _split_into_columns(
            framed_records.where(matches_entity(entity)), len(df.columns)
        )
        records[entity] = records[entity].union(entity_records)
    return LoadResult(
        records,
        damaged_lines(framed_records),
        create_empty_df(spark, REJECTED_FILES_SCHEMA),
    )


def open_csv(
    spark: SparkSession, folder: str | list[str], entity: Entity, declared: bool = False
) -> DataFrame:
    """Read the entity's files with Spark's single-line CSV reader, validating each header.

    Spark maps columns by position, so without validation a reordered header would swap values.

    Raises:
        FileNotFoundError: if no file matches the entity's pattern.
    """
    reader = spark.read.options(**CSV_DIALECT, header=True, enforceSchema=False)
    try:
        schema = entity.text_schema if declared else None
        return reader.csv(folder, schema, pathGlobFilter=entity.file_pattern)
    except AnalysisException as error:
        if error.getCondition() in _NO_FILES_ERROR_CLASSES:
            raise FileNotFoundError(
                f"No file in {folder} matches {entity.file_pattern}"
            ) from error
        raise


def require_files(spark: SparkSession, folder: str) -> None:
    """Raise :class:`FileNotFoundError` unless every entity has a file in ``folder``."""
    run_concurrently(
        spark, [partial(open_csv, spark, folder, entity) for entity in ENTITIES]
    )


def with_load_time(records: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Insert a load timestamp column, constant across the batch, before ``source_file``."""
    load_timestamp = F.current_timestamp() if load_time is None else F.lit(load_time)
    timestamped_records = records.withColumns(
        {LOAD_TIME: load_timestamp, "_file": F.col(SOURCE_FILE)}
    )
    return timestamped_records.drop(SOURCE_FILE).withColumnRenamed("_file", SOURCE_FILE)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw entity files in ``folder`` as ``file_name``, ``line_no`` and ``line_text``."""
    with ScratchSpace(spark) as scratch:
        lines = TextFiles.number(scan_text(spark, folder), scratch).lines
        return scratch.result(lines.select("file_name", "line_no", "line_text"))


def read_first_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_lines`, but read only each file's first split, which contains its header.

    ``line_no`` increases monotonically within a file but does not start at 1.
    """
    lines = spark.read.text(folder, pathGlobFilter=file_pattern())
    return lines.where(F.col("_metadata.file_block_start") == 0).select(
        file_name().alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line_text"),
    )


def listing_digest(spark: SparkSession, folder: str) -> str:
    """Hash the paths, sizes and modification times of the entity files without opening them."""
    listing = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=file_pattern()
    )
    file_count, digest = listing.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()
    return f"{file_count} files, {digest}"


def _find_irregular_files(lines: DataFrame) -> list[str]:
    """Return files whose lines have invalid quoting, varying field counts or carriage returns.

    The result is safe to collect because Spark has already listed these paths on the driver. Files
    with no LF between lines are left to Spark's reader, which also treats CR as a line ending.
    """
    line = F.col("line_text")
    num_fields = F.coalesce(
        F.when(~line.contains("\r"), field_count(line)), F.lit(0)
    ).alias("width")
    field_counts_by_file = (
        lines.where(is_non_blank(line)).select("file", num_fields).groupBy("file")
    )
    has_irregular_lines = (F.min("width") == 0) | (F.min("width") < F.max("width"))
    files = field_counts_by_file.agg(
        ((F.count("*") > 1) & has_irregular_lines).alias("irregular")
    )
    return distinct_values(files.where("irregular").select("file"))


def _require_headers(
    files: DataFrame, expected_columns: Mapping[Entity, list[str]]
) -> None:
    actual_names = F.transform(
        field_values(F.col("header")), lambda name: F.lower(name)
    )
    is_mismatch = F.lit(False)
    for entity, columns in expected_columns.items():
        expected_names = F.lit([name.lower() for name in columns]).cast("array<string>")
        is_mismatch |= matches_entity(entity) & (actual_names != expected_names)
    if mismatched_file := files.where(is_mismatch).agg(F.min("file_name")).first()[0]:
        raise HeaderMismatchError(
            f"The CSV header does not conform to the others in {mismatched_file}."
        )


def _split_into_columns(records: DataFrame, num_columns: int) -> DataFrame:
    """Split framed ``records`` into ``num_columns`` columns, followed by ``file_name``."""
    column_names = [f"c{index}" for index in range(num_columns)]
    schema = F.lit(", ".join(f"{name} string" for name in column_names or ["none"]))
    permissive_fields = F.when(
        F.col("fault").isNotNull(), F.from_csv("text", schema, CSV_DIALECT)
    )
    records = records.withColumn("lenient", permissive_fields)
    values = (
        F.coalesce(F.get("fields", index), f"lenient.{name}")
        for index, name in enumerate(column_names)
    )
    return records.select(*values, "file_name")

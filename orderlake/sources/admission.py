"""Per-file validation and ingestion of landing files whose schema may vary.

Every record has exactly one outcome. It is *rejected* with its file if the key columns cannot be
resolved from the header, *quarantined* if it is malformed, and otherwise *loaded*, with columns
mapped by name using that file's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.entities import ENTITIES, SOURCE_FILE, Entity
from orderlake.functions.csv_text import header_names, is_well_quoted
from orderlake.operators.joins import lookup
from orderlake.sources.csv_files import LoadResult, require_files
from orderlake.sources.framing import FramingConfig, damaged_lines, frame_records
from orderlake.sources.landing import matches_entity, by_entity
from orderlake.sources.text_files import TextFiles, scan_text
from orderlake.workspace import ScratchSpace


def open_landing(spark: SparkSession, folder: str, scratch: ScratchSpace) -> TextFiles:
    """Read the files of all four entities as numbered text lines.

    Raises:
        FileNotFoundError: if no file matches an entity's pattern.
    """
    require_files(spark, folder)
    return TextFiles.number(scan_text(spark, folder), scratch)


def load_by_name(
    spark: SparkSession,
    folder: str,
    scratch: ScratchSpace,
    framing: FramingConfig = FramingConfig(),
) -> LoadResult:
    """Load ``folder`` by column name, separating valid, malformed and rejected records.

    Column names match regardless of order or ASCII case; the first of any duplicates is used.
    Missing columns are null and unknown columns are dropped. Corrupt lines and ``repeated_header``
    rows are reported as malformed. A file is rejected for ``no_header``, ``bad_header`` (invalid
    quoting or a carriage return) or ``missing_key``. The result is readable only for the lifetime
    of ``scratch``.
    """
    text_files = open_landing(spark, folder, scratch)
    files = _validate_files(text_files.files)
    is_accepted = F.col("reason").isNull()
    malformed_reason = F.when(
        F.col("text") == F.col("header"), "repeated_header"
    ).otherwise(F.col("fault"))
    records = frame_records(text_files.body, scratch, framing)
    records = lookup(
        records, files["file", "header", "reason", "positions"], "file", "left"
    )
    # A missing column has position 0, so the lookup at index -1 returns null.
    values = F.transform("positions", lambda position: F.get("fields", position - 1))
    is_well_formed = F.col("fault").isNull()
    records = scratch.keep(
        records.withColumn("fault", F.when(is_accepted, malformed_reason)).select(
            "file",
            "file_name",
            "first_line",
            "reason",
            "fault",
            F.when(~is_well_formed, F.col("text")).alias("text"),
            F.when(is_accepted & is_well_formed, values).alias("values"),
        )
    )

    def get_valid_records(entity: Entity) -> DataFrame:
        columns = (
            F.col("values")[index].alias(name)
            for index, name in enumerate(entity.columns)
        )
        entity_records = records.where(
            matches_entity(entity) & is_accepted & is_well_formed
        )
        return entity_records.select(*columns, F.col("file_name").alias(SOURCE_FILE))

    rejected_counts = records.where(~is_accepted).groupBy("file").count()
    record_count = F.zeroifnull("count").alias("record_count")
    rejected_files = lookup(files.where(~is_accepted), rejected_counts, "file", "left")
    rejected_files = rejected_files.select(
        "file_name", "entity", "reason", "missing_columns", record_count
    )
    return LoadResult(
        {entity: get_valid_records(entity) for entity in ENTITIES},
        damaged_lines(records),
        rejected_files,
    )


def _validate_files(files: DataFrame) -> DataFrame:
    """Add each file's rejection ``reason``, if any, and the header ``positions`` of its columns."""
    header = F.col("header")
    column_names = F.col("names")

    def get_column_positions(entity: Entity) -> Column:
        return F.array(
            *(
                F.array_position(column_names, name).cast("int")
                for name in entity.columns
            )
        )

    missing_keys = F.array_except(
        by_entity(lambda entity: F.lit(list(entity.key))), column_names
    )
    rejection_reason = (
        F.when(header.isNull(), "no_header")
        .when(~is_well_quoted(header) | header.contains("\r"), "bad_header")
        .when(F.size(missing_keys) > 0, "missing_key")
    )
    return files.withColumn("names", header_names(header)).withColumns(
        {
            "entity": by_entity(lambda entity: F.lit(entity.name)),
            "reason": rejection_reason,
            "missing_columns": F.when(
                rejection_reason == "missing_key", F.array_join(missing_keys, ",")
            ),
            "positions": by_entity(get_column_positions),
        }
    )

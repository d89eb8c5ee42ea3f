"""Incremental Bronze ingestion: load files as they land instead of running a full reload."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake.entities import Entity
from orderlake.sources.csv_files import load_by_position, with_load_time
from orderlake.sources.files import (
    BINARY_FILE_SCHEMA,
    move_files,
    read_text_file,
    write_text_file,
)
from orderlake.sources.framing import require_well_formed
from orderlake.sources.suppression import SuppressionList
from orderlake.streaming.base import ALL_FILES_OPTIONS, start_query
from orderlake.workspace import ScratchSpace, replace_table

_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


def start_bronze_ingest(
    spark: SparkSession,
    raw: str,
    entity: Entity,
    table: str,
    checkpoint: str,
    *,
    every: str | None = None,
    strict: bool = False,
    suppression: SuppressionList | None = None,
) -> StreamingQuery:
    """Append each of the entity's CSV files in ``raw`` to the Parquet ``table`` exactly once.

    The stream only discovers new files and tracks them across restarts. They are parsed as in a
    full load: in splits, preserving quoted line breaks and treating a malformed line as one record.
    Files must appear in ``raw`` atomically, for example by being renamed into place.

    Each batch is staged, recorded in a marker file, and then moved into the table file by file.
    A retry either restages it or moves the remaining files, so no record is lost or duplicated.

    Args:
        strict: fail on a batch that has a malformed line, before any of it is appended.
        suppression: a lake's list of erased ids, whose rows are filtered out.
    """

    def append_batch(files_df: DataFrame, batch_id: int) -> None:
        # If a file name contains a glob character, Spark lists the batch's other files twice.
        paths = sorted(
            {_GLOB_CHARACTERS.sub(r"\\\g<0>", row.path) for row in files_df.collect()}
        )
        # The checkpoint metadata contains the query id, which changes with a new checkpoint.
        batch_marker = (
            f"{batch_id} of {read_text_file(spark, f'{checkpoint}/metadata')}"
        )
        if paths and read_text_file(spark, f"{table}/_staged_batch") != batch_marker:
            with ScratchSpace(spark) as scratch:
                load_result = load_by_position(
                    spark, paths, scratch, [entity], declared=True
                )
                if strict:
                    require_well_formed(load_result.malformed)
                records = load_result.records[entity]
                if suppression is not None:
                    records = suppression.leave_out(records, entity)
                replace_table(spark, table, "_staged", with_load_time(records))
            write_text_file(spark, f"{table}/_staged_batch", batch_marker)
        move_files(spark, f"{table}/_staged/*.parquet", table)

    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(**ALL_FILES_OPTIONS)
    )
    file_stream = reader.load(raw, pathGlobFilter=entity.file_pattern).select("path")
    return start_query(
        file_stream.writeStream.foreachBatch(append_batch), checkpoint, every
    )

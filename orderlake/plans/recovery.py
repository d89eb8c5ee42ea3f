"""Schemaless Bronze ingestion for nonconforming files: nothing is rejected, padded or truncated."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.entities import ENTITIES, SOURCE_FILE, Entity
from orderlake.operators.joins import lookup, union_by_name
from orderlake.sources.admission import open_landing
from orderlake.sources.csv_files import with_load_time
from orderlake.sources.framing import (
    FramingConfig,
    damaged_lines,
    frame_records,
    require_well_formed,
)
from orderlake.sources.landing import matches_entity
from orderlake.workspace import ScratchSpace, replace_table, run_concurrently

_MALFORMED_TABLE = "damaged_lines"


@dataclass(frozen=True)
class RecoveredBronze:
    """One table of well-formed records per entity under ``root``, plus one of malformed lines."""

    spark: SparkSession
    root: str

    def load(
        self,
        raw: str,
        *,
        strict: bool = False,
        framing: FramingConfig = FramingConfig(),
        load_time: datetime | None = None,
    ) -> None:
        """Overwrite the tables with the records from the CSV files in ``raw``.

        Nothing is overwritten if an entity has no file or, when ``strict``, any line is malformed.
        """
        with ScratchSpace(self.spark) as scratch:
            landing = open_landing(self.spark, raw, scratch)
            records = frame_records(landing.body, scratch, framing)
            if strict:
                require_well_formed(damaged_lines(records))
            valid_df = records.where(F.col("fault").isNull())
            valid_df = lookup(valid_df, landing.files["file", "header"], "file", "left")
            tables = {_MALFORMED_TABLE: damaged_lines(records)}
            for entity in ENTITIES:
                entity_df = valid_df.where(matches_entity(entity)).withColumnRenamed(
                    "file_name", SOURCE_FILE
                )
                entity_df = entity_df.select(
                    "header", "first_line", "line_count", "fields", SOURCE_FILE
                )
                tables[entity.name] = with_load_time(entity_df, load_time)
            write = partial(replace_table, self.spark, self.root)
            run_concurrently(
                self.spark, [partial(write, *table) for table in tables.items()]
            )

    def records(self, entity: Entity) -> DataFrame:
        """Read well-formed records with ``fields``, file ``header``, line range and lineage."""
        return self.spark.read.parquet(f"{self.root}/{entity.name}")

    def damaged(self) -> DataFrame:
        """Read malformed lines with their ``file_name``, ``line_no`` and ``reason``."""
        return self.spark.read.parquet(f"{self.root}/{_MALFORMED_TABLE}")

    def listing(self) -> DataFrame:
        """List every record by file and line, with either ``fields`` or ``damaged_text``."""
        valid_df = union_by_name(map(self.records, ENTITIES)).select(
            F.col(SOURCE_FILE).alias("file_name"), "first_line", "line_count", "fields"
        )
        malformed_df = self.damaged().select(
            "file_name",
            F.col("line_no").alias("first_line"),
            F.lit(1).cast("long").alias("line_count"),
            F.col("line_text").alias("damaged_text"),
        )
        return union_by_name([valid_df, malformed_df])

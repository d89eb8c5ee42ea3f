"""Compaction of the small files left by appended deliveries into fewer, larger files."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from orderlake.entities import SOURCE_FILE, Entity
from orderlake.functions.csv_text import control_totals
from orderlake.operators.joins import lookup
from orderlake.sources.partitioned import PartitionedTable

_MIB = 1 << 20


@dataclass(frozen=True)
class FileSizes:
    """Size settings for compaction, in bytes.

    Attributes:
        target: target size of the output files.
        least_mean: a compact partition has at most one file, plus one per this many bytes.
        greatest: maximum file size in a compact partition.
        at_once: approximate size of each rewrite batch, which bounds both the temporary storage
            needed and the work lost if the job is killed. A batch holds whole partitions.
    """

    target: int = 256 * _MIB
    least_mean: int = 64 * _MIB
    greatest: int = 512 * _MIB
    at_once: int = 1 << 40


def compact(
    table: PartitionedTable,
    sizes: FileSizes = FileSizes(),
    on_replacing: Callable[[list], None] = lambda partitions: None,
) -> list:
    """Rewrite the partitions of ``table`` that need compaction, and return them.

    Rows are unchanged and other partitions' files are left untouched, so a rerun rewrites nothing.
    If the job is killed at any point, reads still return the same data. The next run first
    restores the partitions that were being replaced, from the table's own files, and then compacts
    them again.

    Args:
        on_replacing: called with each batch's partitions once their pending rewrite is recorded.
    """
    was_interrupted = table.among(table.recover())
    pending = (
        get_partition_layout(table, sizes)
        .where(~F.col("compact") | was_interrupted)
        .orderBy(table.column)
    )
    pending = pending.select(table.column, "stored_bytes").collect()
    for partitions in _batch_partitions(pending, sizes.at_once):
        table.repack(partitions, sizes.target, on_replacing)
    return [partition for partition, _ in pending]


def get_partition_layout(
    table: PartitionedTable, sizes: FileSizes = FileSizes()
) -> DataFrame:
    """Return each partition's number of ``files``, ``stored_bytes`` and ``compact`` flag."""
    file_count = F.count("*")
    stored_bytes = F.sum("length")
    is_compact = (file_count <= 1 + stored_bytes / sizes.least_mean) & (
        F.max("length") <= sizes.greatest
    )
    return (
        table.files()
        .groupBy(table.column)
        .agg(
            file_count.alias("files"),
            stored_bytes.alias("stored_bytes"),
            is_compact.alias("compact"),
        )
    )


def build_manifest(table: PartitionedTable, entity: Entity) -> DataFrame:
    """Return each partition's control totals, which compaction must preserve, and file layout."""
    totals = control_totals([F.col(name) for name in entity.columns])
    per_source = (
        table.read_partitioned().groupBy(table.column, SOURCE_FILE).agg(*totals)
    )
    per_partition = per_source.groupBy(table.column).agg(
        F.sum("row_count").alias("row_count"),
        F.count(SOURCE_FILE).alias("source_count"),
        F.sum("null_fields").alias("null_fields"),
        F.sum("char_count").alias("char_count"),
    )
    return lookup(
        per_partition,
        get_partition_layout(table).drop("compact"),
        table.column,
        null_matches=True,
    )


def _batch_partitions(partitions: list[Row], threshold_bytes: int) -> Iterator[list]:
    batch, batch_bytes = [], 0
    for partition, stored_bytes in partitions:
        batch.append(partition)
        batch_bytes += stored_bytes
        if batch_bytes >= threshold_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch

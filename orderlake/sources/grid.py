"""A Parquet table clustered for data skipping on any one of several columns.

Sorting only benefits one column. Instead, each column is range-partitioned into *slices* of equal
row count, and each combination of slices, a *cell*, is written to its own file. A value falls in
one slice of its column, so with s slices a lookup scans about 1/s of the rows, regardless of how
the columns are correlated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.ranking import value_ranks
from orderlake.sources.files import read_text_file, write_text_file
from orderlake.workspace import (
    ScratchSpace,
    distinct_values,
    replace_table,
    run_concurrently,
)

DATA_FILE = "data_file"
_CELL = "_cell"


@dataclass(frozen=True)
class GridTable:
    """A table at ``path``, clustered by ``columns``, with per-file min/max statistics for each.

    Attributes:
        least_slices: minimum number of slices per column, regardless of table size.
        rows_per_file: the slice count grows as long as cells average at least this many rows.
    """

    spark: SparkSession
    path: str
    columns: Sequence[str]
    least_slices: int = 6
    rows_per_file: int = 2_000_000

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. The table is unreadable until the write completes."""
        with ScratchSpace(self.spark) as scratch:
            rows, row_count = scratch.keep_counted(rows)
            slices_for_size = int(
                (row_count / self.rows_per_file) ** (1 / len(self.columns))
            )
            slices = max(self.least_slices, slices_for_size)
            boundary_tasks = [
                partial(_compute_slice_boundaries, rows, name, slices, scratch)
                for name in self.columns
            ]
            cell_id = F.lit(0)
            for name, boundaries in zip(
                self.columns, run_concurrently(self.spark, boundary_tasks)
            ):
                # Nulls fall in no range, so distribute them by hash to avoid skewing one slice.
                null_slice = F.pmod(
                    F.xxhash64(F.lit(name), F.struct("*")), F.lit(slices)
                )
                slice_id = F.when(F.col(name).isNull(), null_slice).otherwise(
                    _slice_index(name, boundaries)
                )
                cell_id = cell_id * slices + slice_id

            write_text_file(self.spark, f"{self.path}/_schema", "")
            # Rebalancing writes one file per cell, and splits cells that are skewed by a hot value.
            clustered = rows.withColumn(_CELL, cell_id).hint("rebalance", _CELL)
            writer = clustered.sortWithinPartitions(
                _CELL, *self.columns
            ).write.partitionBy(_CELL)
            writer.option("partitionOverwriteMode", "static").parquet(
                self._data, mode="overwrite"
            )

        schema = rows.schema.toNullable().toDDL()
        aggregations = [F.count("*").alias("rows")]
        for name in self.columns:
            aggregations += [
                F.min(name).alias(f"min_{name}"),
                F.max(name).alias(f"max_{name}"),
            ]
        file_stats = (
            self._open(schema, self._data).groupBy(DATA_FILE).agg(*aggregations)
        )
        replace_table(self.spark, self.path, "ranges", file_stats)
        write_text_file(self.spark, f"{self.path}/_schema", schema)

    def read(self) -> DataFrame:
        """Read all rows, each with the ``data_file`` that contains it."""
        return self._open(self._schema(), self._data)

    def ranges(self) -> DataFrame:
        """Return ``rows``, ``min_<column>`` and ``max_<column>`` statistics per ``data_file``."""
        self._schema()
        return self.spark.read.parquet(f"{self.path}/ranges")

    def lookup(self, column: str, value, up_to=None) -> DataFrame:
        """Return rows where ``column`` equals ``value``, or is between it and ``up_to`` inclusive.

        Files pruned by their min/max range are neither opened nor listed. Null matches nothing.
        """
        if column not in self.columns:
            raise ValueError(
                f"The table is arranged by {', '.join(self.columns)}, not {column}."
            )
        low = F.lit(value)
        high = F.lit(value if up_to is None else up_to)
        overlaps = (F.col(f"min_{column}") <= high) & (low <= F.col(f"max_{column}"))
        files = distinct_values(self.ranges().where(overlaps).select(DATA_FILE))
        rows = self._open(self._schema(), *(f"{self._data}/{file}" for file in files))
        return rows.where(F.col(column).between(low, high))

    @property
    def _data(self) -> str:
        return f"{self.path}/data"

    def _schema(self) -> str:
        if schema := read_text_file(self.spark, f"{self.path}/_schema"):
            return schema
        raise FileNotFoundError(f"No complete table has been written to {self.path}")

    def _open(self, schema: str, *paths: str) -> DataFrame:
        data_file = F.substring_index("_metadata.file_path", "/", -2)
        df = self.spark.read.schema(schema).parquet(*paths)
        return df.withColumn(DATA_FILE, data_file).drop(_CELL)


def _compute_slice_boundaries(
    rows: DataFrame, column: str, slices: int, scratch: ScratchSpace
) -> list:
    """Return the sorted lower bounds of all slices except the first.

    Each value is assigned to a slice by the midpoint rank of its rows. A hot value therefore gets
    its own slice, and no slice with multiple values exceeds twice the target size.
    """
    ranks = value_ranks(rows.dropna(subset=[column]), column, [], keep=scratch.keep)
    mid_quantile = (F.col("rows_below") + F.col("rows_through")) / (
        2 * F.col("rows_total")
    )
    lower_bounds = ranks.groupBy(F.floor(mid_quantile * slices)).agg(F.min(column))
    return [value for _, value in sorted(lower_bounds.collect())][1:]


def _slice_index(column: str, boundaries: list, offset: int = 0) -> Column:
    """Build a binary search that counts the sorted ``boundaries`` at or below a value."""
    if not boundaries:
        return F.lit(offset)
    mid = len(boundaries) // 2
    left = _slice_index(column, boundaries[:mid], offset)
    right = _slice_index(column, boundaries[mid + 1 :], offset + mid + 1)
    return F.when(F.col(column) < F.lit(boundaries[mid]), left).otherwise(right)

"""Data lake storage: nine Parquet tables in Bronze, Silver and Gold layers under one root."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlake.entities import ENTITIES
from orderlake.sources.files import (
    exists,
    file_sizes,
    hadoop_path,
    move_files,
    read_in_small_splits,
    read_text_file,
    write_text_file,
)
from orderlake.sources.silver import Deliveries, StoredSilver
from orderlake.sources.suppression import SuppressionList
from orderlake.workspace import replace_table, run_concurrently

LAYERS = {
    "bronze": tuple(entity.name for entity in ENTITIES),
    "silver": ("fact_order_line", "dim_customer", "dim_product", "dim_date"),
    "gold": ("dim_features",),
}
LAYER_BY_TABLE = {table: layer for layer, tables in LAYERS.items() for table in tables}

QUARANTINE_TABLE = "malformed_records"
REJECTED_FILES_TABLE = "refused_files"

_ERASURES_SEPARATOR = " less erasures: "
_UNFINISHED = "unfinished"
_UNKNOWN = "unknown"


class UnfinishedLayerError(RuntimeError):
    """Raised on access to a partially written layer, whose tables may come from different runs."""


@dataclass(frozen=True)
class Lake:
    """A data lake whose tables are stored at ``<root>/<layer>/<table>``.

    Each layer has an ``_origin`` marker file. It records either the raw input the tables were
    built from and the erasures applied to them, or that a run has started replacing them and has
    not finished.
    """

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{LAYER_BY_TABLE[table]}/{table}"

    def read(self, table: str) -> DataFrame:
        return read_in_small_splits(self.spark, self.path(table))

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite ``table`` with ``df`` and return the stored table."""
        return replace_table(
            self.spark, f"{self.root}/{LAYER_BY_TABLE[table]}", table, df
        )

    def replace_bronze(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several Bronze tables concurrently, whether entity or auxiliary tables."""
        self._replace_all(f"{self.root}/bronze", tables)

    def has_quarantine(self) -> bool:
        return exists(self.spark, f"{self.root}/bronze/{QUARANTINE_TABLE}")

    def quarantine(self) -> DataFrame:
        """Return the last CSV load's malformed lines, with their file, line number and reason."""
        return self.spark.read.parquet(f"{self.root}/bronze/{QUARANTINE_TABLE}")

    def refused_files(self) -> DataFrame:
        """Return the files the last CSV load rejected entirely, with reasons and record counts."""
        return self.spark.read.parquet(f"{self.root}/bronze/{REJECTED_FILES_TABLE}")

    @property
    def suppression(self) -> SuppressionList:
        """The suppression list of erased customers and orders."""
        return SuppressionList(self.spark, f"{self.root}/suppression")

    def bronze(self) -> Deliveries:
        return Deliveries(lambda entity: self.read(entity.name))

    def silver(self) -> StoredSilver:
        return StoredSilver(self.read("fact_order_line"), self.read)

    def was_built_from(self, layer: str, origin: str) -> bool:
        return self._note(layer) == origin

    def origin(self, layer: str) -> str:
        """Return the input ``layer`` was built from, or ``unknown`` if no CSV load recorded it.

        Raises:
            UnfinishedLayerError: if the last run was interrupted while writing this layer.
        """
        marker = self._note(layer)
        if marker == _UNFINISHED:
            raise UnfinishedLayerError(
                f"The {layer} layer in {self.root} is half written."
            )
        return marker

    def is_consistent(self) -> bool:
        """Return whether all tables are complete, share one raw input and hold no erased data."""
        source = self._note("bronze").partition(_ERASURES_SEPARATOR)[0]
        markers = {self._note(layer) for layer in LAYERS}
        return source not in (_UNFINISHED, _UNKNOWN) and markers == {
            self.less_erasures(source)
        }

    def less_erasures(self, origin: str = _UNKNOWN) -> str:
        """Return ``origin`` tagged with the current suppression list version, if there is one."""
        version = self.suppression.additions()
        return origin.partition(_ERASURES_SEPARATOR)[0] + (
            f"{_ERASURES_SEPARATOR}{version}" if version else ""
        )

    @contextmanager
    def rebuilding(self, layer: str, origin: str = _UNKNOWN) -> Iterator[None]:
        """Mark ``layer`` as unfinished until the ``with`` block completes successfully."""
        write_text_file(self.spark, self._note_path(layer), _UNFINISHED)
        yield
        write_text_file(self.spark, self._note_path(layer), origin)

    def rewrite_bronze(self, tables: Mapping[str, DataFrame], origin: str) -> None:
        """Overwrite Bronze ``tables`` with data derived from those same tables.

        The data is staged first so that :meth:`finish_rewrite` can resume after a crash. Data
        staged by an interrupted run remains until the next rewrite of those tables replaces it.
        """
        self._replace_all(self._staging, tables)
        self._note_rewrite({"origin": origin, "tables": list(tables)})
        self.finish_rewrite()
        for table in tables:
            file_system, staged_path = hadoop_path(
                self.spark, f"{self._staging}/{table}"
            )
            file_system.delete(staged_path, True)

    def finish_rewrite(self) -> None:
        """Commit the staged tables if a :meth:`rewrite_bronze` is pending.

        The target tables are truncated and the staged files moved in, so no row is written twice.
        The marker records the truncation so that a retry does not delete files already moved.
        """
        state, _, payload = (
            read_text_file(self.spark, self._note_path("bronze")) or ""
        ).partition(" ")
        if state != _UNFINISHED or not payload:
            return
        manifest = json.loads(payload)
        read_parquet = self.spark.read.parquet
        staged_paths = {
            table: f"{self._staging}/{table}" for table in manifest["tables"]
        }
        if not manifest.get("emptied"):
            self.replace_bronze(
                {
                    table: read_parquet(path).limit(0)
                    for table, path in staged_paths.items()
                }
            )
            self._note_rewrite(manifest | {"emptied": True})
        for table, path in staged_paths.items():
            move_files(self.spark, f"{path}/*.parquet", f"{self.root}/bronze/{table}")
        write_text_file(self.spark, self._note_path("bronze"), manifest["origin"])

    def has_staged_copy(self) -> bool:
        """Return whether an interrupted :meth:`rewrite_bronze` left data in the staging folder."""
        return bool(file_sizes(self.spark, f"{self._staging}/*"))

    @property
    def _staging(self) -> str:
        return f"{self.root}/bronze/_staged"

    def _replace_all(self, folder: str, tables: Mapping[str, DataFrame]) -> None:
        write_tasks = [
            partial(replace_table, self.spark, folder, *table)
            for table in tables.items()
        ]
        run_concurrently(self.spark, write_tasks)

    def _note_rewrite(self, manifest: dict) -> None:
        write_text_file(
            self.spark,
            self._note_path("bronze"),
            f"{_UNFINISHED} {json.dumps(manifest)}",
        )

    def _note(self, layer: str) -> str:
        marker = read_text_file(self.spark, self._note_path(layer))
        if marker is None:
            return _UNKNOWN
        # A run that is killed while writing the marker leaves it empty.
        return _UNFINISHED if not marker or marker.startswith(_UNFINISHED) else marker

    def _note_path(self, layer: str) -> str:
        return f"{self.root}/{layer}/_origin"

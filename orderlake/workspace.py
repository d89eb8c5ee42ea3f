"""Shared scratch space for intermediate tables, and concurrent execution of independent writes."""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from orderlake.sources.files import hadoop_path, read_in_small_splits

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SCRATCH_DIR_ENV_VAR = "ORDERLAKE_SCRATCH_DIR"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_TEMP_TABLE_PATHS: ContextVar[list[str] | None] = ContextVar(
    "temporary_tables", default=None
)

Result = TypeVar("Result")


def shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder that all executors can access and that survives executor loss.

    It is configured by ``spark.checkpoint.dir``, which is required on a cluster. A local session
    without it falls back to ``ORDERLAKE_SCRATCH_DIR``, then to a folder in its warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    return os.environ.get(SCRATCH_DIR_ENV_VAR) or f"{warehouse_dir}/scratch"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Within the ``with`` block, delete each action's shuffle files as soon as it completes."""
    return setting(spark, _SHUFFLE_CLEANUP_KEY, "true")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/orderlake-{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables left by jobs run inside the block.

    A job cannot delete a table that backs the DataFrame it returns. Write or collect such results
    inside the block, so that nothing is left in the shared folder.
    """
    temp_paths: list[str] = []
    token = _TEMP_TABLE_PATHS.set(temp_paths)
    try:
        yield
    finally:
        _TEMP_TABLE_PATHS.reset(token)
        for path in temp_paths:
            _remove_scratch_path(spark, path)


def _new_scoped_path(spark: SparkSession, label: str) -> str:
    """Return a new scratch path, cleaned up by the enclosing :func:`temporary_tables`, if any."""
    path = new_scratch_path(spark, label)
    if (temp_paths := _TEMP_TABLE_PATHS.get()) is not None:
        temp_paths.append(path)
    return path


def _remove_scratch_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a path returned by :func:`new_scratch_path` in this run."""
    file_system, location = hadoop_path(spark, path)
    file_system.delete(location, True)


def store(rows: DataFrame, path: str, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return it. Fails if ``path`` already exists.

    Args:
        reader: the session used to read the table back. Streaming micro-batches run in their own
            session, where adaptive query execution may be disabled.
    """
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def replace_table(
    spark: SparkSession, root: str, name: str, rows: DataFrame
) -> DataFrame:
    """Overwrite the table ``name`` under ``root`` with ``rows`` and return it."""
    rows.write.parquet(f"{root}/{name}", mode="overwrite")
    return spark.read.schema(rows.schema).parquet(f"{root}/{name}")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage, in a way that survives executor loss.

    A written table also has a known size, so downstream join planning does not rely on estimates.
    """
    return store(rows, _new_scoped_path(rows.sparkSession, "step"))


def measured(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation to ``rows`` that collects aggregate ``metrics`` on the first action."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return rows.observe(observation, *metric_exprs), observation


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect aggregate ``metrics`` in the same pass."""
    observed_df, observation = measured(rows, **metrics)
    return materialize(observed_df), observation.get


def create_empty_df(spark: SparkSession, columns: str) -> DataFrame:
    """Create an empty DataFrame from the DDL schema string ``columns``."""
    null_cols = (
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in DataType.fromDDL(columns)
    )
    return spark.range(0).select(*null_cols)


def distinct_values(df: DataFrame) -> list:
    """Collect the distinct values of a single low-cardinality column, such as a partition key."""
    return [row[0] for row in df.distinct().collect()]


class ScratchSpace:
    """Manage a job's intermediate tables, deleting them when they are no longer needed.

    Each table is written to its own path in the shared folder, so it survives executor loss. Its
    upstream shuffle files are deleted as soon as the write completes. Exiting the ``with`` block
    deletes the remaining tables, so a job's disk usage is that of its largest step.

    Args:
        small_splits: read the scratch tables in small splits, for steps that aggregate them.
    """

    def __init__(self, spark: SparkSession, small_splits: bool = False):
        self._spark = spark
        self._small_splits = small_splits
        self._tables: dict[str, DataFrame | None] = {}
        # Writes override a session config, which concurrent threads could restore out of order.
        self._writing = threading.Lock()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self._remove(list(self._tables))

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a scratch table that exists until it is released."""
        path = new_scratch_path(self._spark, "scratch")
        self._tables[path] = None
        self._tables[path] = self._store(rows, path)
        if self._small_splits:
            self._tables[path] = read_in_small_splits(
                rows.sparkSession, path, rows.schema
            )
        return self._tables[path]

    def keep_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Like :meth:`keep`, but also return the row count."""
        observed_df, observation = measured(rows, size=F.count("*"))
        return self.keep(observed_df), observation.get["size"]

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a table that outlives this scratch space."""
        return self._store(rows, _new_scoped_path(self._spark, "result"))

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`keep`. Any other DataFrame is ignored."""
        released_ids = set(map(id, tables))
        self._remove(
            [path for path, df in self._tables.items() if id(df) in released_ids]
        )

    def _store(self, rows: DataFrame, path: str) -> DataFrame:
        with self._writing, eager_shuffle_cleanup(rows.sparkSession):
            return store(rows, path)

    def _remove(self, paths: list[str]) -> None:
        for path in paths:
            _remove_scratch_path(self._spark, path)
            del self._tables[path]


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small ones can use idle cores.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        thread_targets = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]

"""Ready-made checks and reads of the ``landing_lines.parquet`` table in a folder of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.entities import CUSTOMERS, ORDERS
from orderlake.sources import landing
from orderlake.workspace import new_scratch_path, store


def csv_glob_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read all order-header files into one table of strings, with each row's source file."""
    return landing.read_by_position(landing.read_archive(spark, folder), ORDERS)


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each file's header against its entity's expected columns."""
    return landing.check_headers(landing.read_archive(spark, folder))


def csv_read_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Read customer files by header name to handle schema drift."""
    return landing.read_by_name(landing.read_archive(spark, folder), CUSTOMERS)


def csv_malformed_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the malformed lines to a quarantine table at ``output`` and return it."""
    malformed = landing.malformed_records(landing.read_archive(spark, folder))
    return store(malformed, output or new_scratch_path(spark, "malformed-records"))

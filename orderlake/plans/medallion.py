"""The full refresh: raw CSV files to Bronze, Bronze to Silver, and Silver to the Gold features.

Each layer reads only the previous layer's persisted output and fully overwrites its own tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.entities import ENTITIES, LOAD_TIME, ORDERS, SOURCE_FILE, Entity
from orderlake.features.customers import customer_features
from orderlake.features.spec import DEFAULT_SPEC, FeatureSpec
from orderlake.functions.arithmetic import sum_counts
from orderlake.functions.csv_text import control_totals
from orderlake.operators.joins import union_by_name
from orderlake.operators.modelling import build_calendar
from orderlake.quality.values import validate_castable
from orderlake.sources.admission import load_by_name
from orderlake.sources.csv_files import (
    MALFORMED_LINES_SCHEMA,
    REJECTED_FILES_SCHEMA,
    listing_digest,
    load_by_position,
    read_first_splits,
    require_files,
    with_load_time,
)
from orderlake.sources.framing import FramingConfig, require_well_formed
from orderlake.sources.lake import (
    LAYER_BY_TABLE,
    QUARANTINE_TABLE,
    REJECTED_FILES_TABLE,
    Lake,
)
from orderlake.sources.landing import require_matching_headers
from orderlake.sources.silver import Deliveries
from orderlake.workspace import ScratchSpace, create_empty_df, run_concurrently


def refresh(
    raw: str,
    lake: Lake,
    spec: FeatureSpec = DEFAULT_SPEC,
    *,
    strict: bool = False,
    by_name: bool = False,
    framing: FramingConfig = FramingConfig(),
    resume: bool = False,
    on_layer: Callable[[str], None] = lambda layer: None,
) -> DataFrame:
    """Rebuild all nine tables from the CSV files in ``raw``, and return the stored features.

    Args:
        strict: fail on an unexpected header, a malformed line or a value that cannot be cast.
        by_name: map columns by header name instead of position; see :func:`load_bronze`.
        framing: how many lines a record may span.
        resume: skip Bronze and Silver if they were already built from the same input files.
            This makes restarting an interrupted refresh cheap. Skipped layers are not revalidated.
        on_layer: called with each layer's name once its tables are ready.
    """
    fingerprint = (
        lake.less_erasures(listing_digest(lake.spark, raw)) if resume else None
    )
    steps = {
        "bronze": partial(
            load_bronze, raw, lake, strict=strict, by_name=by_name, framing=framing
        ),
        "silver": partial(build_silver, lake, strict=strict),
    }
    for layer, build in steps.items():
        if not (resume and lake.was_built_from(layer, fingerprint)):
            build()
        on_layer(layer)
    features = build_gold(lake, spec)
    on_layer("gold")
    return features


def load_bronze(
    raw: str,
    lake: Lake,
    *,
    strict: bool = False,
    by_name: bool = False,
    framing: FramingConfig = FramingConfig(),
    load_time: datetime | None = None,
) -> None:
    """Ingest all four entities into Bronze as unmodified strings with lineage columns.

    Quoted line breaks are preserved. A malformed line becomes one record, padded or truncated to
    the header width, and is also listed in ``lake.quarantine()``. Erased customers and orders are
    excluded. Nothing is overwritten if an entity has no file or, when ``strict``, a header is
    unexpected or a line is malformed.

    Args:
        by_name: map columns by name using each file's header, and drop undeclared columns.
            Malformed lines go only to the quarantine table, and files missing their key columns
            are listed in ``lake.refused_files()``.
    """
    spark = lake.spark
    if strict:
        require_files(spark, raw)
        require_matching_headers(read_first_splits(spark, raw))
    with ScratchSpace(spark) as scratch:
        read = partial(load_by_name if by_name else load_by_position, framing=framing)
        jobs = [partial(read, spark, raw, scratch), partial(listing_digest, spark, raw)]
        result, fingerprint = run_concurrently(spark, jobs)
        if strict:
            require_well_formed(result.malformed)
        timestamped = {
            entity: with_load_time(df, load_time)
            for entity, df in result.records.items()
        }
        tables = _filter_erased_records(timestamped, lake)
        tables[QUARANTINE_TABLE] = lake.suppression.leave_out_lines(result.malformed)
        tables[REJECTED_FILES_TABLE] = result.refused
        with lake.rebuilding("bronze", lake.less_erasures(fingerprint)):
            lake.replace_bronze(tables)


def restore_bronze(archive: Deliveries, lake: Lake) -> None:
    """Restore Bronze from archived deliveries when the source CSV files are no longer available."""
    timestamped = {
        entity: archive.records(entity).withColumn(LOAD_TIME, F.now())
        for entity in ENTITIES
    }
    tables = _filter_erased_records(timestamped, lake)
    if lake.has_quarantine():
        spark = lake.spark
        tables |= {
            QUARANTINE_TABLE: create_empty_df(spark, MALFORMED_LINES_SCHEMA),
            REJECTED_FILES_TABLE: create_empty_df(spark, REJECTED_FILES_SCHEMA),
        }
    with lake.rebuilding("bronze", lake.less_erasures()):
        lake.replace_bronze(tables)


def _filter_erased_records(
    records: Mapping[Entity, DataFrame], lake: Lake
) -> dict[str, DataFrame]:
    """Filter out records on the suppression list.

    New orders of erased customers are added to the list first, so their lines are excluded too.
    """
    lake.suppression.add(records[ORDERS])
    return {
        entity.name: lake.suppression.leave_out(df, entity)
        for entity, df in records.items()
    }


def build_silver(lake: Lake, *, strict: bool = False) -> DataFrame:
    """Write the fact table and its three dimensions, and return the stored fact table.

    Nothing is overwritten if orders and lines have conflicting column names or, when ``strict``,
    a value cannot be cast.
    """
    fingerprint = lake.origin("bronze")
    bronze = lake.bronze()
    if strict:
        validate_castable(bronze)
    fact = bronze.planned_fact()

    def write_fact_and_calendar() -> DataFrame:
        stored_fact = lake.replace("fact_order_line", fact)
        lake.replace("dim_date", build_calendar(stored_fact))
        return stored_fact

    writes = [
        write_fact_and_calendar,
        lambda: lake.replace("dim_customer", bronze.customers),
        lambda: lake.replace("dim_product", bronze.products),
    ]
    with lake.rebuilding("silver", fingerprint):
        return run_concurrently(lake.spark, writes)[0]


def build_gold(lake: Lake, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Build ``dim_features`` from the stored fact table, then write and return it."""
    fingerprint = lake.origin("silver")
    features = customer_features(lake.silver(), spec)
    with lake.rebuilding("gold", fingerprint):
        return lake.replace("dim_features", features)


def bronze_manifest(lake: Lake) -> DataFrame:
    """Return per-file control totals (rows, nulls, characters) to reconcile with the source."""
    manifests = []
    for entity in ENTITIES:
        bronze_df = lake.read(entity.name)
        totals = control_totals(list(bronze_df.drop(LOAD_TIME, SOURCE_FILE)))
        per_file = bronze_df.groupBy(F.lit(entity.name).alias("entity"), SOURCE_FILE)
        manifests.append(per_file.agg(*totals))
    return union_by_name(manifests)


def reconcile_load(lake: Lake) -> DataFrame:
    """Count the ``loaded``, ``quarantined`` and ``refused`` records for each ``file_name``.

    After a ``by_name`` load, these sum to the file's record count, excluding erased records.
    """
    one = F.lit(1)
    file_name = F.col(SOURCE_FILE).alias("file_name")
    outcomes = [
        lake.read(entity.name).select(file_name, one.alias("loaded"))
        for entity in ENTITIES
    ]
    outcomes.append(lake.quarantine().select("file_name", one.alias("quarantined")))
    outcomes.append(
        lake.refused_files().selectExpr("file_name", "record_count AS refused")
    )
    counts = (
        sum_counts(outcome).alias(outcome)
        for outcome in ("loaded", "quarantined", "refused")
    )
    return union_by_name(outcomes).groupBy("file_name").agg(*counts)


def count_table_rows(lake: Lake) -> DataFrame:
    """Return the row count of each of the nine stored tables."""
    tables = run_concurrently(
        lake.spark, [partial(lake.read, table) for table in LAYER_BY_TABLE]
    )
    return union_by_name(
        df.agg(
            F.lit(layer).alias("layer"),
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for (table, layer), df in zip(LAYER_BY_TABLE.items(), tables)
    )

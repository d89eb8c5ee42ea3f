"""Row-level reconciliation between Bronze and Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.entities import ENTITIES, LINES, ORDERS, SOURCE_FILE, Entity
from orderlake.functions.arithmetic import sum_counts
from orderlake.operators.cleaning import (
    is_valid,
    dedup_ordering,
    cast_columns,
    typed_value,
    get_valid_records,
)
from orderlake.operators.joins import lookup, union_by_name, disable_broadcast
from orderlake.operators.ranking import flag_max_per_key
from orderlake.sources.silver import Deliveries
from orderlake.workspace import materialize


def rejected_rows(deliveries: Deliveries) -> DataFrame:
    """Return the raw order headers and lines excluded from the fact table, with the reason.

    ``reason`` is ``no_measure``, ``not_positive``, ``duplicate`` or, for a deduplicated line with
    no valid order, ``orphan``. ``measure`` is the typed net amount or quantity, and ``raw`` maps
    each declared column to its original string value.
    """
    order_keys, line_keys = (
        _count_rows_per_key(deliveries, entity) for entity in (ORDERS, LINES)
    )
    parent_keys = disable_broadcast(
        order_keys.select("order_id", F.lit(False).alias("is_orphan"))
    )
    line_keys = lookup(line_keys, parent_keys, "order_id", "left").fillna(
        {"is_orphan": True}
    )
    return union_by_name(
        [
            _get_rejected_rows(
                deliveries, ORDERS, order_keys.withColumn("is_orphan", F.lit(False))
            ),
            _get_rejected_rows(deliveries, LINES, line_keys),
        ]
    ).select(
        "table_name", "order_id", "line_id", "file_name", "measure", "reason", "raw"
    )


def layer_reconciliation(deliveries: Deliveries) -> DataFrame:
    """Break down ``raw_rows`` into invalid, duplicate and kept counts per table and file."""
    counts = []
    for entity in ENTITIES:
        typed_df = cast_columns(deliveries.raw(entity), entity)
        validity_flags = typed_df.select(SOURCE_FILE, is_valid(entity).alias("valid"))
        # The retained row's source file can be found without ranking duplicates within that file.
        retained = (
            typed_df.where(is_valid(entity))
            .groupBy(*entity.key)
            .agg(F.max(SOURCE_FILE).alias(SOURCE_FILE))
            .select(SOURCE_FILE, F.lit(1).alias("kept"))
        )
        counts.append(
            union_by_name([validity_flags, retained]).withColumn(
                "table_name", F.lit(entity.name)
            )
        )
    return (
        union_by_name(counts)
        .groupBy("table_name", F.col(SOURCE_FILE).alias("file_name"))
        .agg(
            F.count("valid").alias("raw_rows"),
            F.count_if(~F.col("valid")).alias("invalid_rows"),
            (F.count_if("valid") - sum_counts("kept")).alias("duplicate_rows"),
            sum_counts("kept").alias("kept_rows"),
        )
    )


def _count_rows_per_key(deliveries: Deliveries, entity: Entity) -> DataFrame:
    valid_df = get_valid_records(deliveries.raw(entity), entity)
    return valid_df.groupBy(*entity.key).agg(F.count("*").alias("copies"))


def _get_rejected_rows(
    deliveries: Deliveries, entity: Entity, key_counts: DataFrame
) -> DataFrame:
    """Return the rejected rows for one entity.

    Only rows for the few duplicate or orphan keys in ``key_counts`` are fully cast and ranked.
    """
    raw_df = deliveries.raw(entity).select(*entity.columns, SOURCE_FILE)
    measure = F.col(entity.measure)

    def cast_preserving_raw(df: DataFrame) -> DataFrame:
        return cast_columns(
            df.withColumn("delivered", F.array(*entity.columns)), entity
        )

    invalid_df = (
        cast_preserving_raw(raw_df)
        .where(~is_valid(entity))
        .withColumn(
            "reason", F.when(measure.isNull(), "no_measure").otherwise("not_positive")
        )
    )

    typed_key = {f"typed_{name}": typed_value(entity, name) for name in entity.key}
    keyed_df = raw_df.withColumns(typed_key | {"split": F.spark_partition_id()})
    # Materialize the keys so the join is planned using their actual size, which is usually small.
    candidate_keys = materialize(
        key_counts.where((F.col("copies") > 1) | F.col("is_orphan"))
        .drop("copies")
        .withColumnsRenamed(dict(zip(entity.key, typed_key)))
    )
    matched = lookup(keyed_df, candidate_keys, list(typed_key), null_matches=True)
    candidates = cast_preserving_raw(matched).where(is_valid(entity))
    ordering = dedup_ordering(entity, [*raw_df.columns, "delivered"])
    duplicates_and_orphans = (
        flag_max_per_key(candidates, entity.key, ordering, "split", "is_kept")
        .where(~F.col("is_kept") | F.col("is_orphan"))
        .withColumn("reason", F.when(F.col("is_kept"), "orphan").otherwise("duplicate"))
    )
    return union_by_name([invalid_df, duplicates_and_orphans]).select(
        F.lit(entity.name).alias("table_name"),
        *entity.key,
        F.col(SOURCE_FILE).alias("file_name"),
        measure.alias("measure"),
        "reason",
        F.map_from_arrays(F.lit(list(entity.columns)), "delivered").alias("raw"),
    )

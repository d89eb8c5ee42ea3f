"""Cast validation and column profiling of raw values, before any rows are dropped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.entities import ENTITIES, LINES, ORDERS, SOURCE_FILE, Entity
from orderlake.functions.arithmetic import sum_counts
from orderlake.functions.parsing import read_text
from orderlake.operators.cleaning import is_unreadable
from orderlake.operators.joins import union_by_name
from orderlake.sources.silver import Deliveries

_COLUMN = ["table_name", "column_name"]


class UnreadableValuesError(ValueError):
    """Raised in strict mode when a raw value cannot be cast to its column's type."""


def unreadable_values(deliveries: Deliveries) -> DataFrame:
    """Return each raw value that fails to cast, with its ``row_count`` and ``first_file``."""
    failures = union_by_name(
        _unpivot_values(
            deliveries.raw(entity),
            entity,
            {
                name: F.when(is_unreadable(entity, name), F.col(name))
                for name in entity.readers
            },
        )
        for entity in (ORDERS, LINES)
    )
    return (
        failures.where(F.col("value").isNotNull())
        .groupBy(*_COLUMN, F.col("value").alias("raw_value"))
        .agg(F.count("*").alias("row_count"), F.min(SOURCE_FILE).alias("first_file"))
    )


def validate_castable(deliveries: Deliveries) -> None:
    """Raise :class:`UnreadableValuesError` if permissive casting would null out any value."""
    example = F.struct("first_file", "column_name", "raw_value")
    count, first = (
        unreadable_values(deliveries)
        .agg(sum_counts("row_count"), F.min(example))
        .first()
    )
    if count:
        raise UnreadableValuesError(
            f"{count} value(s) cannot be read, such as {first.raw_value!r} "
            f"in column {first.column_name} of {first.first_file}."
        )


def column_profile(
    deliveries: Deliveries, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Profile each raw column: nulls, distinct values, padding, length and most frequent value.

    All metrics are exact and derived from one set of value counts, avoiding a pass per column.
    """
    long_df = union_by_name(
        _unpivot_values(
            deliveries.raw(entity),
            entity,
            {name: read_text(F.col(name)) for name in entity.columns},
        )
        for entity in entities
    )
    value_counts = long_df.groupBy(*_COLUMN, "value").agg(F.count("*").alias("rows"))
    # Include all declared columns so that those of an empty table still get a profile row.
    names = [[entity.name, name] for entity in entities for name in entity.columns]
    declared_columns = (
        long_df.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(names)).alias("names"))
        .select(
            *(F.col("names")[index].alias(name) for index, name in enumerate(_COLUMN))
        )
    )

    value, frequency = F.col("value"), F.col("rows")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-frequency).alias("rarity"), value))
    )
    return (
        union_by_name([value_counts, declared_columns])
        .groupBy(_COLUMN)
        .agg(
            sum_counts(frequency).alias("row_count"),
            sum_counts(F.when(value.isNull(), frequency)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            sum_counts(F.when(value != F.trim(value), frequency)).alias("padded_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.zeroifnull(-most_frequent["rarity"]).alias("top_count"),
        )
    )


def _unpivot_values(
    raw_df: DataFrame, entity: Entity, values: dict[str, Column]
) -> DataFrame:
    """Unpivot ``values`` to long format, with one row per input row and column."""
    wide_df = raw_df.select(
        SOURCE_FILE, *(value.alias(name) for name, value in values.items())
    )
    long_df = wide_df.unpivot(SOURCE_FILE, list(values), "column_name", "value")
    return long_df.withColumn("table_name", F.lit(entity.name))

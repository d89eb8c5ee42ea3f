"""Cast, validate and deduplicate raw records to one row per business key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.entities import SOURCE_FILE, Entity
from orderlake.functions.parsing import read_text


@cache
def typed_value(entity: Entity, name: str) -> Column:
    """Parse the raw column ``name`` as the type that the entity declares."""
    return entity.readers.get(name, read_text)(F.col(name))


def is_unreadable(entity: Entity, name: str) -> Column:
    """Return whether the raw column ``name`` holds non-empty text that parses to null."""
    return read_text(F.col(name)).isNotNull() & typed_value(entity, name).isNull()


def cast_columns(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Cast the entity's columns, nulling empty or unparseable text. Other columns pass through."""
    entity_cols = [name for name in raw_df.columns if name in entity.columns]
    return raw_df.withColumns({name: typed_value(entity, name) for name in entity_cols})


@cache
def is_valid(entity: Entity) -> Column:
    """Return whether a typed row passes validation for Silver. Never null."""
    if entity.measure is None:
        return F.lit(True)
    return F.coalesce(F.col(entity.measure) > 0, F.lit(False))


def get_valid_records(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Cast the raw rows and return the valid ones, including duplicates."""
    return cast_columns(raw_df, entity).where(is_valid(entity))


def dedup_ordering(entity: Entity, columns: Sequence[str]) -> Column:
    """Build a struct of ``columns`` whose maximum is the record to keep for a key.

    Later files sort later, so the file name comes first. Values break ties, which makes the
    result deterministic regardless of row order, partitioning and task retries.
    """
    precedence = [
        SOURCE_FILE,
        *(name for name in entity.columns if name not in entity.key),
    ]
    sort_cols = [name for name in precedence if name in columns]
    return F.struct(
        *map(
            _quote_identifier,
            sort_cols + [name for name in columns if name not in sort_cols],
        )
    )


def get_dedup_columns(entity: Entity, required_cols: Iterable[str]) -> list[str]:
    """Return the minimal columns :func:`deduplicate_latest` needs to resolve ``required_cols``.

    Ties are broken from left to right, so columns after the last required one cannot affect the
    result and can be pruned before parsing and shuffling.
    """
    last_index = max(
        entity.columns.index(name) for name in (*entity.key, *required_cols)
    )
    return [*entity.columns[: last_index + 1], SOURCE_FILE]


def deduplicate_latest(
    df: DataFrame,
    entity: Entity,
    *agg_exprs: Column,
    per: Sequence[str] = (),
    dealt_by: str | None = None,
) -> DataFrame:
    """Return the entire latest record for each key, plus any ``agg_exprs`` over all its records.

    Map-side aggregation limits a hot key to one shuffled row per task. The key is read back from
    the selected record, which prevents later filters from being pushed below the shuffle, so
    every branch of a query reuses the same exchange.

    Args:
        per: additional grouping columns, such as a day; one row is kept per key and value.
        dealt_by: a non-skewed key column to repartition by. Rows are shuffled on it alone without
            map-side aggregation, and the result stays partitioned and sorted for a join on it.
    """
    group_cols = [*entity.key, *per]
    df = df.repartition(dealt_by) if dealt_by else df
    latest_record = F.max(dedup_ordering(entity, df.columns)).alias("_winner")
    grouped = df.groupBy(group_cols).agg(latest_record, *agg_exprs)
    output_cols = (
        name if name == dealt_by else f"_winner.{_quote_identifier(name)}"
        for name in df.columns
    )
    return grouped.select(*output_cols, *grouped.columns[len(group_cols) + 1 :])


def clean(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Cast and validate before deduplicating, so an invalid record never replaces a valid one."""
    return deduplicate_latest(get_valid_records(raw_df, entity), entity)


def _quote_identifier(name: str) -> str:
    """Backtick-quote a column name, as undeclared CSV column names may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"

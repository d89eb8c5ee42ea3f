"""Skew-tolerant joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    null_matches: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per join key.

    Spark broadcasts ``lookup_df`` if it is under the size threshold. Otherwise adaptive query
    execution splits the skewed partitions of ``df`` across tasks, but only if both sides come
    directly from a shuffle and nothing downstream relies on the join's partitioning. A plain ``=``
    next to an aggregation on the same key breaks those conditions; null-safe equality keeps them.

    Args:
        how: ``inner``, ``left``, ``semi`` or ``anti``.
        null_matches: whether null keys match each other. By default they match nothing.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if not null_matches and how in ("inner", "semi"):
        df = df.dropna(subset=join_keys)
    elif not null_matches:
        lookup_df = lookup_df.dropna(subset=join_keys)
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting a side that grows with order volume.

    Spark estimates sizes from compressed files, and can be off by a factor of twenty.
    """
    return df.hint("merge")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Unioning partial results and aggregating once replaces a chain of full outer joins with a
    single shuffle, and groups null keys together.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

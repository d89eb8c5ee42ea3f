"""Running aggregates over arbitrarily long numbered sequences, such as the lines of a file."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.joins import union_by_name

BLOCK_SIZE = 1 << 16


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    within: str,
    position: str,
    block: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``output_col`` with the running aggregate of ``value``, including the current row.

    Each window partition covers at most ``block`` positions of a group. A carry-in row seeds each
    block with the aggregate of the preceding blocks, so ``agg_func`` must be able to combine its
    own partial results, like a sum or a maximum. ``df`` is read twice.
    """
    df = df.withColumns(
        {"_block": F.expr(f"{position} div {block}"), output_col: value}
    )
    group_window = Window.partitionBy(within).orderBy("_block")
    carry_df = (
        df.groupBy(within, "_block")
        .agg(agg_func(output_col).alias(output_col))
        .withColumn(
            output_col,
            agg_func(output_col).over(
                group_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    block_window = Window.partitionBy(within, "_block").orderBy(
        F.col(position).asc_nulls_first()
    )
    running_agg = agg_func(output_col).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_by_name([df, carry_df])
        .withColumn(output_col, running_agg)
        .dropna(subset=[position])
        .drop("_block")
    )

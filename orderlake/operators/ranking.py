"""Exact running totals and ranks that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.joins import lookup
from orderlake.workspace import materialize


def running_totals(
    df: DataFrame,
    weight_cols: Sequence[str],
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add each weight's inclusive running sum ``<weight>_through`` and group sum ``<weight>_total``.

    Rows are range partitioned. Each partition is summed independently and then offset by the
    sums of the group's other partitions. ``order_by`` must be unique within a group.

    Args:
        keep: materializes the range-partitioned rows, which the result reads.
    """
    partitioned_df = keep(
        df.repartitionByRange(*group_cols, *order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_group": F.struct(F.lit(0).alias("_all"), *group_cols),
            }
        )
    )

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_exprs = {"_ranges": F.count("*").over(group_window)}
    for name in weight_cols:
        offset_exprs[f"_{name}_before"] = F.sum(name).over(preceding_window)
        offset_exprs[f"_{name}_elsewhere"] = F.sum(name).over(group_window) - F.col(
            name
        )
    # At most one group spans each partition boundary, so this averages under two rows per partition.
    offsets_df = (
        partitioned_df.groupBy("_group", "_range")
        .agg(*(F.sum(name).alias(name) for name in weight_cols))
        .withColumns(offset_exprs)
        .where(F.col("_ranges") > 1)
        .drop(*weight_cols)
    )

    range_window = Window.partitionBy("_group", "_range")
    running_window = range_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {}
    for name in weight_cols:
        totals[f"{name}_through"] = F.sum(name).over(running_window) + F.zeroifnull(
            f"_{name}_before"
        )
        totals[f"{name}_total"] = F.sum(name).over(range_window) + F.zeroifnull(
            f"_{name}_elsewhere"
        )
    return (
        lookup(
            partitioned_df,
            F.broadcast(offsets_df),
            ["_group", "_range"],
            "left",
            null_matches=True,
        )
        .withColumns(totals)
        .drop("_group", "_range", *offset_exprs)
    )


def value_ranks(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Return the ascending rank range of each distinct ``value_col`` value in each group.

    ``rows_below`` counts the group's smaller values, ``rows_through`` includes ties and
    ``rows_total`` is the group size. Ties are aggregated first, so frequent values cause no skew.
    """
    value_counts = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("rows"))
    return running_totals(value_counts, ["rows"], [value_col], group_cols, keep).select(
        *group_cols,
        value_col,
        (F.col("rows_through") - F.col("rows")).alias("rows_below"),
        "rows_through",
        "rows_total",
    )


def contains_quantile(numerator: int, denominator: int) -> Column:
    """Return whether a :func:`value_ranks` row covers rank ceil(n * numerator / denominator)."""
    target = F.col("rows_total") * numerator
    return (F.col("rows_below") * denominator < target) & (
        target <= F.col("rows_through") * denominator
    )


def flag_max_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Column,
    salt_col: str,
    flag_col: str,
) -> DataFrame:
    """Flag exactly one maximum row per key in ``flag_col``, keeping all rows.

    Rows are first ranked by key and ``salt_col``, such as the input split they came from. Only
    the local maxima are then compared, so a hot key with many identical rows is never sorted in
    a single task.
    """

    def is_max_within(subgroup: Column | str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(*key_cols, subgroup).orderBy(order_by.desc())
            )
            == 1
        )

    non_max_salt = F.when(~F.col(flag_col), F.col(salt_col))
    return df.withColumn(flag_col, is_max_within(salt_col)).withColumn(
        flag_col, F.col(flag_col) & is_max_within(non_max_salt)
    )

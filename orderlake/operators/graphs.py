"""Connected components of a graph represented as a DataFrame of edges."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import lookup
from orderlake.workspace import ScratchSpace


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` linked to another by edges ``(a, b)``.

    The graph is contracted until no edges remain: each node is relabelled with the minimum of
    itself and its neighbours. The ordering alternates between natural order, which contracts a
    star centred on its smallest node in one pass, and a pseudo-random order, which shrinks any path
    by a constant fraction. This takes O(log n) passes over a shrinking edge set (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    a, b = F.col("a"), F.col("b")
    with ScratchSpace(edges.sparkSession) as scratch:
        label_stack, previous_edges = [], edges
        for level in count():
            canonical_edges = (
                edges.where(a != b)
                .select(F.least(a, b), F.greatest(a, b))
                .toDF("a", "b")
            )
            edges, edge_count = scratch.keep_counted(canonical_edges.distinct())
            scratch.release(previous_edges)
            previous_edges = edges
            if not edge_count:
                break
            min_endpoint = F.least(_node_priority(a, level), _node_priority(b, level))
            representatives = scratch.keep(
                edges.select(
                    F.explode(F.array(a, b)).alias("node"), min_endpoint.alias("first")
                )
                .groupBy("node")
                .agg(F.min("first")["node"].alias("component"))
            )
            label_stack.append(representatives)
            for endpoint in ("a", "b"):
                edges = _relabel_nodes(edges, endpoint, representatives)

        labels = label_stack.pop() if label_stack else edges.toDF("node", "component")
        for representatives in reversed(label_stack):
            labels = _relabel_nodes(representatives, "component", labels)
        return scratch.result(labels)


def _node_priority(node: Column, level: int) -> Column:
    priority = F.xxhash64(node, F.lit(level)) if level % 2 else F.lit(0)
    return F.struct(priority.alias("priority"), node.alias("node"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``labels``, if it has one."""
    joined = lookup(df, labels.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")

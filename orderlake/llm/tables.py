"""DataFrame transformations shared by several operators."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.joins import lookup, disable_broadcast

_SAMPLE_HASH_RANGE = 1 << 40


def document_key() -> Column:
    """Build a document join key that is stable across scans, even with null or duplicate IDs.

    Only rows with the same ID and text share a key, so duplicate texts do not create a hot key.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("doc_key")


def with_fields(docs: DataFrame, struct_col: Column, names: Iterable[str]) -> DataFrame:
    """Add the named fields of ``struct_col`` as columns, replacing any with the same name."""
    return docs.withColumns({name: struct_col[name] for name in names})


def unpacked(df: DataFrame, struct_col: str, extra_cols: Sequence[str]) -> DataFrame:
    """Flatten ``struct_col`` and append ``extra_cols``, which replace fields with the same name."""
    excluded = {name.lower() for name in extra_cols}
    fields = [
        name
        for name in df.schema[struct_col].dataType.names
        if name.lower() not in excluded
    ]
    return df.select(
        *(F.col(struct_col)[name].alias(name) for name in fields), *extra_cols
    )


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` to ``docs``, nesting each document in a ``doc`` struct.

    Nesting prevents column name collisions. ``results`` must have at most one row per ``doc_key``.
    It grows with the corpus, so it is never broadcast, and the query plan is the same at any scale.
    """
    nested_docs = docs.select(document_key(), F.struct("*").alias("doc"))
    return lookup(nested_docs, disable_broadcast(results), "doc_key", "left")


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``(start, end)`` spans, which must be sorted and not nested.

    The lambdas avoid referencing ``spans``, since Spark may inline it and evaluate it per element.
    """
    boundaries = F.zip_with(
        F.array_prepend(spans.end, None),
        spans.start,
        lambda end, start: F.struct(end.alias("end"), start.alias("start")),
    )
    gaps = F.filter(
        boundaries, lambda gap: F.coalesce(gap.start > gap.end, F.lit(True))
    )
    return F.zip_with(
        F.array_compact(gaps.start),
        F.array_compact(gaps.end),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def bounded_sample(df: DataFrame, stratum_col: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows per stratum, taking the lowest hashes (``draw``).

    A first pass counts distinct hashes by bit length. This gives each stratum a threshold that is
    guaranteed to select enough rows regardless of duplicates, and at most about twice as many as
    needed. Only those rows are shuffled. ``stratum_col`` must be low-cardinality and non-null.
    """
    hashed = df.withColumn(
        "draw", F.pmod(F.xxhash64(*df.columns), F.lit(_SAMPLE_HASH_RANGE))
    )
    bit_length = F.length(F.bin("draw")).alias("bits")
    counts = (
        hashed.select(stratum_col, "draw")
        .distinct()
        .groupBy(stratum_col, bit_length)
        .count()
    )
    max_bits, selected_counts = {}, Counter()
    for stratum, bits, count in sorted(counts.collect()):
        if selected_counts[stratum] < limit:
            max_bits[stratum] = bits
            selected_counts[stratum] += count
    if not max_bits:
        return hashed.limit(0)
    thresholds = F.create_map(
        *(F.lit(item) for pair in max_bits.items() for item in pair)
    )
    candidates = hashed.where(bit_length <= thresholds[F.col(stratum_col)])
    rank = F.row_number().over(Window.partitionBy(stratum_col).orderBy("draw"))
    return (
        candidates.distinct()
        .withColumn("place", rank)
        .where(F.col("place") <= limit)
        .drop("place")
    )

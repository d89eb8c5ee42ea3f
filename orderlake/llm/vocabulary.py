"""Corpus word counts, and a skew-aware join of a vocabulary to per-document word frequencies.

Words follow Zipf's law, so a plain join would be badly skewed. Frequent words are therefore
broadcast. The broadcast size is bounded because at most ``limit`` words can each account for
``1 / limit`` of all occurrences. Rare words use a shuffle join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import texts as tx
from orderlake.operators.joins import lookup, disable_broadcast
from orderlake.workspace import setting

WORD_BLOCK_BYTES = 4 << 20
FREQUENT_LIMIT = 1 << 21
FREQUENT_BYTES = 24
RARE_FIELD = "rare array<struct<word: binary, frequency: int>>"


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap Arrow batches at one block, for jobs with memory-intensive workers."""
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(WORD_BLOCK_BYTES)
    )


def word_counts(docs: DataFrame, tokenize: Callable[[pa.Array], tx.Words]) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``word`` that ``tokenize`` finds in the texts."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in tx.blocks(batches, limit=WORD_BLOCK_BYTES):
            words, occurrences = pc.value_counts(
                tokenize(block["text"]).values
            ).flatten()
            yield pa.record_batch(
                [words.cast(pa.binary()), occurrences], ["word", "occurrences"]
            )

    partial_counts = docs.select("text").mapInArrow(
        count_words, "word binary, occurrences long"
    )
    return partial_counts.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))


def frequent_words(
    vocabulary: DataFrame, total_words: int, limit: int = FREQUENT_LIMIT
) -> pa.Table:
    """Collect the short words that each account for at least ``1 / limit`` of ``total_words``.

    The result has at most ``limit`` rows.
    """
    is_frequent = F.col("occurrences") >= -(-total_words // limit)
    table = vocabulary.where(
        is_frequent & (F.length("word") <= FREQUENT_BYTES)
    ).toArrow()
    return table.sort_by(
        [("occurrences", "descending"), ("word", "ascending")]
    ).combine_chunks()


def places(distinct_words: pa.Array, frequent_vocab: pa.Table) -> np.ndarray:
    """Return each word's row index in ``frequent_vocab``, or the table's length if it is missing."""
    indices = pc.index_in(distinct_words.cast(pa.binary()), frequent_vocab["word"])
    return pc.fill_null(indices, len(frequent_vocab)).to_numpy()


def frequent_sums(
    words: tx.Words,
    encoded_words: tuple[np.ndarray, pa.Array],
    frequent_vocab: pa.Table,
    value_cols: Sequence[str],
) -> dict:
    """For each text, sum ``value_cols`` over its frequent words and list its ``rare`` words."""
    word_ids, distinct_words = encoded_words
    num_docs = len(words.counts)
    doc_indices = words.owners
    vocab_indices = places(distinct_words, frequent_vocab)[word_ids]
    sums = {
        name: np.bincount(
            doc_indices,
            np.append(frequent_vocab[name].to_numpy(), 0)[vocab_indices],
            num_docs,
        )
        for name in value_cols
    }
    is_rare = vocab_indices == len(frequent_vocab)
    rare_doc_indices, rare_word_ids, frequencies = tx.pair_counts(
        doc_indices[is_rare], word_ids[is_rare]
    )
    rare_words = tx.lists(
        rare_doc_indices,
        num_docs,
        word=distinct_words.take(rare_word_ids),
        frequency=frequencies,
    )
    return sums | {"rare": rare_words}


def unique_row_id() -> Column:
    """Return a unique ``row`` id column. The ids are stable only once the table is materialised."""
    return F.monotonically_increasing_id().alias("row")


def add_rare_sums(
    df: DataFrame, vocabulary: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Add the rare words' contributions to the partial sums from :func:`frequent_sums`.

    ``df`` must be materialised with a ``row`` id. Words missing from ``vocabulary`` contribute zero.
    """
    rare_words = df.select("row", F.inline("rare"))
    matched = lookup(
        rare_words, disable_broadcast(vocabulary.select("word", *value_cols)), "word"
    )
    rare_sums = matched.groupBy("row").agg(
        *(
            F.sum(F.col("frequency") * F.col(name)).alias(f"rare_{name}")
            for name in value_cols
        )
    )
    totals = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0)) for name in value_cols
    }
    joined = df.drop("rare").join(rare_sums, "row", "left").withColumns(totals)
    return joined.drop(*rare_sums.columns)

"""Per-document token counts, computed from distinct pre-tokens without materializing token IDs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm import texts as tx
from orderlake.llm.tokenizer import BpeTokenizer
from orderlake.llm.vocabulary import (
    FREQUENT_LIMIT,
    RARE_FIELD,
    add_rare_sums,
    frequent_sums,
    frequent_words,
    unique_row_id,
    small_arrow_batches,
    word_counts,
)
from orderlake.workspace import ScratchSpace


def count_tokens(
    docs: DataFrame, tokenizer: BpeTokenizer, frequent_limit: int = FREQUENT_LIMIT
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row of ``docs``.

    Each distinct pre-token produced by the normalizer and pre-tokenizer is tokenized once for the
    whole corpus. Its token count is then joined to each document's pre-token frequencies and
    summed. Null and empty texts have zero bytes and tokens. Duplicate rows are preserved, IDs may
    be null, other columns are ignored, and empty input produces empty output.

    Args:
        frequent_limit: Upper bound on the pre-tokens that are broadcast instead of shuffled.
    """
    spark = docs.sparkSession
    get_tokenizer = tokenizer.per_worker(spark)

    def count_subwords(words: pa.Array) -> dict:
        return {"count": get_tokenizer().count(words.to_numpy(zero_copy_only=False))}

    def split_pre_tokens(texts: pa.Array) -> tx.Words:
        return get_tokenizer().pre_tokens(texts)

    with ScratchSpace(spark) as scratch, small_arrow_batches(spark):
        token_count = tx.make_text_udf(count_subwords, "count long")("word")["count"]
        vocabulary = scratch.keep(
            word_counts(docs, split_pre_tokens).withColumn("n_tokens", token_count)
        )
        total = vocabulary.agg(F.sum("occurrences")).first()[0] or 0
        vocab_bc = spark.sparkContext.broadcast(
            frequent_words(vocabulary, total, frequent_limit)
        )

        def compute_counts(texts: pa.Array) -> dict:
            words = split_pre_tokens(texts)
            sums = frequent_sums(words, words.numbered(), vocab_bc.value, ["n_tokens"])
            return sums | {"n_bytes": tx.byte_lengths(texts)}

        schema = f"n_bytes long, n_tokens long, {RARE_FIELD}"
        counts = tx.make_text_udf(compute_counts, schema)("text").alias("measured")
        doc_counts = docs.select("doc_id", counts).select(
            unique_row_id(), "doc_id", "measured.*"
        )
        return scratch.result(
            add_rare_sums(scratch.keep(doc_counts), vocabulary, ["n_tokens"])
        )

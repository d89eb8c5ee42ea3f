"""Predefined corpus jobs over the tables ``documents``, ``labels``, ``benchmark``, ``embeddings``.

Each job takes the folder containing the tables and returns one row per document, piece or vector,
with digests in place of long outputs. Rows are assigned to folds by the CRC-32 of their id. One
fold is flagged as ``held_out`` and models are trained on the rest. Rows with a null id belong to no
fold, so they are neither used for training nor held out.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.bpe import encode_documents
from orderlake.llm.decontamination import PhraseSearch, measure_contamination
from orderlake.llm.hmm import train_and_score
from orderlake.llm.language import fit_language_model
from orderlake.llm.minhash import cluster_near_duplicates
from orderlake.llm.packing import PackingConfig, split_into_pieces, pack_pieces
from orderlake.llm.quality import (
    STATISTICS,
    fit_rule_ensemble,
    with_labels,
    with_statistics,
)
from orderlake.llm.repetition import check_repetition
from orderlake.llm.substrings import remove_repeats
from orderlake.llm.token_counts import count_tokens
from orderlake.llm.tokenizer import BpeTokenizer
from orderlake.llm.vector_codes import compress_vectors
from orderlake.operators.joins import lookup
from orderlake.workspace import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
GOOD_QUALITY_THRESHOLD = 0.7
NEAR_MATCH_SLOP = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer(spark: SparkSession, folder: str | None = None) -> BpeTokenizer:
    """Load the word-level BPE tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return BpeTokenizer.read(
        spark, f"{folder or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, folder, "documents")
    fold = _fold(3)
    predictions = fit_language_model(docs.where(fold != 1)).predict(docs)
    return predictions.select(
        "doc_id", _is_held_out(fold, 1), "lang_pred", "score", "margin", "rejected"
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 200-byte substrings duplicated anywhere in the corpus and summarize each document."""
    n_removed = F.col("n_bytes") - F.octet_length("remaining")
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a quarter of the labels."""
    docs = read_table(spark, folder, "documents")
    fold = _fold(4)
    features = materialize(with_statistics(docs).select("doc_id", *STATISTICS))
    labels = read_table(spark, folder, "labels").where(fold != 2)
    score = fit_rule_ensemble(with_labels(features, labels, "quality")).score()
    scored = features.select("doc_id", _is_held_out(fold, 2), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= GOOD_QUALITY_THRESHOLD).cast("int")
    )


def likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a tenth of them from training."""
    docs = read_table(spark, folder, "documents")
    fold = _fold(10)
    model, scores = train_and_score(docs, fold != 0)
    return scores.select(
        "doc_id",
        _is_held_out(fold, 0),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return check_repetition(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's token ids and of the text they decode to."""
    docs = read_table(spark, folder, "documents")
    return encode_documents(docs, default_tokenizer(spark), decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the context length."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), default_tokenizer(spark)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by ten-word benchmark passages.

    ``n_near_hit`` and ``n_near_items`` count the words and items found only by proximity matches,
    which allow up to two extra words in a passage. They do not mark a document ``contaminated``.
    """
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(
        docs, benchmark, PhraseSearch(slop=NEAR_MATCH_SLOP)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near_hit",
        "n_near_items",
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's 16-byte code, its quantization error and its label's total error."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", "label", "embedding"
    )
    compression = compress_vectors(vectors)
    serialized_codebooks = ",".join(map(str, compression.codebooks.ravel().tolist()))
    label_errors = compression.codes.groupBy("label").agg(
        F.try_sum("error").alias("label_error")
    )
    return lookup(
        compression.codes, label_errors, "label", "left", null_matches=True
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document, or each piece of a long one, to a position in a training sequence."""
    docs = read_table(spark, folder, "documents")
    config = PackingConfig(CONTEXT_TOKENS)
    pieces = split_into_pieces(docs, default_tokenizer(spark), config)
    checksummed = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return pack_pieces(checksummed, config)


def _fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _is_held_out(fold: Column, held_out_fold: int) -> Column:
    return fold.eqNullSafe(held_out_fold).alias("held_out")

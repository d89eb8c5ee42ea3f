"""Training corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``benchmark`` tables. All stages but the last preserve the columns of ``docs``,
including any extra ones. Empty input produces empty output, texts are never truncated, and ids
may be null or duplicated. Identical rows are treated like any other duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.bpe import encode_documents
from orderlake.llm.decontamination import drop_contaminated
from orderlake.llm.minhash import drop_near_duplicates
from orderlake.llm.queries import default_tokenizer, read_table
from orderlake.llm.repetition import drop_repetitive
from orderlake.llm.substrings import strip_repeats
from orderlake.workspace import ScratchSpace, new_scratch_path, store, temporary_tables


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short or too repetitive."""
    return drop_repetitive(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes, then drop documents left empty."""
    deduped_df = strip_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and hash its token ids and decoded text. Null text has no tokens."""
    encoded_df = encode_documents(docs, default_tokenizer(spark), decode=True)
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        "token_ids",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            with temporary_tables(spark):
                previous_docs, docs = docs, scratch.keep(stage(spark, docs, sf_dir))
            scratch.release(previous_docs)
        with temporary_tables(spark):
            return store(
                final_stage(spark, docs, sf_dir), new_scratch_path(spark, "corpus")
            )

"""Search for benchmark passages in a positional inverted index of the training corpus.

The index is partitioned by document: each shard holds a few megabytes of text, with one posting
list per term. Posting lists do not grow with the corpus, so frequent words do not become hot keys,
and a phrase is always matched within a single shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm import texts as tx
from orderlake.llm.postings import NO_TERM, Postings, keys, merge_spans_by_kind
from orderlake.llm.tables import document_key, join_document_results
from orderlake.operators.joins import union_by_name, disable_broadcast
from orderlake.operators.ranking import running_totals
from orderlake.workspace import ScratchSpace, distinct_values

SHARD_BYTES = 4 << 20

# Words are runs of ASCII letters, digits and non-ASCII characters.
_NORMALIZATION_TABLE = tx.make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), lower=True
)


@dataclass(frozen=True)
class PhraseSearch:
    """Settings for matching benchmark passages.

    Attributes:
        window: number of consecutive item words that must match. Shorter items must match in full.
        slop: total number of extra words allowed between them. Zero allows only exact matches.
        block_bytes: limit on the benchmark text held in memory, exceeded by at most one item. A
            larger benchmark is searched in multiple sequential passes over the index.
    """

    window: int = 10
    slop: int = 0
    block_bytes: int = 4 << 20


def build_positional_index(
    docs: DataFrame, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Build a positional index of ``docs``, to be written as a table and reused across searches.

    Rows with a ``term`` hold its ``postings`` in a ``shard``: word positions as little-endian
    32-bit integers. Rows with a null ``term`` locate a document in the shard by ``first_word`` and
    ``n_words``. Shard ids are assigned as the input is read, so search only the written table.
    """

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(tx.blocks(batches, limit=shard_bytes)):
            shard = TaskContext.get().partitionId() << 32 | block_id
            words = tx.split_words(block["text"], _NORMALIZATION_TABLE)
            term_ids, terms = words.numbered()
            positions = np.sort(keys(term_ids, np.arange(len(term_ids))))
            end_offsets = 4 * np.cumsum(np.bincount(term_ids))
            postings = tx.from_flat_buffer(
                positions.astype("<u4"), np.append(0, end_offsets)
            )
            schema = pa.schema(
                [
                    ("shard", pa.int64()),
                    ("term", pa.binary()),
                    ("postings", pa.binary()),
                ]
                + [block.schema.field("doc_key").with_nullable(True)]
                + [(name, pa.int64()) for name in ("slot", "first_word", "n_words")]
            )
            doc_columns = {
                "slot": np.arange(len(block)),
                "first_word": words.bounds[:-1],
            }
            doc_columns |= {"doc_key": block["doc_key"], "n_words": words.counts}
            yield tx.sparse_record_batch(
                schema, len(terms), shard=shard, term=terms, postings=postings
            )
            yield tx.sparse_record_batch(schema, len(block), shard=shard, **doc_columns)

    keyed_docs = docs.select(document_key(), "text")
    key_type = keyed_docs.schema["doc_key"].dataType.simpleString()
    return keyed_docs.mapInArrow(
        build_shards,
        f"shard long, term binary, postings binary, doc_key {key_type}, "
        "slot long, first_word long, n_words long",
    )


def search_index(
    index: DataFrame, benchmark: DataFrame, search: PhraseSearch = PhraseSearch()
) -> DataFrame:
    """Find passages of ``benchmark`` (``item_id``, ``text``) in a materialized ``index``.

    Each row merges overlapping matches of one item in one document: ``doc_key``, ``item_id`` as a
    string, half-open word offsets ``start`` and ``end``, and an ``exact`` flag that is false for
    near matches. ``shard`` and ``slot`` distinguish duplicate rows. An item without words matches
    nothing. Benchmark blocks are fetched, searched and released one at a time, and their matches
    are materialized, so memory use does not grow with the benchmark.
    """
    with ScratchSpace(index.sparkSession) as scratch:
        return scratch.result(_find_matches(index, benchmark, search, scratch))


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, search: PhraseSearch = PhraseSearch()
) -> DataFrame:
    """Measure the overlap with ``benchmark`` for each row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by exact matches), ``n_items`` and
    ``items`` (distinct matched ids as sorted strings), ``n_near_hit`` and ``n_near_items`` (extra
    words and items from near matches), ``passages`` (as in :func:`search_index`) and
    ``contaminated`` (true for any match).

    Null text has no words. Items with a null id count as one item and are omitted from ``items``.
    Duplicate rows are preserved and duplicate items count once. Other columns are ignored. An
    empty benchmark matches nothing, and empty ``docs`` produces an empty result.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        index = scratch.keep(build_positional_index(docs))
        passage = F.struct("start", "end", "item_id", "exact")
        matches = _find_matches(index, benchmark, search, scratch).groupBy(
            "shard", "slot"
        )
        matches = matches.agg(F.sort_array(F.collect_set(passage)).alias("passages"))
        joined_docs = index.where(F.col("term").isNull()).join(
            disable_broadcast(matches), ["shard", "slot"], "left"
        )
        passages = F.coalesce("passages", F.array())
        exact_passages = F.filter(passages, lambda span: span.exact)
        exact_items = F.array_distinct(exact_passages.item_id)
        all_items = F.array_distinct(passages.item_id)
        return scratch.result(
            joined_docs.select(
                "doc_key.doc_id",
                "n_words",
                _count_covered_words(exact_passages).alias("n_hit"),
                F.size(exact_items).cast("long").alias("n_items"),
                F.sort_array(F.array_compact(exact_items)).alias("items"),
                (
                    _count_covered_words(passages)
                    - _count_covered_words(exact_passages)
                ).alias("n_near_hit"),
                (F.size(all_items) - F.size(exact_items))
                .cast("long")
                .alias("n_near_items"),
                passages.alias("passages"),
                (F.size(passages) > 0).alias("contaminated"),
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: PhraseSearch = PhraseSearch()
) -> DataFrame:
    """Drop rows of ``docs`` that contain a ``benchmark`` passage, preserving the input columns."""
    with ScratchSpace(docs.sparkSession) as scratch:
        matches = _find_matches(
            scratch.keep(build_positional_index(docs)), benchmark, search, scratch
        )
        matches = scratch.result(
            matches.select("doc_key", F.lit(True).alias("hit")).distinct()
        )
    return (
        join_document_results(docs, matches)
        .where(F.col("hit").isNull())
        .select("doc.*")
    )


def _count_covered_words(passages: Column) -> Column:
    """Count the words in the union of ``passages``, which must be sorted by start offset."""

    def add_span(acc: Column, span: Column) -> Column:
        new_words = F.greatest(span.end - F.greatest(span.start, acc.reach), F.lit(0))
        max_end = F.greatest(acc.reach, span.end)
        return F.struct((acc.words + new_words).alias("words"), max_end.alias("reach"))

    return F.aggregate(
        passages, F.expr("named_struct('words', 0L, 'reach', 0L)"), add_span
    ).words


def _find_matches(
    index: DataFrame, benchmark: DataFrame, search: PhraseSearch, scratch: ScratchSpace
) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("string"), "text").dropna(
        subset=["text"]
    )
    blocks = _item_blocks(items.distinct(), search.block_bytes, scratch)
    return union_by_name(_search(index, block, search, scratch) for block in blocks)


def _item_blocks(
    items: DataFrame, limit: int, scratch: ScratchSpace
) -> Iterator[pa.Table]:
    """Yield ``items`` in one or more blocks, each at most ``limit`` bytes plus one item."""
    item_bytes = F.octet_length("text") + F.zeroifnull(F.octet_length("item_id")) + 1
    sized_items = items.withColumns(
        {"bytes": item_bytes, "digest": F.sha2("text", 256)}
    )
    indexed_items = running_totals(
        sized_items, ["bytes"], ["digest", "item_id"], keep=scratch.keep
    )
    block_col = F.expr(f"(bytes_through - bytes) div {limit}").alias("block")
    indexed_items = scratch.keep(indexed_items.select(block_col, "item_id", "text"))
    for block_id in distinct_values(indexed_items.select("block")) or [0]:
        yield indexed_items.where(F.col("block") == block_id).toArrow()


def _search(
    index: DataFrame, items: pa.Table, search: PhraseSearch, scratch: ScratchSpace
) -> DataFrame:
    """Materialize the matches for one block of ``items``, then release its broadcast."""
    spark, slop = index.sparkSession, search.slop
    words = tx.split_words(items["text"], _NORMALIZATION_TABLE)
    term_ids, terms = words.numbered()
    terms = terms.cast(pa.binary())
    item_indices, window_starts = tx.spread(
        np.maximum(words.counts - search.window + 1, words.counts > 0)
    )
    word_offsets = window_starts[:, None] + np.arange(search.window)
    in_bounds = word_offsets < words.counts[item_indices, None]
    windows = np.where(
        in_bounds,
        term_ids[(words.bounds[item_indices, None] + word_offsets) * in_bounds],
        NO_TERM,
    )
    query_broadcast = spark.sparkContext.broadcast(
        (items["item_id"], terms, item_indices, windows)
    )

    def search_shard(shard: pa.Table) -> pa.Table:
        item_ids, terms, item_indices, windows = query_broadcast.value
        docs = shard.filter(pc.is_null(shard["term"])).sort_by("slot")
        postings = _load_postings(shard.filter(pc.is_valid(shard["term"])), terms)
        doc_starts = docs["first_word"].to_numpy()
        window, start, end = postings.occurrences(windows, slop)
        slot = np.searchsorted(doc_starts, start, "right") - 1
        within_doc = end <= (doc_starts + docs["n_words"].to_numpy())[slot]
        is_exact = end - start == (windows[window] != NO_TERM).sum(axis=1)
        merge_keys = item_indices[window] * 2 + is_exact
        merge_keys, start, end = merge_spans_by_kind(
            merge_keys[within_doc], start[within_doc], end[within_doc]
        )
        matched_items, is_exact = np.divmod(merge_keys, 2)
        slot = np.searchsorted(doc_starts, start, "right") - 1
        match_columns = {
            "item_id": item_ids.take(matched_items),
            "exact": is_exact == 1,
        }
        match_columns |= {
            "start": start - doc_starts[slot],
            "end": end - doc_starts[slot],
        }
        doc_columns = {
            name: docs[name].take(slot) for name in ("shard", "slot", "doc_key")
        }
        return pa.table(doc_columns | match_columns)

    query_terms = F.broadcast(spark.createDataFrame(pa.table({"term": terms})))
    filtered_index = index.join(query_terms, "term", "semi").unionByName(
        index.where(F.col("term").isNull())
    )
    key_type = index.schema["doc_key"].dataType.simpleString()
    schema = f"shard long, slot long, doc_key {key_type}, "
    schema += "item_id string, exact boolean, start long, end long"
    try:
        return scratch.keep(
            filtered_index.groupBy("shard").applyInArrow(search_shard, schema)
        )
    finally:
        query_broadcast.destroy()


def _load_postings(posting_lists: pa.Table, terms: pa.Array) -> Postings:
    """Load a shard's ``posting_lists``, using each term's index in ``terms`` as its id."""
    term_ids = pc.index_in(posting_lists["term"], terms).to_numpy()
    order = np.argsort(term_ids)
    data, bounds = tx.to_flat_buffer(posting_lists["postings"].take(order))
    return Postings(
        np.repeat(term_ids[order], np.diff(bounds) // 4), data.view("<u4"), len(terms)
    )

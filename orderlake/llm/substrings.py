"""Exact deduplication of long byte substrings using distributed prefix doubling.

A *window* is the ``length`` bytes starting at a position. Positions are initially ranked by their
first ``seed`` bytes. Each iteration pairs a position's rank with the rank at an increasing offset,
sorts the pairs in Spark and re-ranks them, dropping positions that have become unique. Once the
ranks cover a full window, the remaining ties are exactly the duplicate windows.

Three optimizations reduce the cost without changing the result. Windows that a sampled fingerprint
proves unique are filtered out first. Identical text segments are ranked once, with each position
weighted by its ``copies``. Ranks are assigned consecutively along a repeated substring, so they can
be shuffled in run-length encoded form as ``(position, size, rank)``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm import texts as tx
from orderlake.llm.anchors import anchor_bytes, anchored_runs
from orderlake.llm.tables import document_key, merge_spans, join_document_results
from orderlake.operators.joins import lookup, disable_broadcast
from orderlake.workspace import ScratchSpace

_POSITIONS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class PrefixDoublingConfig:
    """Minimum duplicate length and tuning options. Only ``length`` affects the result.

    Attributes:
        length: Window size in bytes, which is the shortest duplicate to remove.
        seed: Prefix length in bytes used for the initial ranking.
        segment_windows: Maximum number of windows per segment, the unit in which text is ranked.
        crowd: Skew threshold: the maximum number of distinct text pieces per group in the initial
            ranking. Smaller groups are also split if they exceed the average partition size.
    """

    length: int = 200
    seed: int = 64
    segment_windows: int = 1024
    crowd: int = 20_000

    def __post_init__(self) -> None:
        if not 8 <= self.seed <= self.length:
            raise ValueError(
                "The seed needs 8 bytes at least, and a window's length at most."
            )

    @property
    def stride(self) -> int:
        """Distance between the base positions of consecutive segments, including a gap."""
        return self.segment_windows + 2 * self.length


def remove_repeats(
    docs: DataFrame, doubling: PrefixDoublingConfig = PrefixDoublingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``spans`` and ``remaining`` for each row of ``docs``.

    ``spans`` holds the maximal half-open UTF-8 byte ranges covered by windows that also occur
    elsewhere, in another row or in the same one, including overlapping occurrences. All occurrences
    are removed, so a duplicate row at least one window long loses all its text. Windows never cross
    document boundaries. ``remaining`` holds the other bytes and may contain partial characters.
    Null texts are treated as empty, and texts shorter than a window are unchanged. IDs may be null
    or duplicated, other columns are ignored, and empty input produces empty output.
    """
    joined = join_document_results(
        docs.select("doc_id", "text"), repeated_spans(docs, doubling)
    )
    text = F.coalesce("doc.text", F.lit(""))
    return joined.select(
        "doc.doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        _remove_spans(text, F.col("spans"), whole_characters=False).alias("remaining"),
    )


def strip_repeats(
    docs: DataFrame, doubling: PrefixDoublingConfig = PrefixDoublingConfig()
) -> DataFrame:
    """Remove duplicate spans from ``text`` and drop documents that become empty.

    Characters partially covered by a span are removed in full. Texts without duplicates are
    preserved, even if they are empty.
    """
    joined = join_document_results(docs, repeated_spans(docs, doubling))
    text = _remove_spans(F.col("doc.text"), F.col("spans"), whole_characters=True).cast(
        "string"
    )
    unchanged = F.col("spans").isNull()
    joined = joined.select(
        F.col("doc").withField("text", text).alias("doc"), unchanged.alias("same")
    )
    return joined.where(F.col("same") | (F.col("doc.text") != "")).select("doc.*")


def repeated_spans(
    docs: DataFrame, doubling: PrefixDoublingConfig = PrefixDoublingConfig()
) -> DataFrame:
    """Return ``doc_key`` and ``spans`` for each document that contains a duplicate window."""
    stride = doubling.stride
    with ScratchSpace(docs.sparkSession, small_splits=True) as scratch:
        candidates = _candidate_segments(docs, doubling, scratch)
        segments = scratch.keep(
            candidates.groupBy("digest", "content")
            .agg(F.count("*").alias("copies"))
            .withColumn("segment", F.monotonically_increasing_id())
        )
        runs, prefix_len, pairs = (
            _seed_ranks(segments, doubling, scratch),
            doubling.seed,
            None,
        )
        while prefix_len < doubling.length:
            offset, previous_pairs = (
                min(prefix_len, doubling.length - prefix_len),
                pairs,
            )
            pairs, pair_count = scratch.keep_counted(_rank_pairs(runs, offset, stride))
            scratch.release(previous_pairs)
            runs = _pair_ranks(pairs, stride, scratch)
            prefix_len = prefix_len + offset if pair_count else doubling.length

        start = F.col("position") % stride
        windows = F.sort_array(
            F.collect_list(_span(start, start + F.col("size")))
        ).alias("windows")
        tied_runs = runs.groupBy(_segment_of("position", stride).alias("segment")).agg(
            windows
        )
        duplicates = segments.join(disable_broadcast(tied_runs), "segment")
        duplicates = duplicates.select(
            "digest", merge_spans(F.col("windows")).alias("windows")
        )
        matches = lookup(candidates.drop("content"), duplicates, "digest").select(
            "doc_key", "begin", F.inline("windows")
        )
        begin = F.col("begin")
        byte_span = _span(
            begin + F.col("start"), begin + F.col("end") + doubling.length - 1
        )
        return scratch.result(_merge_spans_by_document(matches, byte_span))


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def _segment_of(position: str, stride: int) -> Column:
    return F.expr(f"{position} div {stride}")


def _merge_spans_by_document(rows: DataFrame, span: Column) -> DataFrame:
    spans = rows.groupBy("doc_key").agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )
    return spans.select("doc_key", merge_spans(F.col("spans")).alias("spans"))


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Remove sorted ``spans`` from the bytes of ``text`` in one pass. ``spans`` may be null."""

    def strip_spans(rows: pa.StructArray) -> dict:
        remaining = [
            _bytes_outside_spans(data, spans, whole_characters)
            for data, spans in _texts_and_spans(rows)
        ]
        return {"left": pa.array(remaining, pa.binary())}

    udf_input = F.struct(
        F.when(spans.isNotNull(), text).alias("text"), spans.alias("spans")
    )
    # Mark the UDF nondeterministic so that predicate pushdown does not evaluate it twice.
    remaining = tx.make_text_udf(strip_spans, "left binary").asNondeterministic()(
        udf_input
    )["left"]
    return F.when(spans.isNull(), text.cast("binary")).otherwise(remaining)


def _texts_and_spans(
    rows: pa.StructArray,
) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    texts = tx.as_binary(rows.field("text")).to_numpy(zero_copy_only=False)
    for data, spans in zip(texts, rows.field("spans").to_pylist()):
        yield data, [(span["start"], span["end"]) for span in spans or ()]


def _bytes_outside_spans(
    data: bytes, spans: list[tuple[int, int]], whole_characters: bool
) -> bytes:
    def splits_character(offset: int) -> bool:
        return (
            whole_characters and 0 < offset < len(data) and data[offset] & 0xC0 == 0x80
        )

    parts, cursor = [], 0
    for start, end in spans:
        while splits_character(start):
            start -= 1
        parts.append(data[cursor:start])
        cursor = end
        while splits_character(cursor):
            cursor += 1
    return b"".join([*parts, data[cursor:]])


def _candidate_segments(
    docs: DataFrame, doubling: PrefixDoublingConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return ``content`` and its offset ``begin`` for window ranges with duplicate anchors."""
    length = doubling.length

    def extract_anchors(texts: pa.Array) -> dict:
        row_ids, starts, sizes, hashes = anchored_runs(
            texts, length, anchor_bytes(length, 0.6)
        )
        first = np.flatnonzero(tx.run_starts(row_ids, hashes))
        count = np.diff(first, append=len(hashes))
        last = first + count - 1
        fields = {
            "anchor": hashes[first],
            "start": starts[first],
            "end": (starts + sizes)[last],
        }
        return {"runs": tx.lists(row_ids[first], len(texts), **fields, again=count > 1)}

    schema = "runs array<struct<anchor: long, start: int, end: int, again: boolean>>"
    anchor_runs = tx.make_text_udf(extract_anchors, schema, tx.BLOCK_BYTES // 4)(
        "text"
    ).runs
    doc_runs = scratch.keep(docs.select(document_key(), anchor_runs.alias("runs")))
    runs = doc_runs.select("doc_key", F.inline("runs"))
    counts = runs.groupBy("anchor").agg(
        F.sum(1 + F.col("again").cast("int")).alias("times")
    )
    candidates = lookup(
        runs, disable_broadcast(counts.where(F.col("times") > 1)), "anchor", "semi"
    )
    doc_spans = scratch.keep(
        _merge_spans_by_document(candidates, F.struct("start", "end"))
    )
    scratch.release(doc_runs)

    def split_segments(rows: pa.StructArray) -> dict:
        step = doubling.segment_windows
        segments = [
            [
                {
                    "begin": begin,
                    "content": data[begin : min(begin + step, end) + length - 1],
                }
                for start, end in spans
                for begin in range(start, end, step)
            ]
            for data, spans in _texts_and_spans(rows)
        ]
        return {"segments": segments}

    segment_udf = tx.make_text_udf(
        split_segments, "segments array<struct<begin: int, content: binary>>"
    )
    texts = lookup(
        docs.select(document_key(), "text"), disable_broadcast(doc_spans), "doc_key"
    )
    segments = texts.select(
        "doc_key", F.inline(segment_udf(F.struct("text", "spans")).segments)
    )
    return scratch.keep(segments.withColumn("digest", F.unhex(F.sha2("content", 256))))


def _seed_ranks(
    segments: DataFrame, doubling: PrefixDoublingConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return ranked runs of positions whose first ``seed`` bytes are not unique.

    Segments are split into pieces whose prefixes share an anchor, so identical prefixes are
    shuffled to the same group. Pieces with a skewed anchor are exploded into individual prefixes
    and regrouped by prefix.
    """
    seed, stride = doubling.seed, doubling.stride

    def split_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in tx.blocks(batches, "content", tx.BLOCK_BYTES // 4):
            texts = block["content"]
            row_ids, starts, sizes, hashes = anchored_runs(
                texts, seed, anchor_bytes(seed, 0.4)
            )
            data, bounds = tx.to_flat_buffer(texts)
            piece_ids, offsets = tx.spread(sizes + seed - 1)
            content = tx.from_flat_buffer(
                data[(bounds[row_ids] + starts)[piece_ids] + offsets],
                np.append(0, np.cumsum(sizes + seed - 1)),
            )
            columns = {
                "group": hashes,
                "position": block["base"].to_numpy()[row_ids] + starts,
                "size": sizes,
                "content": content.cast(pa.binary()),
                "copies": block["copies"].take(row_ids),
            }
            yield pa.record_batch(columns)

    def rank_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _rank_duplicate_prefixes(table, seed) for table in _batch_by_group(batches)
        )

    positioned = segments.select(
        (F.col("segment") * stride).alias("base"), "content", "copies"
    )
    schema = "group long, position long, size long, content binary, copies long"
    pieces = positioned.mapInArrow(split_by_anchor, schema)
    distinct_pieces, total = scratch.keep_counted(_deduplicate_segments(pieces))
    partition_size = total // int(
        segments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    skew_threshold = min(doubling.crowd, max(partition_size, seed))
    skewed_groups = (
        distinct_pieces.groupBy("group").count().where(F.col("count") > skew_threshold)
    )
    skewed_groups, skewed_count = scratch.keep_counted(skewed_groups)
    if skewed_count:
        pieces = _explode_skewed_pieces(pieces, skewed_groups, seed)
        distinct_pieces = _deduplicate_segments(
            _explode_skewed_pieces(distinct_pieces, skewed_groups, seed)
        )

    content_hash = F.xxhash64("content")
    partitioned = distinct_pieces.withColumn("variant", content_hash).repartition(
        "group"
    )
    ranks = partitioned.sortWithinPartitions("group").mapInArrow(
        rank_prefixes, "group long, variant long, offset long, length long, rank long"
    )
    pieces = pieces.select("group", content_hash.alias("variant"), "position", "copies")
    ranked = lookup(pieces, disable_broadcast(ranks), ["group", "variant"])
    return scratch.keep(
        ranked.selectExpr(
            "position + offset AS position", "length AS size", "rank", "copies"
        )
    )


def _rank_duplicate_prefixes(pieces: pa.Table, seed: int) -> pa.RecordBatch:
    """Return the runs of duplicate prefixes in each piece, ranked by their minimum position."""
    piece_ids, offsets = tx.spread(pieces["size"].to_numpy())
    data, bounds = tx.to_flat_buffer(pieces["content"])
    prefixes = sliding_window_view(data, seed)[bounds[piece_ids] + offsets]
    prefixes = tx.from_flat_buffer(
        prefixes.ravel(), np.arange(len(prefixes) + 1) * seed
    )
    prefix_ids = prefixes.dictionary_encode().indices.to_numpy()
    min_positions = np.full(prefix_ids.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(
        min_positions, prefix_ids, pieces["position"].to_numpy()[piece_ids] + offsets
    )
    is_duplicate = (
        np.bincount(prefix_ids, pieces["copies"].to_numpy()[piece_ids]) > 1
    )[prefix_ids]
    ranks = min_positions[prefix_ids]

    starts = np.flatnonzero(tx.run_starts(piece_ids, is_duplicate, ranks - offsets))
    lengths = np.diff(starts, append=len(ranks))[is_duplicate[starts]]
    starts = starts[is_duplicate[starts]]
    keys = {
        key: pieces[key].to_numpy()[piece_ids[starts]] for key in ("group", "variant")
    }
    runs = {"offset": offsets[starts], "length": lengths, "rank": ranks[starts]}
    return pa.record_batch(keys | runs)


def _explode_skewed_pieces(
    pieces: DataFrame, skewed_groups: DataFrame, seed: int
) -> DataFrame:
    """Explode pieces in ``skewed_groups`` into one row per prefix, leaving the rest unchanged."""
    is_skewed = F.col("count").isNotNull()
    offset = F.col("offset")
    offsets = F.sequence(F.lit(0), F.when(is_skewed, F.col("size") - 1).otherwise(0))
    prefix = F.substring("content", offset + 1, seed)
    prefix_cols = {"group": F.xxhash64(prefix), "size": F.lit(1), "content": prefix}
    return (
        lookup(pieces, skewed_groups, "group", "left")
        .withColumn("offset", F.explode(offsets))
        .withColumns(
            {
                n: F.when(is_skewed, c).otherwise(F.col(n))
                for n, c in prefix_cols.items()
            }
        )
        .withColumn("position", F.col("position") + offset)
        .drop("count", "offset")
    )


def _rank_pairs(runs: DataFrame, offset: int, stride: int) -> DataFrame:
    """Return runs pairing each position's rank (``head``) with the rank at ``offset`` (``tail``).

    A position is dropped if either rank is unique, because the pair must then be unique too.
    """

    def pair_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pair_runs_at_offset(table, offset) for table in _batch_by_group(batches)
        )

    return (
        runs.withColumn("group", _segment_of("position", stride))
        .repartition("group")
        .sortWithinPartitions("position")
        .mapInArrow(
            pair_runs, "position long, size long, head long, tail long, copies long"
        )
    )


def _pair_runs_at_offset(runs: pa.Table, offset: int) -> pa.RecordBatch:
    """Intersect sorted ``runs`` with a copy shifted by ``offset``, splitting at run boundaries."""
    start, size, rank, copies = (
        runs[n].to_numpy() for n in ("position", "size", "rank", "copies")
    )
    end, shift = start + size, rank - start
    is_run_start = np.append(True, (start[1:] != end[:-1]) | (shift[1:] != shift[:-1]))
    start, shift, copies = (
        start[is_run_start],
        shift[is_run_start],
        copies[is_run_start],
    )
    end = end[np.append(is_run_start[1:], True)]

    boundaries = np.sort(np.concatenate([start, end, start - offset, end - offset]))
    pos, size = boundaries[:-1], np.diff(boundaries)
    head_idx, tail_idx = (
        np.searchsorted(start, pos + delta, "right") - 1 for delta in (0, offset)
    )
    mask = (
        (size > 0)
        & (head_idx >= 0)
        & (pos < end[head_idx])
        & (pos + offset < end[tail_idx])
    )
    columns = [
        pos,
        size,
        pos + shift[head_idx],
        pos + offset + shift[tail_idx],
        copies[head_idx],
    ]
    return pa.record_batch(
        columns, ["position", "size", "head", "tail", "copies"]
    ).filter(mask)


def _pair_ranks(pairs: DataFrame, stride: int, scratch: ScratchSpace) -> DataFrame:
    """Sort the runs of rank ``pairs`` and re-rank the positions that are still tied.

    Both ranks increase by one along a run, so its pairs lie on a *diagonal* with constant
    ``tail - head``. With a diagonal's runs sorted by their first pair, ties occur wherever a run
    overlaps an earlier one. Diagonals are assigned IDs like segments, and a pair's new rank is its
    position on its diagonal. Identical runs are deduplicated first, so the number of runs per
    diagonal is bounded by the number of intervals in a segment, however often a substring occurs.
    """
    diagonal_keys = ["origin", "diagonal"]
    start = F.col("start")
    end = F.col("end")
    runs = pairs.withColumns(
        {
            "origin": _segment_of("head", stride),
            "diagonal": F.col("tail") - F.col("head"),
            "start": F.col("head") % stride,
            "end": F.col("head") % stride + F.col("size"),
        }
    )
    window_spec = Window.partitionBy(*diagonal_keys).orderBy("head", "tail", "size")
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    tie_end = F.when(F.col("copies") > 1, end).otherwise(
        F.least(end, F.zeroifnull(prev_max_end))
    )
    max_tie_end = F.max("tied_to").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    ties = scratch.keep(
        _deduplicate_segments(runs)
        .withColumn("tied_to", tie_end)
        .withColumn("tie", _span(start, max_tie_end))
        .where(F.col("tied_to") > start)
        .groupBy(*diagonal_keys)
        .agg(F.sort_array(F.collect_set("tie")).alias("ties"))
        .withColumns(
            {
                "ties": merge_spans(F.col("ties")),
                "name": F.monotonically_increasing_id(),
            }
        )
    )

    overlap_start = F.greatest(start, "tie.start")
    overlap_end = F.least(end, "tie.end")
    return (
        lookup(
            runs.drop("head", "tail", "size"), disable_broadcast(ties), diagonal_keys
        )
        .withColumn("tie", F.explode_outer("ties"))
        .where(overlap_start < overlap_end)
        .select(
            (F.col("position") + overlap_start - start).alias("position"),
            (overlap_end - overlap_start).alias("size"),
            (F.col("name") * stride + overlap_start).alias("rank"),
            "copies",
        )
    )


def _deduplicate_segments(df: DataFrame) -> DataFrame:
    """Deduplicate on all other columns, taking the minimum ``position`` and summing ``copies``."""
    key_cols = df.drop("position", "copies").columns
    return df.groupBy(*key_cols).agg(
        F.min("position").alias("position"), F.sum("copies").alias("copies")
    )


def _batch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``group`` into tables of bounded ``size``, keeping groups intact."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        starts = np.flatnonzero(tx.run_starts(table["group"].to_numpy()))
        for chunk in tx.portions(
            tx.segment_sums(table["size"].to_numpy(), starts), _POSITIONS_PER_BATCH
        ):
            yield table[starts[chunk.start] : starts[chunk.stop]]
        pending = table[starts[-1] :].to_batches() if len(starts) else []
    if pending:
        yield pa.Table.from_batches(pending)

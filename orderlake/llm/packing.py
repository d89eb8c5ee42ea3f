"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split. The pieces are hash-partitioned into shards of
bounded size. Each shard is packed with best-fit decreasing, then improved by exchanging pieces
between underfull sequences. Sequences that remain underfull are redistributed, so the search
continues across shards. The search uses only lengths; token ids are shuffled once, in the final
join with their placements.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm import texts as tx
from orderlake.llm.bins import best_fit_decreasing, improve_by_exchanges
from orderlake.llm.tables import unpacked
from orderlake.llm.tokenizer import BpeTokenizer
from orderlake.operators.joins import union_by_name, disable_broadcast
from orderlake.workspace import ScratchSpace, measured


@dataclass(frozen=True)
class PackingConfig:
    """Sequence format and search limits for packing.

    Attributes:
        capacity: maximum number of tokens per sequence.
        end_id: id of the token appended to each document.
        shard_pieces: approximate number of pieces per shard, which bounds task memory.
        min_saving: stop when an iteration eliminates at most this fraction of all sequences.
    """

    capacity: int = 2048
    end_id: int = 0
    shard_pieces: int = 1024
    min_saving: float = 1e-4


def split_into_pieces(
    docs: DataFrame, tokenizer: BpeTokenizer, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize each document, append the end token, and split into pieces that fit a sequence.

    The output columns are ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the
    document), ``length`` and ``token_ids`` (little-endian unsigned 32-bit integers). Every piece
    of a document except the last fills a sequence. A null or empty text yields only the end token.
    Duplicate rows are preserved, ids may be null, other columns are ignored, and empty input
    produces empty output.
    """
    get_tokenizer = tokenizer.per_worker(docs.sparkSession)
    capacity = config.capacity

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in tx.blocks(batches):
            data, bounds = tx.to_flat_buffer(get_tokenizer().encode(block["text"]))
            ids = data.view(get_tokenizer().id_type).astype("<u4")
            bounds = bounds // get_tokenizer().id_type.itemsize
            ids = np.insert(ids, bounds[1:], config.end_id)
            doc_lengths = np.diff(bounds) + 1
            doc_indices, piece_indices = tx.spread(-(-doc_lengths // capacity))
            lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * capacity, capacity
            )
            piece_tokens = tx.from_flat_buffer(
                ids, np.append(0, ids.itemsize * lengths.cumsum())
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "token_ids": piece_tokens.cast(pa.binary()),
                }
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, token_ids binary"
    return docs.select("doc_id", "text").mapInArrow(split_batches, schema)


def pack_pieces(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences from 0 without gaps.

    Only ``length`` is read. Every row is placed separately, including duplicates, and pieces of
    equal length are interchangeable. Rows whose length is null, non-positive or over capacity get
    nulls. Existing ``sequence_id`` and ``offset`` columns are replaced, and empty input produces
    empty output.
    """
    row_id = F.monotonically_increasing_id()
    is_underfull = F.col("fill") < config.capacity
    with ScratchSpace(pieces.sparkSession) as scratch:
        indexed, n_pending = scratch.keep_counted(
            pieces.select(row_id.alias("row"), F.struct("*").alias("piece"))
        )
        pending = indexed.selectExpr(
            "row", "bigint(piece.length) AS length", "row AS sequence_id"
        )
        pending = pending.where(F.col("length").between(1, config.capacity))
        placements, n_full, n_underfull = [], 0, n_pending
        for iteration in count():
            n_shards = max(1, n_pending // config.shard_pieces)
            placed, observation = measured(
                _repack_shards(pending, n_shards, iteration, config.capacity),
                sequences=F.count_if(F.col("offset") == 0),
                underfull=F.count_if(is_underfull & (F.col("offset") == 0)),
                waiting=F.count_if(is_underfull),
            )
            placed = scratch.keep(placed)
            metrics = observation.get
            n_saved, n_total = (
                n_underfull - metrics["sequences"],
                n_full + metrics["sequences"],
            )
            if n_shards == 1 or n_saved <= config.min_saving * n_total:
                placements.append(placed)
                break
            placements.append(placed.where(~is_underfull))
            pending, n_underfull, n_pending = (
                placed.where(is_underfull),
                metrics["underfull"],
                metrics["waiting"],
            )
            n_full = n_total - n_underfull
        joined = indexed.join(
            disable_broadcast(union_by_name(placements)), "row", "left"
        )
        return scratch.result(unpacked(joined, "piece", ["sequence_id", "offset"]))


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``token_ids`` and ``pieces``.

    ``pieces`` lists each piece's ``offset``, ``doc_id`` and ``piece``, for masking attention at
    piece boundaries. Sequences are not padded.
    """
    member = F.struct("offset", "doc_id", "piece", "token_ids")
    sequences = placed.dropna(subset=["sequence_id"]).groupBy("sequence_id")
    sequences = sequences.agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(member)).alias("members"),
    )
    ids = F.aggregate("members.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    piece_metadata = F.transform("members", lambda x: x.dropFields("token_ids")).alias(
        "pieces"
    )
    return sequences.select(
        "sequence_id", "n_tokens", ids.alias("token_ids"), piece_metadata
    )


def _repack_shards(
    pieces: DataFrame, n_shards: int, iteration: int, capacity: int
) -> DataFrame:
    """Hash whole sequences into shards and repack each. A sequence's id is its minimum row id."""

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("row")
        row_ids = shard["row"].to_numpy()
        lengths = shard["length"].to_numpy()
        sizes = lengths.tolist()
        current_bins = defaultdict(list)
        for item, sequence_id in enumerate(shard["sequence_id"].to_pylist()):
            current_bins[sequence_id].append(item)
        bins = improve_by_exchanges(
            (
                current_bins.values()
                if iteration
                else best_fit_decreasing(sizes, capacity)
            ),
            sizes,
            capacity,
        )

        items = np.concatenate([sorted(members) for members in bins])
        counts = np.array(list(map(len, bins)))
        prefix_sums = np.append(0, lengths[items].cumsum())
        bin_ends = np.repeat(counts.cumsum(), counts)
        bin_starts = bin_ends - np.repeat(counts, counts)
        return pa.table(
            {
                "row": row_ids[items],
                "length": lengths[items],
                "sequence_id": row_ids[items[bin_starts]],
                "offset": prefix_sums[:-1] - prefix_sums[bin_starts],
                "fill": prefix_sums[bin_ends] - prefix_sums[bin_starts],
            }
        )

    shard_id = F.pmod(
        F.xxhash64("sequence_id", F.lit(iteration)), F.lit(n_shards)
    ).alias("shard")
    sharded = pieces.select("row", "length", "sequence_id", shard_id).groupBy("shard")
    schema = "row long, length long, sequence_id long, offset long, fill long"
    return sharded.applyInArrow(pack_shard, schema)

"""Exchange per-word parameters between an arbitrarily large corpus and model.

Joining a model to the corpus by word would shuffle a row for nearly every rare token in every
pass. Instead, as in blocked alternating least squares, the corpus is split into *blocks* and the
model's symbols into *partitions* (the ``part`` column). A stored *route* lists the symbols that one
block needs from one partition, and their parameters are shuffled as a single packed message.
Nothing is broadcast, and since even the most frequent word is on only one route per block, there
are no hot keys.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import texts as tx
from orderlake.llm.vocabulary import WORD_BLOCK_BYTES, small_arrow_batches
from orderlake.operators.joins import union_by_name
from orderlake.workspace import setting

END_OF_TEXT = b""
REPLY_SCHEMA = "part long, places binary, values binary"

_ROUTE_SCHEMA = "block long, part long, symbols binary, slots binary, rows binary, occurrences binary"
_FIELD_DTYPES = {
    **dict.fromkeys(("slots", "rows", "places", "lengths"), "<i4"),
    **dict.fromkeys(("symbols", "occurrences"), "<i8"),
    **dict.fromkeys(("values", "masses"), "<f8"),
    "singles": "<f4",
}
_TOKENS_PER_ROW = 1 << 19
_WORDS_PER_BATCH = 1 << 16
_ROWS_PER_BATCH = 16

Batches = Iterator[pa.RecordBatch]


def pack_row(**fields) -> pa.RecordBatch:
    """Build a single-row batch with each array stored as binary. Buffers are shared, not copied."""

    def to_column(name: str, value) -> pa.Array:
        if name not in _FIELD_DTYPES:
            return pa.array([value])
        data = np.ascontiguousarray(value, _FIELD_DTYPES[name]).reshape(-1)
        return tx.from_flat_buffer(data, np.array([0, data.nbytes])).cast(pa.binary())

    return pa.record_batch(
        {name: to_column(name, value) for name, value in fields.items()}
    )


def unpack_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Deserialise rows built by :func:`pack_row` into dicts, omitting null fields."""
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        yield {
            name: (
                np.frombuffer(value, _FIELD_DTYPES[name])
                if name in _FIELD_DTYPES
                else value
            )
            for name, value in row.items()
            if value is not None
        }


@contextmanager
def few_rows_at_once(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small Parquet and Arrow batches, as a packed row can take a megabyte.

    By default Parquet would put a hundred rows or more into a page, and its codecs keep off-heap
    buffers of that size. The vectorised reader would copy thousands of rows into a single array.
    """
    with (
        small_arrow_batches(spark),
        setting(spark, "parquet.page.size.row.check.min", "1"),
        setting(spark, "parquet.block.size", str(2 * WORD_BLOCK_BYTES)),
        setting(
            spark, "spark.sql.parquet.columnarReaderBatchSize", str(_ROWS_PER_BATCH)
        ),
    ):
        yield


def map_groups(
    df: DataFrame,
    key: str,
    priority_col: str,
    func: Callable[[Batches], Batches],
    schema: str,
) -> DataFrame:
    """Stream each ``key`` group through ``func``, rows with a non-null ``priority_col`` first."""

    def split_by_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(tx.run_starts(keys)), len(batch)]
            ):
                yield keys[start], batch[start:end]

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Batches:
        for _, group in groupby(split_by_key(batches), itemgetter(0)):
            yield from func(batch for _, batch in group)
        _release_memory()

    ordered = df.repartition(key).sortWithinPartitions(
        key, F.col(priority_col).isNull()
    )
    return ordered.mapInArrow(process_partition, schema)


@dataclass(frozen=True)
class WordBlocks:
    """A corpus that is dictionary-encoded per ``block``. A *slot* is a block-local word id.

    Attributes:
        texts: packed :class:`Sequences` rows, in which each text is terminated by ``END_OF_TEXT``.
        words: each ``slot`` with its ``word`` and its ``occurrences`` in the block.
    """

    texts: DataFrame
    words: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int, persist: Callable) -> WordBlocks:
        """Dictionary-encode the lower-cased words of ``docs`` and store them with ``persist``."""
        chunk_bytes = min(block_bytes, WORD_BLOCK_BYTES)

        def encode_partition(batches: Iterable[pa.RecordBatch]) -> Batches:
            block_id = TaskContext.get().partitionId() << 32
            chunks = []
            buffered_bytes = 0
            for chunk in tx.blocks(batches, limit=chunk_bytes):
                words = tx.split_words(chunk["text"])
                # Copy the ids, since a view would keep the whole batch of texts in memory.
                doc_ids = pa.concat_arrays([chunk["doc_id"]])
                chunks.append((doc_ids, words.bounds, *words.numbered()))
                buffered_bytes += tx.byte_lengths(chunk["text"]).sum() + len(chunk)
                if buffered_bytes >= block_bytes:
                    yield from _block_rows(block_id, chunks)
                    block_id = block_id + 1
                    chunks = []
                    buffered_bytes = 0
            yield from _block_rows(block_id, chunks) if chunks else ()
            _release_memory()

        # Small input splits would make small blocks, each needing its own copy of the parameters.
        total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            -(-total_bytes // block_bytes),
            min(parallelism, 1 + total_bytes // WORD_BLOCK_BYTES),
        )
        schema = f"block long, doc_ids array<{docs.schema['doc_id'].dataType.simpleString()}>, "
        schema += (
            "lengths binary, planes binary, slot long, word binary, occurrences long"
        )
        encoded = persist(
            docs.select("doc_id", "text")
            .coalesce(num_tasks)
            .mapInArrow(encode_partition, schema)
        )
        return cls(
            encoded.dropna(subset=["planes"]).select(
                "block", "doc_ids", "lengths", "planes"
            ),
            encoded.dropna(subset=["word"]).select(
                "block", "slot", "word", "occurrences"
            ),
        )

    def map(
        self,
        routes: DataFrame,
        model: DataFrame,
        func: Callable[[SymbolLookup, Iterator[Sequences]], Batches],
        schema: str,
        single_precision: bool = False,
    ) -> DataFrame:
        """Call ``func`` with each block's parameters and its texts, a few megabytes at a time.

        Args:
            model: one row per model partition (``part``), with its sorted ``symbols`` and their
                ``values``.
            single_precision: send the values as float32, which halves the message size.
        """
        value_col = "singles" if single_precision else "values"

        def build_messages(batches: Batches) -> Batches:
            rows = unpack_rows(batches)
            partition = next(rows)
            values = (
                partition["values"]
                .astype(_FIELD_DTYPES[value_col])
                .reshape(len(partition["symbols"]), -1)
            )
            for route in rows:
                indices = np.searchsorted(partition["symbols"], route.pop("symbols"))
                yield pack_row(
                    **route, places=indices, **{value_col: values.take(indices, axis=0)}
                )

        def process_block(batches: Batches) -> Batches:
            rows, by_partition = unpack_rows(batches), {}
            for row in rows:
                if "part" in row:
                    by_partition.setdefault(row["part"], {}).update(row)
                else:
                    symbol_lookup = SymbolLookup.by(
                        list(by_partition.values()), value_col
                    )
                    _release_memory()
                    yield from func(
                        symbol_lookup, map(Sequences.unpacked, chain([row], rows))
                    )

        partition_inputs = union_by_name(
            [routes["block", "part", "symbols"], model["part", "symbols", "values"]]
        )
        message_schema = f"block long, part long, places binary, {value_col} binary"
        messages = map_groups(
            partition_inputs, "part", "values", build_messages, message_schema
        )
        block_inputs = union_by_name([messages, routes.drop("symbols"), self.texts])
        return map_groups(block_inputs, "block", "part", process_block, schema)


def route_symbols(words: DataFrame, symbol: Column, num_partitions: int) -> DataFrame:
    """Build the routing table for per-block ``words``, each of which maps to a ``symbol``.

    A symbol belongs to partition ``symbol mod num_partitions``. A route holds its distinct
    ``symbols`` and, for each word in ``slots``, its count in ``occurrences`` and its index into
    ``symbols`` in ``rows``.
    """

    def build_routes(batches: Batches) -> Batches:
        table = pa.Table.from_batches(batches)
        block_ids, slots, occurrences, symbols = (
            column.to_numpy() for column in table.columns
        )
        order = np.argsort(symbols % num_partitions)
        for indices in np.split(
            order, np.flatnonzero(tx.run_starts(symbols[order] % num_partitions))[1:]
        ):
            distinct, inverse = np.unique(symbols[indices], return_inverse=True)
            word_fields = {
                "slots": slots[indices],
                "rows": inverse,
                "occurrences": occurrences[indices],
            }
            yield pack_row(
                block=block_ids[0],
                part=distinct[0] % num_partitions,
                symbols=distinct,
                **word_fields,
            )

    word_symbols = words.select("block", "slot", "occurrences", symbol.alias("symbol"))
    return map_groups(word_symbols, "block", "block", build_routes, _ROUTE_SCHEMA)


@dataclass(frozen=True)
class SymbolLookup:
    """The parameter ``values`` of a block's symbols. ``rows`` maps each slot to its row of values."""

    routes: list[dict]
    values: np.ndarray
    rows: np.ndarray

    @classmethod
    def by(cls, messages: list[dict], value_col: str) -> SymbolLookup:
        slot_to_row = np.empty(sum(len(msg["slots"]) for msg in messages), np.int32)
        offset = 0
        for msg in messages:
            slot_to_row[msg["slots"]] = offset + msg["rows"]
            offset += len(msg["places"])
        values = tx.aligned_zeros(
            offset, sum(len(msg[value_col]) for msg in messages) // offset
        )
        np.concatenate([msg.pop(value_col) for msg in messages], out=values.reshape(-1))
        return cls(messages, values, slot_to_row)

    def occurrences(self) -> np.ndarray:
        """Return the occurrence count recorded in the routes for each slot."""
        counts = np.empty(len(self.rows), np.int64)
        for route in self.routes:
            counts[route["slots"]] = route["occurrences"]
        return counts

    def replies(self, values: np.ndarray) -> Batches:
        """Yield messages that send new ``values`` for the same symbols back to their partitions."""
        end_offsets = np.cumsum([len(route["places"]) for route in self.routes])
        for route, route_values in zip(self.routes, np.split(values, end_offsets)):
            yield pack_row(
                part=route["part"], places=route["places"], values=route_values
            )


@dataclass(frozen=True)
class Sequences:
    """A batch of encoded texts from one block. Text ``i`` is ``slots[bounds[i]:bounds[i + 1]]``."""

    doc_ids: list
    slots: np.ndarray
    bounds: np.ndarray

    @classmethod
    def unpacked(cls, row: dict) -> Sequences:
        byte_planes = np.frombuffer(
            zstandard.decompress(row["planes"]), np.uint8
        ).reshape(4, -1)
        slots = np.stack(list(byte_planes), axis=1).view("<i4").ravel()
        return cls(row["doc_ids"], slots, np.append(0, row["lengths"].cumsum()))

    def packed(self) -> dict:
        """Serialise to a row, splitting the slots into byte planes for better compression."""
        byte_planes = zstandard.compress(
            self.slots.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
        )
        lengths = np.diff(self.bounds).astype(_FIELD_DTYPES["lengths"]).tobytes()
        return {"doc_ids": self.doc_ids, "lengths": lengths, "planes": byte_planes}


def _release_memory() -> None:
    """Return freed memory to the OS, as Arrow and libc each retain memory the other cannot reuse."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _block_rows(block_id: int, chunks: list[tuple]) -> Batches:
    """Yield a block's rows from chunks of (doc ids, word offsets, word ids, distinct words).

    Texts of similar length share a row, so that they can be processed in lockstep.
    """
    doc_ids = pa.concat_arrays([chunk[0] for chunk in chunks])
    schema = pa.schema(
        {"block": "int64", "doc_ids": pa.list_(doc_ids.type), "lengths": "binary"}
        | {
            "planes": "binary",
            "slot": "int64",
            "word": "binary",
            "occurrences": "int64",
        }
    )
    dictionaries = [
        pa.array([END_OF_TEXT], pa.large_binary()),
        *(chunk[-1] for chunk in chunks),
    ]
    _release_memory()
    merged = pa.chunked_array(dictionaries).dictionary_encode().combine_chunks()
    _release_memory()
    _, *slots_by_chunk = np.split(
        merged.indices.to_numpy(), np.cumsum(list(map(len, dictionaries)))[:-1]
    )
    words, texts = merged.dictionary, []
    for slots in slots_by_chunk:
        _, offsets, word_ids, _ = chunks.pop(0)
        sequence = np.insert(slots[word_ids], offsets[1:], 0).astype("<i4")
        texts += np.split(sequence, offsets[1:-1] + np.arange(1, len(offsets) - 1))

    lengths = np.array(list(map(len, texts)))
    occurrences = np.zeros(len(words), np.int64)
    order = np.argsort(lengths, kind="stable")
    for doc_indices in (
        order[bucket] for bucket in tx.portions(lengths[order], _TOKENS_PER_ROW)
    ):
        slots = np.concatenate([texts[i] for i in doc_indices])
        np.add.at(occurrences, slots, 1)
        offsets = np.append(0, lengths[doc_indices].cumsum())
        sequences = Sequences(doc_ids.take(doc_indices).to_pylist(), slots, offsets)
        yield pa.RecordBatch.from_pylist(
            [{"block": block_id} | sequences.packed()], schema
        )
    for start in range(0, len(words), _WORDS_PER_BATCH):
        slots = np.arange(start, min(start + _WORDS_PER_BATCH, len(words)))
        columns = {
            "slot": slots,
            "word": words.take(slots),
            "occurrences": occurrences[slots],
        }
        yield tx.sparse_record_batch(schema, len(slots), block=block_id, **columns)

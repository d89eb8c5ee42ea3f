"""BPE encoding with chunk-level deduplication across documents, and decoding.

Texts are split into content-defined chunks with a rolling hash, so a shared passage yields the same
chunks at any offset. Each duplicate chunk is encoded once and its token ids are joined back to the
documents that contain it. A boundary may split a token, so the text around it is then re-encoded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm import texts as tx
from orderlake.llm.tokenizer import BpeTokenizer
from orderlake.operators.joins import lookup, disable_broadcast
from orderlake.workspace import ScratchSpace

CHUNK_BYTES = 512
_HASH_WINDOW_BYTES = 16
_COMPRESSED_BLOCK_BYTES = 1 << 20


def encode_documents(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    decode: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Tokenize each row of ``docs`` into ``doc_id``, ``n_tokens``, ``token_ids`` and reuse metrics.

    ``token_ids`` holds little-endian unsigned 32-bit integers, identical to the result of encoding
    the full text. Null or empty text has no tokens. ``reused_bytes`` counts the bytes whose ids
    came from shared chunks, and ``repaired_bytes`` the bytes re-encoded at chunk boundaries.
    Duplicate rows are preserved, ids may be null, other columns are ignored, and empty input
    produces an empty result.

    Args:
        decode: also return the ``decoded`` text, in the same pass.
        chunk_bytes: approximate mean chunk size. Does not affect the token ids.
    """
    get_tokenizer = tokenizer.per_worker(docs.sparkSession)

    def fingerprint_chunks(texts: pa.Array) -> dict:
        return {
            "chunks": [
                [key for key, _, _ in text_chunks]
                for text_chunks in _content_defined_chunks(texts, chunk_bytes)
            ]
        }

    def extract_shared_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in tx.blocks(batches, "packed", _COMPRESSED_BLOCK_BYTES):
            texts = _decompress_texts(block["packed"])
            shared_keys = set(block["wanted"].flatten().to_numpy(zero_copy_only=False))
            content_by_key = {
                key: text[start:end]
                for text, text_chunks in zip(
                    texts, _content_defined_chunks(pa.array(texts), chunk_bytes)
                )
                for key, start, end in text_chunks
                if key in shared_keys
            }
            columns = [
                pa.array(list(values), pa.binary())
                for values in (content_by_key, content_by_key.values())
            ]
            yield pa.record_batch(columns, ["chunk", "content"])

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = get_tokenizer()
        for block in tx.blocks(batches, "packed", _COMPRESSED_BLOCK_BYTES):
            fields = block["known"].flatten().flatten()
            chunk_cache = dict(
                zip(*(field.to_numpy(zero_copy_only=False) for field in fields))
            )
            texts = _decompress_texts(block["packed"])
            ids, reused_bytes, repaired_bytes = _encode_texts(
                texts, chunk_cache, tokenizer, chunk_bytes
            )
            data, bounds = tx.to_flat_buffer(pa.array(ids, pa.large_binary()))
            flat_ids = data.view(tokenizer.id_type)
            bounds = bounds // tokenizer.id_type.itemsize
            columns = {
                "doc_id": block["doc_id"],
                "n_tokens": np.diff(bounds),
                "token_ids": tx.from_flat_buffer(
                    flat_ids.astype("<u4"), 4 * bounds
                ).cast(pa.binary()),
                "reused_bytes": reused_bytes,
                "repaired_bytes": repaired_bytes,
            }
            if decode:
                id_lists = pa.LargeListArray.from_arrays(bounds, flat_ids)
                columns["decoded"] = tokenizer.decode(id_lists).cast(pa.string())
            yield pa.record_batch(columns)

    # Collisions on this join key are harmless because chunks are identified by content.
    doc_hash = F.xxhash64("doc_id", "text").alias("holder")
    compress_udf = tx.make_text_udf(_compress_texts, "packed binary")
    compressed_docs = docs.select(
        doc_hash, "doc_id", compress_udf("text").packed.alias("packed")
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        chunks = tx.make_text_udf(fingerprint_chunks, "chunks array<binary>")(
            "text"
        ).chunks
        doc_chunks = scratch.keep(
            docs.select(doc_hash, F.explode(chunks).alias("chunk"))
        )
        chunk_counts = doc_chunks.groupBy("chunk").agg(
            F.count("*").alias("uses"), F.min("holder").alias("holder")
        )
        chunks_to_extract = chunk_counts.where(F.col("uses") > 1).groupBy("holder")
        chunks_to_extract = chunks_to_extract.agg(
            F.collect_list("chunk").alias("wanted")
        )
        shared_chunks = lookup(
            compressed_docs, disable_broadcast(chunks_to_extract), "holder"
        ).select("packed", "wanted")
        shared_chunks = shared_chunks.mapInArrow(
            extract_shared_chunks, "chunk binary, content binary"
        ).distinct()
        encode_udf = tx.make_text_udf(
            lambda texts: {"ids": get_tokenizer().encode(texts)}, "ids binary"
        )
        encoded_chunks = scratch.keep(
            shared_chunks.select("chunk", encode_udf("content").ids.alias("ids"))
        )
        encoded_chunks_by_doc = scratch.result(
            lookup(doc_chunks.distinct(), disable_broadcast(encoded_chunks), "chunk")
            .groupBy("holder")
            .agg(F.collect_list(F.struct("chunk", "ids")).alias("known"))
        )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, token_ids binary"
    schema += ", reused_bytes long, repaired_bytes long"
    joined_docs = lookup(
        compressed_docs, disable_broadcast(encoded_chunks_by_doc), "holder", "left"
    ).drop("holder")
    return joined_docs.mapInArrow(encode_batches, schema + ", decoded string" * decode)


def decode_documents(encoded_docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null decodes to an empty string."""

    def decode(token_ids: pa.Array) -> dict:
        data, bounds = tx.to_flat_buffer(token_ids)
        ids = pa.LargeListArray.from_arrays(bounds // 4, data.view("<u4"))
        return {"text": tokenizer.decode(ids)}

    return encoded_docs.withColumn(
        "decoded", tx.make_text_udf(decode, "text string")("token_ids").text
    )


def _compress_texts(texts: pa.Array) -> dict:
    """Compress texts with zstd, which halves shuffle size compared with Spark's own block codec."""
    compressor = zstandard.ZstdCompressor(level=1)
    raw_texts = tx.as_binary(texts).to_numpy(zero_copy_only=False)
    return {"packed": [compressor.compress(text) for text in raw_texts]}


def _decompress_texts(compressed: pa.Array) -> list[bytes]:
    return list(
        map(
            zstandard.ZstdDecompressor().decompress,
            compressed.to_numpy(zero_copy_only=False),
        )
    )


def _content_defined_chunks(
    texts: pa.Array, mean_size: int
) -> list[list[tuple[bytes, int, int]]]:
    """Split each text into chunks and return their (fingerprint, start, end) tuples.

    A chunk ends where the hash of the last 16 bytes is below a threshold. Cut points are skipped if
    they split a UTF-8 character or are too close to the previous candidate or an end of the text.
    """
    data, bounds = tx.to_flat_buffer(texts)
    grams = tx.byte_grams(data)
    min_size = max(_HASH_WINDOW_BYTES, mean_size // 8)
    rolling_hashes = (grams[:-8] * tx.GOLDEN_RATIO_64 + grams[8:]) * tx.GOLDEN_RATIO_64
    cuts = (
        np.flatnonzero(rolling_hashes[:-8] < np.uint64((1 << 64) // mean_size))
        + _HASH_WINDOW_BYTES
    )
    cuts = cuts[data[cuts] & 0xC0 != 0x80]
    text_indices = np.searchsorted(bounds, cuts, "right") - 1
    is_interior = (cuts - bounds[text_indices] >= min_size) & (
        bounds[text_indices + 1] - cuts >= min_size
    )
    cuts = cuts[is_interior]
    chunk_bounds = np.union1d(cuts[np.diff(cuts, prepend=0) >= min_size], bounds)
    first_chunk_indices = np.searchsorted(chunk_bounds, bounds).tolist()
    view, chunk_bounds = memoryview(data), chunk_bounds.tolist()
    return [
        [
            (
                xxhash.xxh3_128_digest(view[start:end]),
                start - chunk_bounds[first],
                end - chunk_bounds[first],
            )
            for start, end in pairwise(chunk_bounds[first : last + 1])
        ]
        for first, last in pairwise(first_chunk_indices)
    ]


def _encode_texts(
    texts: list[bytes],
    chunk_cache: dict[bytes, bytes],
    tokenizer: BpeTokenizer,
    chunk_bytes: int,
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Encode texts using ``chunk_cache``. Return ids, reused bytes and repaired bytes per text."""
    segments_by_text, uncached_segments = [], []
    reused_bytes, repaired_bytes = np.zeros((2, len(texts)), np.int64)
    for row, (text, chunks) in enumerate(
        zip(texts, _content_defined_chunks(pa.array(texts), chunk_bytes))
    ):
        segments, offset = [], 0
        cached_chunks = [chunk for chunk in chunks if chunk[0] in chunk_cache]
        for key, start, end in [*cached_chunks, (None, len(text), 0)]:
            if start > offset:
                uncached_segments.append(text[offset:start])
                segments.append((start, None))
            if key:
                segments.append((end, chunk_cache[key]))
                reused_bytes[row] += end - start
                offset = end
        segments_by_text.append(segments)
    new_ids = iter(
        tokenizer.encode(pa.array(uncached_segments, pa.binary())).to_numpy(
            zero_copy_only=False
        )
    )
    segments_by_text = [
        [(end, next(new_ids) if ids is None else ids) for end, ids in segments]
        for segments in segments_by_text
    ]

    ids = [segments[0][1] if segments else b"" for segments in segments_by_text]
    rows_to_merge = [
        row for row, segments in enumerate(segments_by_text) if len(segments) > 1
    ]
    data, bounds = tx.to_flat_buffer(
        pa.array([texts[row] for row in rows_to_merge], pa.binary())
    )
    cuts = tokenizer.pre_tokenizer.cuts(data, bounds)
    for row, (first, last) in zip(
        rows_to_merge, pairwise(np.searchsorted(cuts, bounds))
    ):
        pre_token_bounds = cuts[first : last + 1] - cuts[first]
        ids[row], repaired_bytes[row] = _merge_chunk_tokens(
            texts[row], segments_by_text[row], pre_token_bounds, tokenizer
        )
    return ids, reused_bytes, repaired_bytes


def _merge_chunk_tokens(
    text: bytes,
    segments: list[tuple[int, bytes]],
    pre_token_bounds: np.ndarray,
    tokenizer: BpeTokenizer,
) -> tuple[bytes, int]:
    """Merge (end offset, ids) segments. Return the ids of ``text`` and the re-encoded byte count.

    A window of whole pre-tokens around each boundary is re-encoded and doubled until its edges
    match both segments, which shows that no token outside it is affected. Boundaries within one
    pre-token share a window, so the cost stays linear regardless of pre-token length.
    """
    merged_end = segments[0][0]
    ids = bytearray(segments[0][1])
    id_size = tokenizer.id_type.itemsize
    repaired_bytes = 0
    for (boundary, _), (end, next_ids) in pairwise(segments):
        left, right = np.searchsorted(
            pre_token_bounds, [merged_end - 1, boundary + 1]
        ).tolist()
        if pre_token_bounds[right] > end:
            continue
        radius = 2
        while True:
            start = int(pre_token_bounds[max(left - radius, 0)])
            stop = int(
                pre_token_bounds[min(right + radius - 1, len(pre_token_bounds) - 1)]
            )
            stop = stop if stop < end - 1 else end
            windows = [text[start:merged_end], text[boundary:stop], text[start:stop]]
            tail_ids, head_ids, window_ids = tokenizer.encode_whole(windows)
            repaired_bytes += stop - start
            matches_left = ids.endswith(tail_ids) and window_ids.startswith(
                tail_ids[:id_size]
            )
            matches_right = next_ids.startswith(head_ids) and window_ids.endswith(
                head_ids[-id_size:]
            )
            if (matches_left or start == 0) and (matches_right or stop == end):
                break
            radius *= 2
        ids[len(ids) - len(tail_ids) :] = window_ids + next_ids[len(head_ids) :]
        merged_end = end
    return bytes(ids), repaired_bytes

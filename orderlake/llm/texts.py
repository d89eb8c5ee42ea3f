"""Vectorized text operations that run within a task on blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 4096
SPACE = 0x20
WHITE_SPACE = b" \t\n\x0b\x0c\r"
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
CACHE_LINE_BYTES = 64


def make_translation_table(separators: bytes, lower: bool) -> bytes:
    """Build a byte table that maps ``separators`` to spaces and optionally lowercases ASCII."""
    table = bytes(range(256)).lower() if lower else bytes(range(256))
    return bytes(SPACE if byte in separators else table[byte] for byte in range(256))


PRESERVE_CASE = make_translation_table(WHITE_SPACE, lower=False)
LOWER_CASE = make_translation_table(WHITE_SPACE, lower=True)


@dataclass(frozen=True)
class Words:
    """Flattened words of a batch of texts. Text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """Index of the source text for each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return ``(indices, dictionary)``."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def as_binary(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Cast ``texts`` to UTF-8 bytes, replacing nulls with empty values."""
    combined = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return pc.fill_null(combined.cast(pa.large_binary()), b"")


def to_flat_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their ``len(texts) + 1`` boundary offsets."""
    binary = as_binary(texts)
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_flat_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``data`` between consecutive byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def padded(texts: pa.Array, padding: bytes) -> pa.Array:
    """Add ``padding`` to both ends of each text."""
    pad, separator = (pa.scalar(value, pa.large_binary()) for value in (padding, b""))
    return pc.binary_join_element_wise(pad, as_binary(texts), pad, separator)


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def split_words(texts: pa.Array, table: bytes = LOWER_CASE) -> Words:
    """Apply the translation ``table`` to ``texts`` and split them into words on runs of spaces."""
    data, bounds = to_flat_buffer(padded(texts, b" "))
    data = translate_bytes(data, table)
    in_word = data != SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    words_and_gaps = from_flat_buffer(data, np.append(edges, len(data)))
    values = words_and_gaps.take(np.arange(0, len(edges), 2))
    return Words(values, np.searchsorted(edges[::2], bounds))


def count_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(as_binary(texts), b"\n")
    values = lines.flatten()
    nonblank = pc.match_substring_regex(values, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )
    row_ids = pc.list_parent_indices(lines).to_numpy()[nonblank]
    line_ids = values.dictionary_encode().indices.to_numpy()[nonblank]
    total = np.bincount(row_ids, minlength=len(texts))
    return total, total - np.bincount(
        pair_counts(row_ids, line_ids)[0], minlength=len(texts)
    )


def byte_counts(
    data: np.ndarray, bounds: np.ndarray, byte_values: Iterable[int]
) -> np.ndarray:
    """Count the bytes in each text that are in ``byte_values``."""
    table = np.isin(np.arange(256), list(byte_values)).tobytes()
    return np.diff(
        np.searchsorted(np.flatnonzero(translate_bytes(data, table).view(bool)), bounds)
    )


def byte_grams(data: np.ndarray, dtype: type = np.uint64) -> np.ndarray:
    """Return the byte n-gram at each offset of ``data`` as an integer, zero-padded at the end."""
    padded_data = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded_data, strides=(1,))


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer, so every output bit depends on all input bits."""
    for shift in (32, 29):
        values = (values ^ (values >> np.uint64(shift))) * GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(32))


def aligned_zeros(n_rows: int, n_cols: int) -> np.ndarray:
    """Allocate a cache-aligned zero matrix to minimize the cache lines read per random row."""
    buffer = np.zeros(n_rows * n_cols + CACHE_LINE_BYTES)
    offset = -buffer.ctypes.data % CACHE_LINE_BYTES // buffer.itemsize
    return buffer[offset : offset + n_rows * n_cols].reshape(n_rows, n_cols)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row where any of ``columns`` changes value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def pair_counts(row_ids: np.ndarray, value_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (row ID, value ID) pairs and their counts."""
    keys = np.sort(row_ids.astype(np.int64) << 32 | value_ids)
    starts = np.flatnonzero(run_starts(keys))
    return (
        keys[starts] >> 32,
        keys[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(keys)),
    )


def spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group ``sizes`` into each element's group index and offset within that group."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - (np.cumsum(sizes) - sizes)[group_ids]


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` between consecutive ``bounds``."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def lists(row_ids: np.ndarray, length: int, /, **fields) -> pa.Array:
    """Group ``fields`` into ``length`` lists of structs. Inputs must be sorted by ``row_ids``."""
    offsets = np.searchsorted(row_ids, np.arange(length + 1)).astype(np.int32)
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, records)


def sparse_record_batch(schema: pa.Schema, length: int, /, **columns) -> pa.RecordBatch:
    """Build ``length`` rows from arrays or integer constants, filling missing columns with null."""

    def build_column(field: pa.Field) -> pa.Array:
        values = columns.get(field.name)
        if values is None:
            return pa.nulls(length, field.type)
        values = np.full(length, values) if isinstance(values, int) else values
        return pa.array(values).cast(field.type)

    return pa.record_batch(list(map(build_column, schema)), schema.names)


def portions(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose ``sizes`` total at most ``limit`` plus one item."""
    offsets = np.cumsum(sizes) - sizes
    starts = np.flatnonzero(
        run_starts(offsets // limit, np.arange(len(sizes)) // BLOCK_ROWS)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)


def blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices containing about ``limit`` bytes of ``column`` each."""
    for batch in batches:
        for row_slice in portions(byte_lengths(batch[column]), limit):
            yield batch[row_slice]


def make_text_udf(
    kernel: Callable[[pa.Array], dict], fields: str, limit: int = BLOCK_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that maps each text to a struct with the DDL schema ``fields``.

    ``kernel`` receives texts in blocks of about ``limit`` bytes and returns one array per field.
    The input column may also be a struct with a ``text`` field and additional arguments.
    """
    schema = DataType.fromDDL(fields)
    arrow_type = to_arrow_type(schema)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes = byte_lengths(
                texts.field("text") if pa.types.is_struct(texts.type) else texts
            )
            for row_slice in portions(sizes, limit):
                result = kernel(texts[row_slice])
                columns = [
                    pa.array(result[field.name]).cast(field.type)
                    for field in arrow_type
                ]
                yield pa.StructArray.from_arrays(columns, fields=list(arrow_type))

    return F.arrow_udf(apply, schema)

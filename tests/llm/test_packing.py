"""Check that sequence packing includes every token exactly once and reaches a local optimum."""

from __future__ import annotations

import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations, permutations

from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from orderlake.llm import queries
from orderlake.llm.bins import best_fit_decreasing, improve_by_exchanges
from orderlake.llm.packing import (
    PackingConfig,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from tests.comparing import assert_rows
from tests.llm.corpora import documents, edge_case_rows, generate_text, read_stored_rows
from tests.llm.test_tokens import WORDS, reference_token_ids, tokenizer


def pieces_of(rows: list[tuple], capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        token_ids = [*reference_token_ids(WORDS, text), 0]
        for piece, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return pieces


def validate_sequence_lengths(packed_rows: list, capacity: int) -> list[int]:
    """Assert that pieces are contiguous and fit ``capacity``; return each sequence's length."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@examples(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=25), st.booleans())
def test_local_search_stops_when_no_exchange_increases_squared_load(sizes, one_per_bin):
    initial_bins = (
        [[item] for item in range(len(sizes))]
        if one_per_bin
        else best_fit_decreasing(sizes, 30)
    )
    bins = improve_by_exchanges(initial_bins, sizes, 30)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert len(bins) <= len(initial_bins)
    sizes_by_bin = [[sizes[item] for item in items] for items in bins]
    assert all(0 < sum(item_sizes) <= 30 for item_sizes in sizes_by_bin)
    for target, source in permutations(sizes_by_bin, 2):
        for n_removed, n_added in ((0, 1), (1, 1), (1, 2), (2, 1)):
            for removed in combinations(target, n_removed):
                for added in combinations(source, n_added):
                    new_load = sum(target) - sum(removed) + sum(added)
                    assert not max(sum(target), sum(source)) < new_load <= 30


def test_exchanges_use_fewer_bins_than_best_fit_decreasing():
    assert len(best_fit_decreasing([5, 4, 4, 3, 2, 2], 10)) == 3
    assert (
        len(
            improve_by_exchanges(
                best_fit_decreasing([5, 4, 4, 3, 2, 2], 10), [5, 4, 4, 3, 2, 2], 10
            )
        )
        == 2
    )

    rng, sizes = random.Random(3), []
    for _ in range(200):
        first_size = rng.randint(380, 490)
        second_size = rng.randint(250, 255)
        sizes += [first_size, second_size, 1000 - first_size - second_size]
    assert len(best_fit_decreasing(sizes, 1000)) > 225
    assert (
        len(improve_by_exchanges(best_fit_decreasing(sizes, 1000), sizes, 1000)) <= 212
    )


def test_local_search_continues_across_shards(spark):
    rng = random.Random(4)
    lengths = [rng.randint(1, 70) for _ in range(4000)]
    pieces_df = spark.createDataFrame([(length,) for length in lengths], "length int")
    packed_rows = pack_pieces(
        pieces_df, PackingConfig(capacity=100, shard_pieces=50)
    ).collect()
    assert Counter(row.length for row in packed_rows) == Counter(lengths)
    # Packing the 80 shards independently would waste about half a sequence per shard.
    assert len(validate_sequence_lengths(packed_rows, 100)) <= sum(lengths) / 100 + 8


def test_sequences_contain_every_document_token_exactly_once(spark):
    rows = [
        *((n, generate_text(n, n)) for n in range(60)),
        (60, "a " * 63),
        (61, "a " * 64),
        *edge_case_rows(),
    ]
    config = PackingConfig(capacity=64)
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, rows), tokenizer(WORDS), config), config
    )
    expected = pieces_of(rows, 64)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    validate_sequence_lengths(packed_df.collect(), 64)

    unpacked = []
    for sequence in assemble_sequences(packed_df).collect():
        ends = [entry.offset for entry in sequence.pieces[1:]] + [sequence.n_tokens]
        assert len(sequence.token_ids) == 4 * sequence.n_tokens
        for entry, end in zip(sequence.pieces, ends):
            unpacked.append(
                (
                    entry.doc_id,
                    entry.piece,
                    sequence.token_ids[4 * entry.offset : 4 * end],
                )
            )
    assert Counter(unpacked) == Counter(
        (n, piece, ids) for n, piece, _, _, ids in expected
    )


def test_invalid_lengths_are_unassigned_and_conflicting_columns_are_replaced(spark):
    rows = [(length, "own", "old") for length in (None, 0, 11, 10, 10)]
    pieces_df = spark.createDataFrame(rows, "length int, row string, OFFSET string")
    packed_df = pack_pieces(pieces_df, PackingConfig(capacity=10))
    assert packed_df.columns == ["length", "row", "sequence_id", "offset"]
    expected = [(length, "own", 0 if length == 10 else None) for length, _, _ in rows]
    assert_rows(packed_df.drop("sequence_id"), expected)
    assert packed_df.select("sequence_id").dropna().distinct().count() == 2
    assert (
        pack_pieces(split_into_pieces(documents(spark, []), tokenizer(WORDS))).collect()
        == []
    )


def test_packed_sequences_query_uses_minimum_number_of_sequences(spark, medium):
    packed_df = queries.packed_sequences(spark, medium)
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in pieces_of(read_stored_rows(medium), 2048)
    ]
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    sequence_lengths = validate_sequence_lengths(packed_df.collect(), 2048)
    assert len(sequence_lengths) == -(-sum(sequence_lengths) // 2048)

"""Test that prefix doubling removes exactly the same bytes as brute-force window counting."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from orderlake.llm import queries, substrings
from orderlake.llm.anchors import anchored_runs
from orderlake.llm.substrings import PrefixDoublingConfig, remove_repeats, strip_repeats
from orderlake.sources import files
from orderlake.workspace import ScratchSpace
from tests.comparing import assert_rows
from tests.llm import brute
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    read_stored_rows,
)


def assert_matches_brute_force(spark, rows, config: PrefixDoublingConfig) -> None:
    results = remove_repeats(documents(spark, rows), config).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.remaining))
        for r in results
    ]
    expected = brute.remove_repeated_spans(rows, config.length)
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_handles_passages_near_window_length_and_edge_cases(spark):
    ascii_text = generate_text(1, 2000).encode("ascii", "ignore").decode()
    exact = ascii_text[:200]
    short = ascii_text[300:499]
    long = ascii_text[1000:4000]
    texts = [
        f"1{exact}1",
        f"2{exact}2{short}2",
        f"3{short}3",
        f"4{long}4{generate_text(2, 50)}",
        f"5{long[700:1500]}5{long[1490:1900]}",
        "6" + ascii_text[5000:5100] * 3,
        "7" + ascii_text[6000:6150],
        ascii_text[6150:6300] + "8",
        "9" + ascii_text[6000:6300] + "9",
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *edge_case_rows()], PrefixDoublingConfig()
    )


@pytest.mark.parametrize("crowd", [2, 20_000])
def test_handles_two_letter_alphabet_with_rank_ties_across_rounds(spark, crowd):
    rng = random.Random(crowd)
    texts = [
        "".join(rng.choices("aé", [5, 1], k=rng.randint(0, 300))) for _ in range(40)
    ]
    config = PrefixDoublingConfig(length=37, seed=8, segment_windows=16, crowd=crowd)
    assert_matches_brute_force(spark, list(enumerate(texts)), config)


def test_strip_repeats_respects_utf8_boundaries_and_drops_emptied_rows(spark):
    shared = generate_text(1, 60)
    duplicate = generate_text(2, 60)
    # In UTF-8, the characters after the shared text have the same first byte, and those before it the same last byte.
    rows = [
        (1, f"one ©{shared}é two"),
        (2, f"three é{shared}è four"),
        (3, duplicate),
        (3, duplicate),
    ]
    unchanged_rows = [(4, None), (5, ""), (None, generate_text(3, 60))]
    docs_df = documents(spark, rows + unchanged_rows)
    stripped_df = strip_repeats(docs_df)
    stripped_rows = [(1, "one  two"), (2, "three  four")]
    assert_rows(stripped_df.select("doc_id", "text"), stripped_rows + unchanged_rows)
    assert_columns_preserved(stripped_df, docs_df)


def test_strips_thousands_of_spans_in_one_pass(spark):
    text = generate_text(1, 35).join(brute.sha256(bytes(n))[:20] for n in range(4000))
    ((_, _, spans, remaining),) = brute.remove_repeated_spans([(1, text)], 200)
    assert len(spans) == 3999
    assert (
        strip_repeats(documents(spark, [(1, text)])).first().text.encode() == remaining
    )


def test_only_final_ranks_determine_removed_spans(spark, monkeypatch):
    original_pair_ranks = substrings._pair_ranks
    monkeypatch.setattr(
        substrings, "_pair_ranks", lambda *args: original_pair_ranks(*args).limit(0)
    )
    duplicates_df = documents(
        spark, [(1, generate_text(1, 60)), (2, generate_text(1, 60))]
    )
    assert_rows(
        remove_repeats(duplicates_df, PrefixDoublingConfig(seed=100))[
            "doc_id", "spans"
        ],
        [(1, []), (2, [])],
    )


def test_pair_ranks_are_equal_iff_pairs_are_equal(spark):
    rng, stride, runs = random.Random(3), 100, []
    # Use positions as large as those in a job with half a million partitions.
    for position in range(1 << 62, (1 << 62) + 6000, 20):
        head = stride * rng.randrange(3) + rng.randrange(80)
        tail, copies = head + rng.randrange(-9, 9), rng.choice([1] * 9 + [2])
        runs.append((position, rng.randint(1, 15), head, tail, copies))
    pairs = {
        position + offset: ((head + offset, tail + offset), copies)
        for position, size, head, tail, copies in runs
        for offset in range(size)
    }
    pair_counts = Counter(
        pair for pair, copies in pairs.values() for _ in range(copies)
    )

    runs_df = spark.createDataFrame(
        runs, ["position", "size", "head", "tail", "copies"]
    )
    with ScratchSpace(spark) as scratch:
        ranked_runs = substrings._pair_ranks(runs_df, stride, scratch).collect()
    ranks = [
        (run.position + offset, run.rank + offset)
        for run in ranked_runs
        for offset in range(run.size)
    ]
    assert sorted(pos for pos, _ in ranks) == [
        pos for pos in pairs if pair_counts[pairs[pos][0]] > 1
    ]
    pair_ranks = {(pairs[pos][0], rank) for pos, rank in ranks}
    assert (
        len(pair_ranks)
        == len({pair for pair, _ in pair_ranks})
        == len({rank for _, rank in pair_ranks})
    )


@examples(deadline=None)
@given(st.lists(st.text("ab", max_size=60), max_size=5))
def test_each_window_has_one_anchor_shared_by_equal_windows(texts):
    anchors, covered = {}, []
    for text_index, start, size, anchor in zip(
        *anchored_runs(pa.array(texts, pa.string()), 12, 8)
    ):
        for pos in range(start, start + size):
            covered.append((text_index, pos))
            assert (
                anchors.setdefault(texts[text_index][pos : pos + 12], anchor) == anchor
            )
    assert covered == [
        (i, pos) for i, text in enumerate(texts) for pos in range(len(text) - 11)
    ]


def test_empty_input_returns_no_spans(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_rejects_seed_that_does_not_fit_window():
    with pytest.raises(ValueError, match="seed"):
        PrefixDoublingConfig(length=32)


def test_query_matches_brute_force(spark, small):
    expected = [
        (doc_id, size, size - len(remaining), len(spans), brute.sha256(remaining))
        for doc_id, size, spans, remaining in brute.remove_repeated_spans(
            read_stored_rows(small), 200
        )
    ]
    assert any(removed for _, _, removed, _, _ in expected)
    assert_rows(queries.repeated_substrings(spark, small), expected)


def test_intermediate_tables_are_aggregated_in_small_splits(spark, monkeypatch):
    monkeypatch.setattr(files, "SPLIT_BYTES", 2048)
    original_seed_ranks = substrings._seed_ranks
    splits_per_file = []

    def count_splits(segments_df, *args):
        splits_per_file.append(
            segments_df.rdd.getNumPartitions() / len(segments_df.inputFiles())
        )
        return original_seed_ranks(segments_df, *args)

    monkeypatch.setattr(substrings, "_seed_ranks", count_splits)
    rows = [(n, f"{n} {generate_text(n // 2, 1500)}") for n in range(6)]
    assert_matches_brute_force(spark, rows, PrefixDoublingConfig(seed=100))
    assert splits_per_file[0] > 2

"""Check positional index search against a brute-force scan of every n-gram."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark import Broadcast

from orderlake.llm import decontamination, queries
from orderlake.llm.decontamination import (
    PhraseSearch,
    measure_contamination,
    drop_contaminated,
    build_positional_index,
    search_index,
)
from orderlake.llm.postings import NO_TERM, Postings, merge_spans_by_kind
from orderlake.workspace import materialize
from tests.comparing import assert_rows
from tests.llm import brute
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    read_stored_rows,
    words,
)


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def find_overlaps(spark, rows, items, search=PhraseSearch()):
    result_df = measure_contamination(
        documents(spark, rows), benchmark(spark, items), search
    )
    return result_df.select("doc_id", "n_words", "n_hit", "items")


@pytest.mark.parametrize("block_bytes", [200, 4 << 20])
def test_overlaps_match_brute_force_for_any_block_size(spark, block_bytes):
    tokens = words(1, 30)
    items = [(10, " ".join(tokens)), *[(9, " ".join(tokens[5:20]))] * 2, (11, "One")]
    items += [
        (None, generate_text(2, 12)),
        (12, None),
        (13, "?!"),
        (14, "la " * 12),
        (15, generate_text(3, 12)),
    ]
    texts = [
        "Before, " + "--".join(tokens[3:17]).replace("k", "K") + ". After",
        " ".join(tokens[:9]),
        " ".join(tokens[9:18]),
        " ".join(tokens[:10] + ["gap"] + tokens[20:]),
        generate_text(2, 12),
        "la " * 9 + "di " + "la " * 40,
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    overlaps_df = find_overlaps(
        spark, rows, items, PhraseSearch(block_bytes=block_bytes)
    )
    assert_rows(overlaps_df, brute.contamination(rows, items))


def test_frequent_terms_across_shards_match_brute_force(spark):
    rng = random.Random(2)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randint(0, 40)))) for n in range(80)]
    items = [(n, " ".join(rng.choices("abc", k=rng.randint(3, 7)))) for n in range(8)]
    index_df = materialize(
        build_positional_index(documents(spark, rows), shard_bytes=300)
    )
    assert index_df.select("shard").distinct().count() > 5
    hit_positions = {doc_id: set() for doc_id, _ in rows}
    for hit in search_index(
        index_df, benchmark(spark, items), PhraseSearch(window=4)
    ).collect():
        assert hit.exact
        hit_positions[hit.doc_key.doc_id].update(range(hit.start, hit.end))
    expected = {
        doc_id: count for doc_id, _, count, _ in brute.contamination(rows, items, 4)
    }
    assert {
        doc_id: len(positions) for doc_id, positions in hit_positions.items()
    } == expected


def test_proximity_search_matches_ordered_terms_within_slop(spark):
    rng, phrase = random.Random(4), tuple("abca")
    rows = [
        (n, " ".join(rng.choices("abcxy", k=rng.randint(0, 14)))) for n in range(400)
    ]

    def has_match(text: str) -> bool:
        tokens = text.split()
        return any(
            phrase in combinations(tokens[pos : pos + 6], 4)
            for pos in range(len(tokens))
        )

    items_df = benchmark(spark, [(1, " ".join(phrase))])
    result_df = measure_contamination(
        documents(spark, rows), items_df, PhraseSearch(slop=2)
    )
    assert_rows(
        result_df.select("doc_id", "contaminated"),
        [(n, has_match(text)) for n, text in rows],
    )
    assert result_df.where("exists(passages, one -> NOT one.exact)").count() > 5


@examples(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), max_size=25),
    st.lists(
        st.lists(st.integers(0, 3), min_size=1, max_size=4), min_size=1, max_size=3
    ),
    st.integers(0, 3),
)
def test_matches_are_minimal_spans_containing_a_phrase(tokens, phrases, slop):
    def span_contains(phrase: list[int], start: int, end: int) -> bool:
        return tuple(phrase) in combinations(tokens[start:end], len(phrase))

    expected = {
        (phrase_id, start, end)
        for phrase_id, phrase in enumerate(phrases)
        for start in range(len(tokens))
        for end in range(start + 1, min(start + len(phrase) + slop, len(tokens)) + 1)
        if span_contains(phrase, start, end)
        and not (
            span_contains(phrase, start + 1, end)
            or span_contains(phrase, start, end - 1)
        )
    }
    padded_phrases = np.array(
        [phrase + [NO_TERM] * (4 - len(phrase)) for phrase in phrases]
    )
    postings = Postings(np.array(tokens, int), np.arange(len(tokens)), 4)
    assert set(zip(*postings.occurrences(padded_phrases, slop))) == expected


def test_merges_only_overlapping_spans_of_the_same_kind():
    spans = np.array([(1, 4, 6), (0, 0, 9), (0, 2, 3), (1, 5, 8), (0, 9, 10)])
    assert list(zip(*merge_spans_by_kind(*spans.T))) == [
        (0, 0, 9),
        (0, 9, 10),
        (1, 4, 8),
    ]


def test_counts_near_and_exact_matches_separately(spark):
    first, second = words(1, 10), words(2, 10)
    items = [(None, " ".join(first)), (2, " ".join(second))]
    texts = [
        first + second[:5] + ["x", "y"] + second[5:],
        second[:5] + ["x"] * 3 + second[5:],
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    result_df = measure_contamination(
        docs_df, benchmark(spark, items), PhraseSearch(slop=2)
    )
    counts_df = result_df[
        "doc_id", "n_hit", "n_items", "items", "n_near_hit", "n_near_items"
    ]
    assert_rows(counts_df, [(0, 10, 1, [], 12, 1), (1, 0, 0, [], 0, 0)])


def test_broadcasts_one_bounded_benchmark_block_at_a_time(spark, monkeypatch):
    events = []
    search = decontamination._search
    destroy = Broadcast.destroy

    def search_spy(index, items, *args):
        assert sum(map(len, items["text"].to_pylist())) < 1000 + 150
        events.append("fetched")
        return search(index, items, *args)

    monkeypatch.setattr(decontamination, "_search", search_spy)
    monkeypatch.setattr(
        Broadcast, "destroy", lambda bc: events.append("released") or destroy(bc)
    )
    rows = [(n, generate_text(n, 12)) for n in range(30)]
    overlaps_df = find_overlaps(spark, rows, rows, PhraseSearch(block_bytes=1000))
    assert_rows(overlaps_df, brute.contamination(rows, rows))
    assert len(events) >= 6 and events == ["fetched", "released"] * (len(events) // 2)


def test_drop_contaminated_keeps_clean_rows_and_input_columns(spark):
    contaminated_rows = [
        (1, generate_text(1, 30)),
        (1, generate_text(1, 30)),
        (None, generate_text(1, 10)),
    ]
    clean_rows = [
        (1, generate_text(1, 9)),
        (2, None),
        (2, None),
        (None, generate_text(2, 30)),
    ]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, generate_text(1, 15))]))
    assert_rows(clean_df.select("doc_id", "text"), clean_rows)
    assert_columns_preserved(clean_df, docs_df)


def test_handles_empty_tables_and_texts_without_words(spark):
    assert find_overlaps(spark, [], [(1, "a b")]).collect() == []
    assert_rows(find_overlaps(spark, [(1, "a b")], []), [(1, 2, 0, [])])
    assert_rows(find_overlaps(spark, [(1, None)], [(1, "")]), [(1, 0, 0, [])])


def test_benchmark_overlaps_query_matches_brute_force(spark, medium):
    reference = brute.contamination(
        read_stored_rows(medium), read_stored_rows(medium, "benchmark", "item_id")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(items),
            brute.sha256(",".join(items).encode()),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, items in reference
    ]
    assert any(row[-1] for row in expected)
    overlaps_df = queries.benchmark_overlaps(spark, medium)
    assert_rows(overlaps_df.drop("n_near_hit", "n_near_items"), expected)

"""Check MinHash near-duplicate clusters against exact all-pairs Jaccard similarity."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from orderlake.llm import minhash as near_dedup
from orderlake.llm import queries
from orderlake.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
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


def make_near_duplicate_texts() -> list[str]:
    """Generate variants near the similarity threshold and a transitive chain with disjoint ends."""
    rng, texts = random.Random(1), []
    for seed in range(4):
        for _ in range(25):
            edited = words(seed, 120)
            for _ in range(rng.randint(0, 4)):
                edited[rng.randrange(len(edited))] = f"edit{rng.random()}"
            texts.append(" ".join(edited))
    tokens = words(10, 400)
    texts += [" ".join(tokens[start : start + 100]) for start in range(0, 300, 10)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_size", [4, 128])
def test_clusters_match_brute_force_for_any_block_size(spark, block_size):
    rows = [*enumerate(make_near_duplicate_texts()), *edge_case_rows()]
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), MinHashConfig(block_size=block_size)
    )
    assert_rows(clusters_df, brute.near_duplicate_classes(rows))


def make_templated_pages(count: int, n_body_words: int) -> list[tuple]:
    """Generate 200-word pages that share a template, plus an edited copy of every tenth page."""
    template = generate_text(0, 200 - n_body_words)
    pages = [
        (n, f"{template} {generate_text(n, n_body_words)}") for n in range(1, count + 1)
    ]
    return pages + [(-n, f"{text} edited") for n, text in pages[::10]]


@pytest.mark.parametrize(("count", "own_words"), [(300, 50), (600, 35)])
def test_comparisons_scale_linearly_on_templated_pages(
    spark, monkeypatch, count, own_words
):
    candidate_counts = []
    original_colliding = near_dedup._colliding

    def colliding_spy(members_df, config):
        assert "text" not in members_df.columns
        candidate_counts.append(members_df.count())
        return original_colliding(members_df, config)

    monkeypatch.setattr(near_dedup, "_colliding", colliding_spy)
    rows = make_templated_pages(count, own_words)
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), MinHashConfig(block_size=8)
    )
    assert_rows(clusters_df, brute.near_duplicate_classes(rows))
    # A blockwise all-pairs comparison would replicate each page count / 8 times.
    assert sum(candidate_counts) <= 3 * len(rows)


def test_template_only_document_transitively_links_dissimilar_pages(spark):
    rows = [(0, generate_text(0, 165)), *make_templated_pages(40, 35)]
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), MinHashConfig(block_size=4)
    )
    assert {row.component_id for row in clusters_df.collect()} == {-31}


def test_similarity_threshold_is_inclusive(spark):
    at_threshold = words(1, 104)
    below_threshold = words(2, 104)
    texts = [
        at_threshold,
        at_threshold[:79],
        below_threshold,
        below_threshold[:78],
        ["a", "b"],
        ["A", "\tB"],
        ["a", "b", "a"],
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    assert_rows(
        clusters_df.drop("kept"),
        [
            (0, 100, 0),
            (1, 75, 0),
            (2, 100, 2),
            (3, 74, 3),
            (4, 1, 4),
            (5, 1, 4),
            (6, 1, 6),
        ],
    )


def test_deduplication_keeps_one_row_per_cluster_and_input_columns(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    expected = [
        (1, text),
        (5, other_text),
        (None, generate_text(3, 9)),
        (6, None),
        (6, None),
        (7, " "),
    ]
    duplicates = [
        (2, text.upper().replace("É", "é").replace("Ñ", "ñ").replace("SS", "ß"))
    ]
    duplicates += [
        (3, text + " more"),
        (None, text),
        (5, other_text),
        (None, generate_text(3, 9)),
    ]
    docs_df = documents(spark, duplicates + expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert_rows(deduped_df.select("doc_id", "text"), expected)
    assert_columns_preserved(deduped_df, docs_df)


def test_signature_collision_rate_estimates_jaccard_similarity():
    config = MinHashConfig(coordinates=2048)
    tokens = words(1, 404)
    texts = pa.array([" ".join(tokens), " ".join(tokens[:304]), generate_text(2, 404)])
    full_sig, prefix_sig, unrelated_sig = config.signatures(config.shingle_sets(texts))
    assert (full_sig == prefix_sig).mean() == pytest.approx(0.75, abs=0.04)
    assert not (full_sig == unrelated_sig).any()


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicates_query_matches_brute_force(spark, small):
    expected = brute.near_duplicate_classes(read_stored_rows(small))
    assert not all(is_canonical for *_, is_canonical in expected)
    assert_rows(queries.near_duplicates(spark, small), expected)

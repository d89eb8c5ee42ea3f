"""Test suffix array repetition metrics against brute-force n-gram counts of every length."""

from __future__ import annotations

import os
import random

import numpy as np
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from orderlake.llm import queries
from orderlake.llm.repetition import (
    check_repetition,
    lcp_array,
    drop_repetitive,
    suffix_array,
)
from tests.comparing import assert_rows
from tests.llm import brute
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    read_stored_rows,
)


@examples(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, -1]
    order, levels = suffix_array(np.array(symbols))
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in order] == suffixes
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert lcp_array(order, levels).tolist() == expected_lcp


def test_metrics_match_brute_force(spark):
    rng = random.Random(3)
    fragments = ["a ", "é\n", "a\t", "<b "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(60)]
    rows = [*enumerate(texts), *edge_case_rows()]
    for row in check_repetition(documents(spark, rows)).collect():
        expected = brute.repetition_stats(row.text)
        assert {name: row[name] for name in expected} == expected


def test_each_rule_rejects_documents_independently(spark):
    def make_repeated_text(span_words: int, gap_words: int) -> str:
        return " ".join(
            [
                generate_text(1, span_words),
                generate_text(2, gap_words),
                generate_text(1, span_words),
            ]
        )

    valid_texts = [
        generate_text(3, 50),
        make_repeated_text(20, 100),
        make_repeated_text(250, 3000),
    ]
    base_rule_failures = [generate_text(3, 49), "on and on " * 40, None, ""]
    span_rule_failures = [make_repeated_text(45, 110), make_repeated_text(251, 3000)]
    docs_df = documents(
        spark, enumerate(valid_texts + base_rule_failures + span_rule_failures)
    )
    results = (
        check_repetition(docs_df)
        .orderBy("doc_id")
        .select("base_failed", "kept")
        .collect()
    )
    assert results == [(False, True)] * 3 + [(True, False)] * 4 + [(False, False)] * 2
    filtered_df = drop_repetitive(docs_df)
    assert_rows(filtered_df.select("doc_id", "text"), list(enumerate(valid_texts)))
    assert_columns_preserved(filtered_df, docs_df)


def test_handles_null_text_and_empty_input(spark):
    assert_rows(
        check_repetition(documents(spark, [(1, None)])).select("n_words"), [(0,)]
    )
    assert check_repetition(documents(spark, [])).collect() == []


def test_query_matches_brute_force_without_shuffle(spark, small):
    result_df = queries.repetition_verdicts(spark, small)
    expected_stats = [
        (doc_id, brute.repetition_stats(text))
        for doc_id, text in read_stored_rows(small)
    ]
    assert_rows(
        result_df,
        [
            (doc_id, *map(stats.get, result_df.columns[1:]))
            for doc_id, stats in expected_stats
        ],
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1

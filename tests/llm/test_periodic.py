"""Test sparse-diagonal run detection against the full match matrix. All texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from orderlake.llm import periodic
from orderlake.llm.periodic import PeriodicityConfig, find_runs
from tests.comparing import assert_rows
from tests.llm import brute
from tests.llm.corpora import documents, edge_case_rows, generate_text

LETTERS = st.lists(st.integers(0, 2), min_size=1, max_size=4)
NESTED_REPEATS = st.recursive(
    LETTERS,
    lambda inner: st.builds(
        lambda a, b, n: (a + b) * n + a, inner, inner, st.integers(1, 6)
    ),
    max_leaves=6,
)


def collect_runs(
    items: list[int], config: PeriodicityConfig = PeriodicityConfig()
) -> list[tuple]:
    runs = config.runs(np.array(items, np.int32))
    return sorted(map(tuple, runs), key=lambda run: (run[0], run[2]))


@examples(deadline=None, max_examples=400)
@given(NESTED_REPEATS, st.integers(1, 9), st.integers(3, 6))
def test_finds_all_nested_runs(items, min_words, min_repeats):
    expected = brute.periodic_runs(items, min_words, min_repeats)
    assert collect_runs(items, PeriodicityConfig(min_words, min_repeats)) == expected


def test_finds_run_of_exactly_four_periods_at_any_offset():
    for period in range(2, 20):
        for start in range(70):
            items = [*range(100, 100 + start), *[*range(period)] * 4]
            assert collect_runs(items) == [(start, 4 * period, period)]
            assert collect_runs(items[:-1]) == []


def test_runs_are_emitted_in_end_offset_order():
    items = ([0] * 6 + [1]) * 4
    ends = [
        run.start + run.length
        for run in PeriodicityConfig().runs(np.array(items, np.int32))
    ]
    assert ends == [6, 13, 20, 27, 28]


@pytest.mark.parametrize(
    "unit", [[0], [0] * 200 + [1], random.Random(1).choices([0, 1], k=50_000)]
)
def test_high_frequency_word_does_not_cause_quadratic_work(monkeypatch, unit):
    calls, original_implied = [], periodic._implied
    monkeypatch.setattr(
        periodic, "_implied", lambda *args: calls.append(1) or original_implied(*args)
    )
    items = unit * (50_000 // len(unit))
    assert collect_runs(items)
    assert len(calls) < 10 * len(items)


def test_collapses_each_run_to_one_period(spark):
    rows = [
        (1, "go go go go go"),
        (2, "go\tgo go\ngo go go  stop"),
        (3, "a b a b a b a b a Go go go go go go"),
        (
            4,
            f"{generate_text(1, 30)} "
            + f"{generate_text(2, 700)} " * 5
            + generate_text(3, 9),
        ),
        (5, "ha ha ha ha ha ha ! " * 4 + "字 字 字 字 字 字"),
        *edge_case_rows(),
    ]
    expected = []
    for doc_id, text in rows:
        words = brute.words(text)
        runs = brute.periodic_runs(words)
        collapsed = brute.collapsed(words, runs)
        expected.append(
            (
                doc_id,
                len(words),
                runs,
                len(words) - len(brute.words(collapsed)),
                collapsed,
            )
        )
    results = find_runs(documents(spark, rows)).collect()
    actual = [
        (row.doc_id, row.n_words, row.runs, row.n_dropped, row.collapsed)
        for row in results
    ]
    assert actual == expected
    assert [row.collapsed for row in results[:2]] == ["go go go go go", "go stop"]
    assert results[4].collapsed == "ha ! 字"
    assert {row.score for row in results} == {"own score"}


def test_empty_input_has_no_runs_and_min_repeats_is_validated(spark):
    assert find_runs(documents(spark, [])).collect() == []
    assert_rows(
        find_runs(documents(spark, [(1, None)]))["runs", "collapsed"], [([], "")]
    )
    with pytest.raises(ValueError, match="three repeats"):
        PeriodicityConfig(min_repeats=2)

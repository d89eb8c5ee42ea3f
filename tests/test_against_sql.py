"""Tests that queries with a SQL equivalent match it on real and edge-case data."""

from __future__ import annotations

import pytest

from orderlake.statements import STATEMENT_NAMES, load_statement
from tests.catalogue import QUERIES, STEPS
from tests.comparing import assert_matches_sql

STATEMENT_BY_QUERY = {name: name for name in QUERIES if name in STATEMENT_NAMES}
STATEMENT_BY_QUERY |= {"silver_layer": "fact_order_line", "gold_layer": "dim_features"}


@pytest.mark.parametrize("name", STEPS)
def test_step_matches_reference_sql(spark, awkward, name):
    assert_matches_sql(STEPS[name](spark, awkward), awkward, load_statement(name))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in STATEMENT_BY_QUERY]
)
def test_estimates_are_empty_for_empty_input(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == []

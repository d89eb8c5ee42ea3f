"""Tests that QUERIES.md stays in sync with the code."""

from __future__ import annotations

import re
from pathlib import Path

from tests.catalogue import QUERIES, STEPS


def test_every_query_is_listed_once():
    text = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^\| `(\w+)`", text, re.MULTILINE)) == sorted(
        [*QUERIES, *STEPS]
    )

"""Detect periodic runs of words, such as the repetition loops of a text generator.

Comparing a text with itself at a *lag* gives one diagonal of its match matrix, and a run of period
q is a long match on diagonal q. Words are scanned in a single left-to-right pass that tracks only
the currently matching diagonals and their lengths. A sufficiently long match is emitted as a run
as soon as it ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderlake.llm import texts as tx
from orderlake.llm.tables import with_fields

_FIELDS = {
    "n_words": "long",
    "runs": "array<struct<start: long, length: long, period: long>>",
    "n_dropped": "long",
    "collapsed": "string",
}


class Run(NamedTuple):
    start: int
    length: int
    period: int


@dataclass(frozen=True)
class PeriodicityConfig:
    """Run thresholds: at least ``min_words`` words and ``min_repeats`` times the minimal period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError(
                f"A run needs at least three repeats, not {self.min_repeats}."
            )

    def runs(self, word_ids: np.ndarray) -> Iterator[Run]:
        """Yield each maximal run in ``word_ids`` as soon as it ends.

        Each word extends the active diagonals it matches on, closes the others, and may open new
        ones. Opening one for every earlier occurrence would be quadratic for frequent words, so
        the lookback is proportional to the largest power of two that divides the word's position.
        Any match long enough to qualify includes a position with sufficient lookback.
        """
        words = word_ids.tolist()
        packed = word_ids.tobytes()
        active: dict[int, int] = {}
        last_seen: dict[int, int] = {}
        prev_occurrence: list[int] = []
        for pos, word in enumerate([*words, None]):
            for lag in tuple(active) if active else ():
                if words[pos - lag] == word:
                    active[lag] += 1
                elif (length := active.pop(lag) + lag) >= self._shortest(lag):
                    yield Run(pos - length, length, lag)

            prev_pos = last_seen.get(word, -1)
            prev_occurrence.append(prev_pos)
            last_seen[word] = pos
            while prev_pos >= 0 and (pos - prev_pos) * (self.min_repeats - 2) < 2 * (
                pos & -pos
            ):
                lag = pos - prev_pos
                if not _implied(active, lag) and _ends_with_tandem_repeat(
                    packed, word_ids.itemsize, pos, lag
                ):
                    active[lag] = _match_length(words, pos, lag)
                prev_pos = prev_occurrence[prev_pos]

    def _shortest(self, period: int) -> int:
        return max(self.min_words, self.min_repeats * period)


def find_runs(
    docs: DataFrame, config: PeriodicityConfig = PeriodicityConfig()
) -> DataFrame:
    """Find periodic runs and add ``n_words``, ``runs``, ``n_dropped`` and ``collapsed`` columns.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run has a
    ``start``, a ``length`` and a minimal ``period``, and cannot be extended in either direction.
    Runs may overlap or nest, and are sorted by start, then period. ``n_dropped`` counts the words
    that fall after the first period of any run containing them; ``collapsed`` is the remaining
    words joined by single spaces.

    A null or blank text has no words and collapses to an empty string. Each row is processed
    independently and in full, without a shuffle, so ids and duplicate rows have no effect. Existing
    columns with these four names are replaced, and empty input produces empty output.
    """

    def compute_run_fields(texts: pa.Array) -> dict:
        words = tx.split_words(texts, tx.PRESERVE_CASE)
        word_ids = words.numbered()[0]
        keep_mask = np.ones(len(words.values), bool)
        runs = []
        for doc_index, (doc_start, doc_end) in enumerate(
            pairwise(words.bounds.tolist())
        ):
            for start, length, period in config.runs(word_ids[doc_start:doc_end]):
                runs.append((doc_index, start, period, length))
                keep_mask[doc_start + start + period : doc_start + start + length] = (
                    False
                )
        doc_indices, start, period, length = (
            np.array(sorted(runs), np.int64).reshape(-1, 4).T
        )
        retained_counts = tx.segment_sums(keep_mask, words.bounds)
        bounds = np.append(0, retained_counts.cumsum())
        retained_words = pa.LargeListArray.from_arrays(
            bounds, words.values.filter(keep_mask)
        )
        return {
            "n_words": words.counts,
            "runs": tx.lists(
                doc_indices, len(texts), start=start, length=length, period=period
            ),
            "n_dropped": words.counts - retained_counts,
            "collapsed": pc.binary_join(
                retained_words, pa.scalar(b" ", pa.large_binary())
            ),
        }

    schema = ", ".join(f"{name} {data_type}" for name, data_type in _FIELDS.items())
    return with_fields(
        docs, tx.make_text_udf(compute_run_fields, schema)("text"), _FIELDS
    )


def _implied(active: dict[int, int], lag: int) -> bool:
    """Check whether diagonal ``lag`` is already active or implied by a shorter period's match."""
    for period, matched in active.items():
        if lag % period == 0 and matched + period > lag:
            return True
    return False


def _ends_with_tandem_repeat(packed: bytes, itemsize: int, pos: int, lag: int) -> bool:
    """Check whether the ``lag`` word ids ending at ``pos`` equal the ``lag`` ids before them.

    Each id occupies ``itemsize`` bytes of ``packed``.
    """
    middle = (pos + 1 - lag) * itemsize
    end = (pos + 1) * itemsize
    return packed.endswith(memoryview(packed)[middle:end], 0, middle)


def _match_length(words: list[int], pos: int, lag: int) -> int:
    """Return the match length on diagonal ``lag`` ending at ``pos``, assuming it is >= ``lag``."""
    matched = lag
    while pos - matched >= lag and words[pos - matched] == words[pos - matched - lag]:
        matched += 1
    return matched

"""Phrase and proximity matching on the posting lists of one shard."""

from __future__ import annotations

import numpy as np

from orderlake.llm import texts as tx

# Padding value for windows that are shorter than the others.
NO_TERM = -1

_POSITION_BITS = 32
_SENTINEL_KEY = 1 << 62
_CANDIDATES_PER_BATCH = 1 << 20


def keys(ids: np.ndarray, positions: np.ndarray | int) -> np.ndarray:
    """Pack each (id, position) pair into an integer key that sorts by id, then position."""
    return (ids.astype(np.int64) << _POSITION_BITS) + positions


def merge_spans_by_kind(
    kinds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping half-open spans of the same kind and return the kinds, starts and ends."""
    order = np.lexsort((starts, kinds))
    kinds, starts = kinds[order], starts[order]
    max_end_keys = np.maximum.accumulate(keys(kinds, ends[order]))
    first = np.flatnonzero(keys(kinds, starts) >= np.append(0, max_end_keys)[:-1])
    last = np.append(first, len(kinds))[1:] - 1
    return kinds[first], starts[first], max_end_keys[last] - keys(kinds[first], 0)


class Postings:
    """Positional index of ``term_count`` term ids, stored as one sorted array of :func:`keys`.

    A lookup past either end of a term's posting list returns another term's entry. The resulting
    position is billions of words away and fails every proximity test, so no explicit bounds check
    is needed.
    """

    def __init__(self, terms: np.ndarray, positions: np.ndarray, term_count: int):
        entries = np.sort(keys(terms, positions), kind="stable")
        self._entries = np.concatenate([[-_SENTINEL_KEY], entries, [_SENTINEL_KEY]])
        self._lengths = np.bincount(terms, minlength=term_count)

    def occurrences(self, windows: np.ndarray, slop: int) -> list[np.ndarray]:
        """Return the window index, start and end of each match, possibly with duplicates.

        A match is a minimal span containing the terms of one row of ``windows`` in order, with at
        most ``slop`` intervening words.
        """
        lengths = np.where(windows == NO_TERM, _SENTINEL_KEY, self._lengths[windows])
        rarest_first = np.argsort(lengths, axis=1)
        candidate_counts = lengths.min(axis=1)
        matches = [np.zeros((3, 0), np.int64)]
        for batch in tx.portions(candidate_counts, _CANDIDATES_PER_BATCH):
            window_ids, posting_offsets = tx.spread(candidate_counts[batch])
            matches.append(
                self._intersect(
                    windows,
                    rarest_first,
                    window_ids + batch.start,
                    posting_offsets,
                    slop,
                )
            )
        return list(np.concatenate(matches, axis=1))

    def _intersect(
        self, windows, rarest_first, window_ids, posting_offsets, slop: int
    ) -> np.ndarray:
        """Intersect each window's posting lists, from the rarest term to the most frequent."""
        pivot = rarest_first[window_ids, 0]
        base_keys = keys(windows[window_ids, pivot], 0)
        positions = (
            self._entries[np.searchsorted(self._entries, base_keys) + posting_offsets]
            - base_keys
        )
        for column in rarest_first.T[1:]:
            term = windows[window_ids, column[window_ids]]
            expected = positions + column[window_ids] - pivot
            is_near = (term == NO_TERM) | (
                self._next(term, expected - slop) <= expected + slop
            )
            window_ids = window_ids[is_near]
            pivot = pivot[is_near]
            positions = positions[is_near]

        # Scanning backward, forward and backward again yields a minimal span for any pivot term.
        terms = windows[window_ids]
        columns = np.arange(windows.shape[1])
        start = self._latest_start(
            np.where(columns < pivot[:, None], terms, NO_TERM), positions
        )
        end = self._earliest_end(terms, start)
        max_length = (terms != NO_TERM).sum(axis=1) + slop
        within_slop = end - start <= max_length
        return np.stack([window_ids, self._latest_start(terms, end), end])[
            :, within_slop
        ]

    def _earliest_end(self, terms: np.ndarray, start: np.ndarray) -> np.ndarray:
        for term in terms.T:
            start = np.where(term == NO_TERM, start, self._next(term, start) + 1)
        return start

    def _latest_start(self, terms: np.ndarray, end: np.ndarray) -> np.ndarray:
        for term in terms.T[::-1]:
            end = np.where(term == NO_TERM, end, self._previous(term, end - 1))
        return end

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position."""
        indices = np.searchsorted(
            self._entries, keys(terms, _clip_positions(positions))
        )
        return self._entries[indices] - keys(terms, 0)

    def _previous(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last occurrence at or before the given position."""
        indices = np.searchsorted(
            self._entries, keys(terms, _clip_positions(positions)), "right"
        )
        return self._entries[indices - 1] - keys(terms, 0)


def _clip_positions(positions: np.ndarray) -> np.ndarray:
    return np.clip(positions, -1, 1 << (_POSITION_BITS - 1))

"""Quality rules that filter out repetitive documents, using a suffix array to find repeats."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm import texts as tx
from orderlake.llm.tables import with_fields

SYMBOLS = b"#*$%&|<>"

_MEASURES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "longest_repeat": "long",
    "covered_fraction": "double",
    "repeated_spans": "array<struct<start: long, end: long>>",
}


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a document must meet. Words are split on ASCII whitespace.

    Attributes:
        min_words: minimum word count (base rule).
        max_repeat_percent: maximum percentage of words in repeated trigrams (base rule).
        min_repeat: minimum length in words for a repeat to count towards ``max_covered``.
        max_covered: maximum fraction of a text's word characters covered by such repeats.
        max_repeat: maximum length in words of any repeated substring.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_repeat: int = 8
    max_covered: float = 0.4
    max_repeat: int = 250


def check_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and the ``base_failed`` and ``kept`` flags to ``docs``.

    The metrics are ``n_words``, ``word_chars`` (code points), ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (words in trigrams that occur at least twice), ``longest_repeat`` (in
    words), ``repeated_spans`` (the union of the maximal repeats, as half-open word offsets) and
    ``covered_fraction``. Occurrences may overlap. A null or empty text gets all-zero metrics and
    is rejected. Each row is evaluated independently and in full, without a shuffle, so duplicate
    rows get identical results and empty input produces empty output. Existing columns with these
    names are replaced.
    """
    metrics = _measures_column(rules)
    flags = {
        "base_failed": _fails_base_rules(metrics, rules),
        "kept": _passes_all_rules(metrics, rules),
    }
    return with_fields(docs, metrics, _MEASURES).withColumns(flags)


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Filter ``docs`` to the rows that pass :func:`check_repetition`, preserving the schema."""
    return docs.where(_passes_all_rules(_measures_column(rules), rules))


def _fails_base_rules(metrics: Column, rules: RepetitionRules) -> Column:
    is_repetitive = (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    return (metrics.n_words < rules.min_words) | is_repetitive


def _passes_all_rules(metrics: Column, rules: RepetitionRules) -> Column:
    return (
        ~_fails_base_rules(metrics, rules)
        & (metrics.covered_fraction <= rules.max_covered)
        & (metrics.longest_repeat <= rules.max_repeat)
    )


def _measures_column(rules: RepetitionRules) -> Column:
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _MEASURES.items())
    return tx.make_text_udf(
        lambda texts: _compute_measures(texts, rules.min_repeat), schema
    )(F.col("text"))


def _compute_measures(texts: pa.Array, min_repeat: int) -> dict:
    words = tx.split_words(texts, tx.PRESERVE_CASE)
    word_ids, vocabulary = words.numbered()
    doc_indices = words.owners
    word_lengths = pc.utf8_length(vocabulary.view(pa.large_string())).to_numpy()[
        word_ids
    ]
    word_chars = tx.segment_sums(word_lengths, words.bounds)

    starts, lengths = maximal_repeats(word_ids, doc_indices)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, doc_indices[starts], lengths)
    in_repeated_trigram = _coverage_mask(starts, lengths, 3, len(word_ids))
    in_repeat = _coverage_mask(starts, lengths, min_repeat, len(word_ids))
    run_bounds = np.append(
        np.flatnonzero(tx.run_starts(in_repeat, doc_indices)), len(word_ids)
    )
    spans = np.flatnonzero(in_repeat[run_bounds[:-1]])
    span_doc_indices = doc_indices[run_bounds[spans]]
    doc_starts = words.bounds[span_doc_indices]
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": tx.byte_counts(*tx.to_flat_buffer(texts), SYMBOLS),
        "n_dup_lines": tx.count_duplicate_lines(texts)[1],
        "n_repeat_words": tx.segment_sums(in_repeated_trigram, words.bounds),
        "longest_repeat": longest_repeat,
        "covered_fraction": tx.segment_sums(word_lengths * in_repeat, words.bounds)
        / np.maximum(word_chars, 1),
        "repeated_spans": tx.lists(
            span_doc_indices,
            len(texts),
            start=run_bounds[spans] - doc_starts,
            end=run_bounds[spans + 1] - doc_starts,
        ),
    }


def _coverage_mask(
    starts: np.ndarray, lengths: np.ndarray, min_length: int, size: int
) -> np.ndarray:
    """Return a mask of the positions covered by spans of at least ``min_length`` words."""
    ends = np.zeros(size, np.int64)
    ends[starts] = np.where(lengths >= min_length, starts + lengths, 0)
    return np.maximum.accumulate(ends) > np.arange(size)


def maximal_repeats(
    word_ids: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each maximal repeat occurrence not contained in a longer one.

    ``word_ids`` holds the words of several documents, identified by ``doc_indices``, and repeats
    are found within each document. The deepest LCP interval around a suffix is the longest repeat
    that starts there, and cannot be extended to the right. It is maximal unless the repeat that
    starts one word earlier contains it.
    """
    if not len(word_ids):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    positions = np.arange(len(word_ids)) + doc_indices
    # Terminate each document with a unique sentinel.
    symbols = -1 - np.arange(positions[-1] + 2)
    symbols[positions] = doc_indices << 32 | word_ids
    order, rank_levels = suffix_array(symbols)
    lcp = lcp_array(order, rank_levels)
    depth = np.empty(len(symbols), np.int64)
    depth[order] = np.maximum(np.append(lcp, 0), np.append(0, lcp))
    lengths = depth[positions]
    starts = np.flatnonzero((lengths > 0) & (lengths >= np.append(0, lengths[:-1])))
    return starts, lengths[starts]


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the suffix array of ``symbols`` and the suffix ranks for prefix lengths 1, 2, 4, ...

    The last symbol must be unique. Each prefix-doubling round sorts only the suffixes still tied.
    """
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    ranks = np.zeros(len(symbols), np.int32)
    keys, rank_levels = symbols, []
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied][key_order]
        is_group_start = tx.run_starts(keys[key_order])
        ranks = ranks.copy()
        ranks[order[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        suffixes = order[tied]
        keys = (
            ranks[suffixes].astype(np.int64) << 32
            | ranks[suffixes + (1 << len(rank_levels))]
        )
        rank_levels.append(ranks)
    return order, rank_levels


def lcp_array(order: np.ndarray, rank_levels: list[np.ndarray]) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each adjacent suffix pair in ``order``."""
    left, right = order[:-1], order[1:]
    lcp = (rank_levels[0][left] == rank_levels[0][right]).astype(np.int64)
    if len(rank_levels) > 1:
        long_matches = np.flatnonzero(rank_levels[1][left] == rank_levels[1][right])
        left = left[long_matches]
        right = right[long_matches]
        length = np.zeros(len(long_matches), np.int64)
        for level, ranks in reversed(list(enumerate(rank_levels))):
            length += (ranks[left + length] == ranks[right + length]) * (1 << level)
        lcp[long_matches] = length
    return lcp

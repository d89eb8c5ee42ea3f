"""Brute-force reference implementations for validating results on small corpora."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations, groupby

import numpy as np

from tests.llm.corpora import Row


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(items: Sequence, size: int) -> list[Sequence]:
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def runs(positions: set[int]) -> list[tuple[int, int]]:
    """Group consecutive ``positions`` into half-open intervals."""
    grouped = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    run_positions = ([position for _, position in run] for _, run in grouped)
    return [(run[0], run[-1] + 1) for run in run_positions]


def covered_positions(starts: Sequence[int], size: int) -> set[int]:
    spans = runs(set(starts))
    return {pos for start, end in spans for pos in range(start, end + size - 1)}


def shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = tuple(words(ascii_lower(text)))
    return set(windows(tokens, min(5, len(tokens)))) if tokens else set()


def near_duplicate_classes(rows: Sequence[Row]) -> list[tuple]:
    """Return each row's id, shingle count, minimum id in its cluster and whether the ids match."""
    sets = [shingles(text) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(sets[i] & sets[j])
        if overlap and 100 * overlap >= 75 * (len(sets[i]) + len(sets[j]) - overlap):
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    min_ids = [
        min({rows[i][0] for i in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (row[0], len(s), min_id, row[0] == min_id)
        for row, s, min_id in zip(rows, sets, min_ids)
    ]


def remove_repeated_spans(rows: Sequence[Row], min_length: int) -> list[tuple]:
    """Return each row's id, byte count, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(window for data in texts for window in windows(data, min_length))
    result = []
    for (doc_id, _), data in zip(rows, texts):
        starts = [
            pos
            for pos, window in enumerate(windows(data, min_length))
            if counts[window] > 1
        ]
        removed = covered_positions(starts, min_length)
        remaining = bytes(byte for pos, byte in enumerate(data) if pos not in removed)
        result.append((doc_id, len(data), runs(removed), remaining))
    return result


def repeated_words(tokens: Sequence[str], size: int) -> set[int]:
    """Return the positions covered by n-grams of ``size`` words that occur more than once."""
    ngrams = windows(tuple(tokens), size)
    counts = Counter(ngrams)
    return covered_positions(
        [pos for pos, ngram in enumerate(ngrams) if counts[ngram] > 1], size
    )


def repetition_stats(text: str | None) -> dict:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    repeated_positions = repeated_words(tokens, 8)
    n_chars = sum(map(len, tokens))
    low, high = 0, len(tokens)
    while low < high:
        size = min(2 * low + 1, (low + high + 1) // 2)
        low, high = (size, high) if repeated_words(tokens, size) else (low, size - 1)
    stats = {
        "n_words": len(tokens),
        "word_chars": n_chars,
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_words(tokens, 3)),
        "longest_repeat": high,
        "covered_fraction": sum(len(tokens[pos]) for pos in repeated_positions)
        / max(n_chars, 1),
        "repeated_spans": runs(repeated_positions),
    }
    base_failed = len(tokens) < 50 or 100 * stats["n_repeat_words"] > 50 * len(tokens)
    passed = not base_failed and stats["covered_fraction"] <= 0.4 and high <= 250
    return stats | {"base_failed": base_failed, "kept": passed}


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def contamination(
    rows: Sequence[Row], items: Sequence[Row], window: int = 10
) -> list[tuple]:
    """Return each row's id, word count, matched word count and item ids as sorted strings."""
    phrase_index = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize(text)
        for phrase in windows(tokens, min(window, len(tokens))) if tokens else ():
            phrase_index[phrase].add(item_id)
    result = []
    for doc_id, text in rows:
        tokens = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, phrase_index)):
            for pos, phrase in enumerate(windows(tokens, size)):
                if phrase in phrase_index:
                    hit_positions.update(range(pos, pos + size))
                    item_ids |= phrase_index[phrase]
        result.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                sorted(map(str, item_ids - {None})),
            )
        )
    return result


def unigram_scores(rows: Sequence[Row], train_rows: Sequence[Row]) -> list[tuple]:
    """Return each row's id, total and known token counts, and add-k smoothed log10 probability."""

    def to_tokens(text: str | None) -> list[str | None]:
        return [*words(ascii_lower(text)), None]

    counts = Counter(token for _, text in train_rows for token in to_tokens(text))
    normalizer = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            len(to_tokens(text)),
            sum(token in counts for token in to_tokens(text)),
            math.fsum(
                math.log10((counts[token] + 0.1) / normalizer)
                for token in to_tokens(text)
            ),
        )
        for doc_id, text in rows
    ]


def periodic_runs(
    tokens: Sequence, min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Return (start, length, period) for each maximal run, using the full match matrix."""
    token_ids = np.unique(list(tokens), return_inverse=True)[1]
    periods = {}
    for lag in range(1, len(tokens) // min_repeats + 1):
        matches = token_ids[lag:] == token_ids[:-lag]
        edges = np.flatnonzero(np.diff(matches, prepend=False, append=False))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end + lag - start >= max(min_words, min_repeats * lag):
                periods.setdefault((start, end + lag - start), lag)
    maximal_runs = [(*span, lag) for span, lag in periods.items()]
    return sorted(maximal_runs, key=lambda run: (run[0], run[2]))


def collapsed(tokens: Sequence[str], repeats: Sequence[tuple]) -> str:
    dropped = {
        pos
        for start, length, lag in repeats
        for pos in range(start + lag, start + length)
    }
    return " ".join(token for pos, token in enumerate(tokens) if pos not in dropped)


def product_codes(
    vectors: Sequence[list], n_subspaces: int, k: int, n_iterations: int
) -> tuple:
    """Return PQ codes, errors and codebooks from k-means seeded with the first ``k`` vectors."""
    points = np.array(
        [[math.floor(256 * x) for x in vector] for vector in vectors], object
    )
    points = points.reshape(len(vectors), n_subspaces, -1).swapaxes(0, 1)
    codebooks = points[:, :k].copy()
    for remaining in range(n_iterations, -1, -1):
        sq_distances = ((points[:, :, None] - codebooks[:, None]) ** 2).sum(axis=3)
        nearest = sq_distances.argmin(axis=2)
        for subspace in range(n_subspaces) if remaining else ():
            for centroid_id in set(nearest[subspace]):
                members = points[subspace, nearest[subspace] == centroid_id]
                codebooks[subspace, centroid_id] = members.sum(axis=0) // len(members)
    codes = [bytes(code.tolist()) for code in nearest.T]
    return codes, sq_distances.min(axis=2).sum(axis=0).tolist(), codebooks.tolist()

"""Anchor selection: short substrings used as join keys to match identical text windows.

A window's anchor is its *minimizer*, the substring whose prefix has the smallest hash. Identical
windows have the same anchor, and adjacent windows usually share one, so anchors are sparse.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from orderlake.llm import texts as tx

_GRAM_BYTES = 8
_HASH_HIGH_MASK = np.uint64(0xFFFFFFFF << 32)


def anchor_bytes(window_size: int, fraction: float) -> int:
    """Return ``fraction`` of the window size, rounded down to whole 8-byte grams (at least one)."""
    return max(_GRAM_BYTES, int(window_size * fraction) // _GRAM_BYTES * _GRAM_BYTES)


def anchored_runs(
    texts: pa.Array, window_size: int, anchor_size: int
) -> tuple[np.ndarray, ...]:
    """Group consecutive windows of ``texts`` into runs sharing an anchor of ``anchor_size`` bytes.

    Returns four arrays with one entry per run: the text index, the offset of the first window in
    that text, the window count and the anchor fingerprint.
    """
    data, bounds = tx.to_flat_buffer(texts)
    if len(data) < window_size:
        return (np.zeros(0, np.int64),) * 4
    grams = tx.byte_grams(data)
    minimizers = _sliding_argmin(
        grams * tx.GOLDEN_RATIO_64, window_size - anchor_size + 1
    )[: len(data) - window_size + 1]

    is_boundary = np.append(tx.run_starts(minimizers), True)
    long_enough = np.diff(bounds) >= window_size
    is_boundary[bounds[:-1][long_enough]] = is_boundary[
        bounds[1:][long_enough] - window_size + 1
    ] = True
    run_bounds = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(bounds, run_bounds[:-1], "right") - 1
    in_bounds = run_bounds[:-1] + window_size <= bounds[text_indices + 1]
    starts = run_bounds[:-1][in_bounds]
    run_lengths = np.diff(run_bounds)[in_bounds]
    text_indices = text_indices[in_bounds]
    fingerprints = np.zeros(len(starts), np.uint64)
    anchor_starts = minimizers[starts].astype(np.int64)
    for offset in range(0, anchor_size, _GRAM_BYTES):
        fingerprints = tx.mixed(fingerprints + grams[anchor_starts + offset])
    return (
        text_indices,
        starts - bounds[text_indices],
        run_lengths,
        fingerprints.view(np.int64),
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the offset of the minimum in each window of ``width`` hashes, leftmost on ties.

    The high 32 bits of each hash are packed with its offset, so a single minimum tracks both.
    """
    minima = hashes & _HASH_HIGH_MASK
    minima |= np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)

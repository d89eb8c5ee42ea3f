"""Incremental nearest-neighbor search over a changing codebook, using distance bounds.

Hamerly's algorithm keeps one lower bound for all entries other than the nearest. Drake and Hamerly
("Accelerated k-means with adaptive distance bounds", 2012) keep ascending lower bounds for the
``b`` next-nearest entries, plus one *outer* bound for the rest. Bounds are used only for pruning
and are rounded conservatively. Remaining candidates are compared on exact integer distances, so
ties go to the lower index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BOUND_TYPE = np.dtype("<f2")


@dataclass(frozen=True)
class Shortlist:
    """Nearest codebook entries and distance bounds for a batch of points.

    Attributes:
        entries: Each point's nearest entry, followed by its ``b`` runners-up.
        upper: Upper bound on the distance to the nearest entry.
        lower: Lower bound on the distance to each runner-up, followed by the outer bound for all
            other entries.
    """

    entries: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def search(cls, points: np.ndarray, codebook: np.ndarray, width: int) -> Shortlist:
        """Find each point's nearest entry and ``width`` runners-up by brute-force search.

        ``width`` must be less than the codebook size.
        """
        sq_dists = (
            (points**2).sum(axis=1)[:, None]
            - 2 * points @ codebook.T
            + (codebook**2).sum(1)
        )
        all_entries = np.broadcast_to(
            np.arange(len(codebook), dtype=np.uint8), sq_dists.shape
        )
        entries, distances = _top_k_nearest(all_entries, sq_dists, width + 2)
        lower = np.full((len(points), width + 1), np.inf)
        lower[:, : distances.shape[1] - 1] = distances[:, 1:]
        return cls(entries[:, : width + 1], distances[:, 0], lower)

    def narrowed(self, width: int) -> Shortlist:
        """Truncate to ``width`` runners-up. The first dropped entry provides the outer bound."""
        return Shortlist(
            self.entries[:, : width + 1], self.upper, self.lower[:, : width + 1]
        )

    def rounded(self) -> Shortlist:
        """Round the bounds to float16 and widen them by one ULP so they remain valid."""
        with np.errstate(over="ignore"):
            upper = np.nextafter(self.upper.astype(BOUND_TYPE), BOUND_TYPE.type(np.inf))
            lower = np.nextafter(
                self.lower.astype(BOUND_TYPE), BOUND_TYPE.type(-np.inf)
            )
        return Shortlist(self.entries, upper, lower)

    def followed(
        self, points: np.ndarray, old_codebook: np.ndarray, new_codebook: np.ndarray
    ) -> tuple[Shortlist, np.ndarray]:
        """Return the shortlist updated for ``new_codebook`` and each point's search depth.

        The depth is the number of lower bounds that failed to prune. It ranges from zero, when the
        bounds confirm the nearest entry, to all bounds including the outer one, when a full
        codebook search was needed.
        """
        shifts = np.sqrt(((new_codebook - old_codebook) ** 2).sum(axis=1)) * (1 + 1e-12)
        entries = self.entries.copy()
        width = self.entries.shape[1] - 1
        upper = self.upper + shifts[entries[:, 0]]
        lower = self.lower - np.insert(
            shifts[entries[:, 1:]], width, shifts.max(), axis=1
        )
        lower = _suffix_minimum(lower)

        ambiguous = np.flatnonzero(upper >= lower[:, 0])
        assigned_sq_dists = _squared_distances(
            points[ambiguous], new_codebook, entries[ambiguous, :1]
        )[:, 0]
        upper[ambiguous] = np.sqrt(assigned_sq_dists) * (1 + 1e-12)
        depths = (lower <= upper[:, None]).sum(axis=1)
        for depth in range(1, width + 1):
            rows = np.flatnonzero(depths == depth)
            candidates = np.sort(entries[rows, : depth + 1], axis=1)
            sq_dists = _squared_distances(points[rows], new_codebook, candidates)
            entries[rows, : depth + 1], distances = _top_k_nearest(
                candidates, sq_dists, depth + 1
            )
            upper[rows], lower[rows, :depth] = distances[:, 0], distances[:, 1:]
        rows = np.flatnonzero(depths > width)
        rebuilt = Shortlist.search(points[rows], new_codebook, width)
        entries[rows], upper[rows], lower[rows] = (
            rebuilt.entries,
            rebuilt.upper,
            rebuilt.lower,
        )
        return Shortlist(entries, upper, _suffix_minimum(lower)), depths


def _suffix_minimum(lower: np.ndarray) -> np.ndarray:
    """Return each row's suffix minimum, so every bound also holds for all later entries."""
    return np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]


def _squared_distances(
    points: np.ndarray, codebook: np.ndarray, entries: np.ndarray
) -> np.ndarray:
    differences = codebook[entries] - points[:, None, :]
    return np.einsum("pec,pec->pe", differences, differences)


def _top_k_nearest(
    entries: np.ndarray, sq_dists: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return each point's ``k`` nearest entries and their distances.

    Each row of ``entries`` must be in ascending index order.
    """
    keys = sq_dists.copy()
    keys[np.arange(len(keys)), sq_dists.argmin(axis=1)] = -1
    order = np.argsort(keys, axis=1)[:, :k]
    return np.take_along_axis(entries, order, 1), np.sqrt(
        np.take_along_axis(sq_dists, order, 1)
    )

"""Exact, batched forward-backward algorithm for hidden Markov models (HMMs).

Each time step is vectorized across sequences. A long sequence in a batch of short ones would be
slow and keep all its state probabilities in memory, so sequences are split into *segments*. A
segment's transfer matrix propagates any state distribution across it. A short scan over these
matrices gives the forward and backward vectors at every segment boundary, and these checkpoints
allow each segment to be processed independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from orderlake.llm import texts as tx

SEGMENT_LENGTH = 512

_TOKENS_PER_BATCH = 1 << 19
_PARALLEL_SEQUENCES = 80
_TRANSFERS_IN_CACHE = 512
_ROWS_IN_CACHE = 2048
# Avoids underflow for emission probabilities down to 1e-35, far below the smoothed minimum
# for a corpus of any size.
_RESCALE_INTERVAL = 8


@dataclass(frozen=True)
class Segments:
    """Sequence segments and the boundary conditions needed to process them independently.

    Attributes:
        entering: Distribution of the segment's first state, given the preceding symbols.
        future: Likelihood (up to scale) of the remaining symbols, given each possible state
            immediately after the segment.
        opens, closes: Whether the segment is the first or last in its sequence, respectively.
    """

    starts: np.ndarray
    lengths: np.ndarray
    entering: np.ndarray
    future: np.ndarray
    opens: np.ndarray
    closes: np.ndarray

    def portions(self) -> Iterator[Segments]:
        """Yield size-bounded batches of segments, longest segments first."""
        order = np.argsort(-self.lengths, kind="stable")
        n_tokens = int(self.lengths.sum())
        batch_size = -(-n_tokens // max(1, round(n_tokens / _TOKENS_PER_BATCH)))
        for rows in tx.portions(self.lengths[order], batch_size):
            yield Segments(*(column[order[rows]] for column in vars(self).values()))


@dataclass(frozen=True)
class _Trellis:
    """Forward pass results for a batch of segments, one row per token in time-major order.

    Attributes:
        steps: Row slice for each time step. A slice of ``n`` rows covers the first ``n`` segments.
        states: Scaled forward probabilities: the joint probability of each state and the symbols
            up to that token.
        last: The ``states`` row for each segment's last token.
    """

    steps: list[slice]
    symbols: np.ndarray
    states: np.ndarray
    last: np.ndarray
    log10_probabilities: np.ndarray


@dataclass(frozen=True)
class Chain:
    """A hidden Markov model. ``emission`` has shape ``(n_symbols, n_states)``.

    Sequence ``i`` is ``symbols[offsets[i]:offsets[i + 1]]`` and must not be empty.
    ``segment_length`` affects only runtime and memory. Transition probabilities must be nonzero.
    """

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_probabilities(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        segment_length: int = SEGMENT_LENGTH,
    ) -> np.ndarray:
        """Return the base-10 log probability of each sequence."""
        log_probs = np.zeros(len(offsets) - 1)
        for segments in self._passages(symbols, offsets, segment_length).portions():
            seq_ids = np.searchsorted(offsets, segments.starts, "right") - 1
            np.add.at(
                log_probs, seq_ids, self._forward(symbols, segments).log10_probabilities
            )
        return log_probs

    def no_counts(self) -> np.ndarray:
        """Return a zero-initialized accumulator for :meth:`expected_counts`."""
        return tx.aligned_zeros(
            len(self.emission) + len(self.initial) + 2, len(self.initial)
        )

    def expected_counts(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        segment_length: int = SEGMENT_LENGTH,
        counts: np.ndarray | None = None,
    ) -> np.ndarray:
        """Run the Baum-Welch E-step, accumulating into ``counts`` if provided.

        The result has one column per state. Its rows hold, in order, emission counts per symbol,
        transition counts per source state, initial state counts, and a final row whose first
        element is the total log probability of the sequences.
        """
        counts = self.no_counts() if counts is None else counts
        for segments in self._passages(symbols, offsets, segment_length).portions():
            self._backward(self._forward(symbols, segments), segments, counts)
        return counts

    def _forward(self, symbols: np.ndarray, segments: Segments) -> _Trellis:
        """Run the forward pass with periodic rescaling. ``segments`` must be longest first."""
        positions = list(_positions_by_step(segments.starts, segments.lengths))
        step_offsets = np.cumsum([0, *map(len, positions)])
        steps = [slice(*bounds) for bounds in pairwise(step_offsets.tolist())]
        symbols = symbols.take(np.concatenate(positions)).astype(np.intp)
        states = np.empty((len(symbols), len(self.initial)))
        log_scales = np.zeros(len(segments.starts))
        predicted = segments.entering
        ones = np.ones(len(self.initial))
        for t, step in enumerate(steps):
            emissions = self.emission.take(symbols[step], axis=0)
            alpha = np.multiply(
                predicted[: len(emissions)], emissions, out=states[step]
            )
            if t % _RESCALE_INTERVAL == 0:
                scales = alpha @ ones
                alpha /= scales[:, None]
                log_scales[: len(alpha)] += np.log10(scales)
            predicted = alpha.dot(self.transition)
        last = states[step_offsets[segments.lengths - 1] + np.arange(len(log_scales))]
        return _Trellis(
            steps, symbols, states, last, log_scales + np.log10(last @ ones)
        )

    def _backward(
        self, trellis: _Trellis, segments: Segments, counts: np.ndarray
    ) -> None:
        """Run the backward pass and add the expected counts to ``counts``.

        A token's backward vector is derived from the next token's posterior divided by its
        predicted distribution, so emissions and scaling factors need not be stored. Posteriors
        overwrite the trellis rows in place.
        """
        n_states = len(self.initial)
        norm = (trellis.last @ self.transition * segments.future).sum(
            axis=1, keepdims=True
        )
        ratios = segments.future / norm
        transition_t = self.transition.T.copy()
        # The loop counts a transition after every token, so subtract those past a sequence's end.
        transition_weights = -(
            trellis.last[segments.closes].T @ ratios[segments.closes]
        )
        posterior = np.empty((0, n_states))
        for step in reversed(trellis.steps):
            states = trellis.states[step]
            continuing = slice(len(posterior))
            np.divide(
                posterior,
                states[continuing].dot(self.transition),
                out=ratios[continuing],
            )
            active_ratios = ratios[: len(states)]
            transition_weights += states.T.dot(active_ratios)
            posterior = np.multiply(states, active_ratios.dot(transition_t), out=states)
        _scatter_add_rows(counts, trellis.symbols, trellis.states)
        counts[-n_states - 2 : -2] += transition_weights * self.transition
        counts[-2] += posterior[segments.opens].sum(axis=0)
        counts[-1, 0] += trellis.log10_probabilities.sum()

    def _passages(
        self, symbols: np.ndarray, offsets: np.ndarray, segment_length: int
    ) -> Segments:
        seq_lengths = np.diff(offsets)
        # Skip splitting when there is already enough parallelism across sequences.
        if seq_lengths.max() * _PARALLEL_SEQUENCES <= min(
            len(symbols), _TOKENS_PER_BATCH
        ):
            segment_length = seq_lengths.max()
        counts = -(-seq_lengths // segment_length)
        seq_ids, segment_indices = tx.spread(counts)
        starts = offsets[seq_ids] + segment_indices * segment_length
        lengths = np.minimum(offsets[seq_ids + 1] - starts, segment_length)
        forward = np.tile(self.initial, (len(starts), 1))
        backward = np.ones_like(forward)

        split_rows = np.flatnonzero(counts[seq_ids] > 1)
        split_rows = split_rows[np.argsort(-lengths[split_rows], kind="stable")]
        transfers = np.zeros((len(starts), *self.transition.shape))
        for batch in np.array_split(
            split_rows, 1 + len(split_rows) // _TRANSFERS_IN_CACHE
        ):
            transfers[batch] = self._transfers(symbols, starts[batch], lengths[batch])
        order = np.argsort(-counts, kind="stable")
        boundaries = list(
            _positions_by_step((counts.cumsum() - counts)[order], counts[order] - 1)
        )
        for idx in boundaries:
            forward[idx + 1] = _normalise_rows(
                np.einsum("pi,pij->pj", forward[idx], transfers[idx])
            )
        for idx in reversed(boundaries):
            backward[idx] = _normalise_rows(
                np.einsum("pij,pj->pi", transfers[idx + 1], backward[idx + 1])
            )
        is_last = segment_indices + 1 == counts[seq_ids]
        return Segments(
            starts, lengths, forward, backward, segment_indices == 0, is_last
        )

    def _transfers(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute each segment's transfer matrix. Segments must be sorted longest first.

        Entry ``(i, j)`` is proportional to P(segment symbols, next state j | first state i).
        """
        n_states = len(self.initial)
        # Keep segments on the last axis so that each step is one large matrix multiplication.
        transfers = np.tile(np.eye(n_states)[:, :, None], len(starts))
        active = transfers
        transition_t = self.transition.T.copy()
        for t, positions in enumerate(_positions_by_step(starts, lengths)):
            transfers[:, :, len(positions) : active.shape[2]] = active[
                :, :, len(positions) :
            ]
            emissions = self.emission.take(symbols[positions], axis=0).T.copy()
            if t % _RESCALE_INTERVAL == 0:
                emissions /= active.sum(axis=(0, 1))[: len(positions)]
            active = active[:, :, : len(positions)] * emissions[:, None, :]
            active = (transition_t @ active.reshape(n_states, -1)).reshape(active.shape)
        transfers[:, :, : active.shape[2]] = active
        return transfers.transpose()


def _positions_by_step(starts: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the positions of active segments at each time step. ``lengths`` must be descending."""
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    return (
        starts[:n_active] + step for step, n_active in enumerate(active_counts.tolist())
    )


def _scatter_add_rows(counts: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to ``counts`` in place at indices ``rows``, which may contain duplicates.

    Scattering individual elements is by far the fastest approach, and a complex view adds two
    columns at once. The first column loads many rows from memory in parallel, so the remaining
    columns hit the CPU cache.
    """
    dtype = np.float64 if counts.shape[1] % 2 else np.complex128
    flat_counts = counts.view(dtype).reshape(-1)
    values = values.view(dtype)
    for start in range(0, len(rows), _ROWS_IN_CACHE):
        batch = slice(start, start + _ROWS_IN_CACHE)
        row_offsets = rows[batch] * values.shape[1]
        for column, increments in enumerate(values[batch].T):
            np.add.at(flat_counts[column:], row_offsets, increments)


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)

"""Hidden Markov model over integer symbols, using the scaled forward-backward algorithm (Rabiner, 1989).

Sequences are processed in batches, with one vectorized operation per time step. Long sequences are split into segments
to avoid one iteration per symbol. Each segment reduces to a small transfer matrix, and chaining these gives the exact
forward and backward vectors at every segment boundary. The segments can then be batched like short sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wagelens.llm import arrays

# Sequences longer than this are split into segments.
LONGEST_UNCUT = 2048
SEGMENT_SYMBOLS = 512
# Number of symbols whose forward vectors are kept in memory at once.
_SYMBOLS_PER_PASS = 1 << 20
# Additive smoothing for expected counts, so that no transition or emission has zero probability.
_PSEUDO_COUNT = 0.01


class Counts(NamedTuple):
    """Expected counts of initial states, transitions (from, to) and emissions (state, symbol)."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


class Model(NamedTuple):
    """Initial, transition and emission probabilities, with the same layout as ``Counts``."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def estimated(cls, counts: Counts) -> Model:
        """Estimate a model from expected counts (the M-step of Baum-Welch)."""
        smoothed = (table + _PSEUDO_COUNT for table in counts)
        return cls(*(table / table.sum(axis=-1, keepdims=True) for table in smoothed))

    @classmethod
    def seeded(cls, frequencies: np.ndarray, n_states: int, seed: int) -> Model:
        """Initialize a model for training, with strong self-transitions and random emission weights per state."""
        emission_weights = (
            np.random.default_rng(seed)
            .dirichlet(np.full(n_states, 0.5), len(frequencies))
            .T
        )
        transition_counts = np.eye(n_states) * 50 * n_states + 1
        return cls.estimated(
            Counts(np.ones(n_states), transition_counts, emission_weights * frequencies)
        )


def log_likelihoods(
    model: Model, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the natural log of each sequence's probability, marginalized over all state paths."""
    segments = _Segments(model, symbols, offsets)
    totals = np.zeros(len(segments.row))
    for group in segments.groups():
        for _, _, scale in _forward(
            model, segments.prior[:, group], segments.steps(group)
        ):
            totals[group[: len(scale)]] += np.log(scale)
    return np.bincount(segments.row, totals, len(offsets) - 1)


def expected_counts(model: Model, symbols: np.ndarray, offsets: np.ndarray) -> Counts:
    """Compute expected counts (the E-step of Baum-Welch). Counts are additive across sequences.

    The scaled vectors use single precision to halve the work, while sums are accumulated in double precision.
    """
    initial, transition_sums, emissions = (np.zeros_like(table) for table in model)
    model = Model(*(table.astype(np.float32) for table in model))
    segments = _Segments(model, symbols, offsets)
    for group in segments.groups():
        forward = list(_forward(model, segments.prior[:, group], segments.steps(group)))
        backward = np.ascontiguousarray(segments.future[:, group])
        is_last = segments.is_last[group]
        n_symbols = segments.length[group].sum()
        observations, occupancy = np.empty(n_symbols, np.int64), np.empty(
            (len(initial), n_symbols), np.float32
        )
        n_active = n_filled = 0
        while forward:
            step, alpha, scale = forward.pop()
            n = len(step)
            beta = model.transitions @ backward[:, :n]
            if n > n_active:
                # Start the backward pass for segments that end here. No transition follows a sequence's last symbol.
                ending = slice(n_active, n)
                total = (alpha[:, ending] * beta[:, ending]).sum(axis=0)
                beta[:, ending] /= total
                backward[:, ending] *= ~is_last[ending] / total
            gamma = np.multiply(alpha, beta, out=occupancy[:, n_filled : n_filled + n])
            transition_sums += alpha @ backward[:, :n].T
            beta *= model.emissions.take(step, axis=1)
            np.divide(beta, scale, out=backward[:, :n])
            observations[n_filled : n_filled + n], n_active, n_filled = (
                step,
                n,
                n_filled + n,
            )
        initial += gamma @ segments.is_first[group]
        emissions += [
            np.bincount(observations, weights, emissions.shape[1])
            for weights in occupancy
        ]
    return Counts(initial, transition_sums * model.transitions, emissions)


class _Segments:
    """Sequences split into segments, with the forward and backward vectors at each segment boundary.

    ``prior`` is the distribution of a segment's first state given all preceding symbols. ``future`` is proportional
    to the probability of all subsequent symbols given the first state after the segment.
    """

    def __init__(self, model: Model, symbols: np.ndarray, offsets: np.ndarray) -> None:
        self._symbols = symbols
        lengths = np.diff(offsets)
        max_lengths = np.where(lengths > LONGEST_UNCUT, SEGMENT_SYMBOLS, LONGEST_UNCUT)
        self.row, relative_start, self.length = arrays.cut(lengths, max_lengths)
        self._start = offsets[self.row] + relative_start
        self.is_first, self.is_last = (
            relative_start == 0,
            self._start + self.length == offsets[self.row + 1],
        )
        self.prior = np.tile(model.initial[:, None], len(self.row))
        self.future = np.ones_like(self.prior)

        chained = np.flatnonzero(~(self.is_first & self.is_last))
        transfer_matrices = {}
        for group in self.groups(chained):
            transfer_matrices.update(zip(group.tolist(), self._products(model, group)))
        for segment in np.flatnonzero(~self.is_last).tolist():
            forward = transfer_matrices[segment] @ self.prior[:, segment]
            self.prior[:, segment + 1] = forward / forward.sum()
        for segment in np.flatnonzero(~self.is_first)[::-1].tolist():
            backward = self.future[:, segment] @ transfer_matrices[segment]
            self.future[:, segment - 1] = backward / backward.sum()

    def groups(self, indices: np.ndarray | None = None) -> Iterator[np.ndarray]:
        """Group segments of similar length into batches, longest first."""
        indices = np.arange(len(self.row)) if indices is None else indices
        longest_first = indices[np.argsort(-self.length[indices], kind="stable")]
        return (
            longest_first[chunk]
            for chunk in arrays.chunk_by_size(
                self.length[longest_first], _SYMBOLS_PER_PASS
            )
        )

    def steps(self, group: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the symbols of the group's active segments at each time step."""
        starts = self._start[group]
        lengths = self.length[group]
        for time, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        ):
            yield self._symbols[starts[:n_active] + time]

    def _products(self, model: Model, group: np.ndarray) -> np.ndarray:
        """Return each segment's transfer matrix, proportional to P(symbols, next state | first state)."""
        n_states = len(model.initial)
        final = np.tile(
            np.eye(n_states, dtype=model.initial.dtype)[:, :, None], len(group)
        )
        running = final.copy()
        for step in self.steps(group):
            if len(step) < running.shape[2]:
                final[:, :, : running.shape[2]] = running
                running = running[:, :, : len(step)]
            rescaled = model.emissions.take(step, axis=1) / running.sum(axis=(0, 1))
            emitted = running * rescaled[:, None, :]
            running = (model.transitions.T @ emitted.reshape(n_states, -1)).reshape(
                emitted.shape
            )
        final[:, :, : running.shape[2]] = running
        return final.transpose(2, 0, 1)


def _forward(
    model: Model, prior: np.ndarray, steps: Iterator[np.ndarray]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each step's symbols, filtered state distribution and scale (the symbols' conditional probability)."""
    for step in steps:
        alpha = model.emissions.take(step, axis=1)
        alpha *= prior[:, : len(step)]
        scale = alpha.sum(axis=0)
        alpha /= scale
        prior = model.transitions.T @ alpha
        yield step, alpha, scale

"""Plan sequence packing from a histogram of chunk lengths (Krell et al., 2021).

All combinations of a few lengths that fill the window are enumerated. Non-negative least squares finds the repeat
counts that best match the histogram. The counts are rounded, and the remaining chunks are packed with best-fit
decreasing. Runtime and plan size are bounded by the window length, regardless of the number of chunks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# For the solver, lengths are rounded up into at most this many bins. Packing itself uses the exact lengths.
LENGTH_CLASSES = 256


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences. Each ``(length, copies)`` slot, in order, holds ``copies`` chunks."""

    slots: tuple[tuple[int, int], ...]
    repeats: int

    @property
    def filled(self) -> int:
        """The number of tokens in one sequence with this pattern."""
        return sum(length * copies for length, copies in self.slots)


def plan_packing(histogram: np.ndarray, depth: int = 3) -> list[PackingPattern]:
    """Return patterns that use each chunk exactly once.

    ``histogram[n]`` is the number of chunks with ``n`` tokens, and its last index is the window length.
    """
    remaining = histogram.astype(np.int64)
    return pack_best_fit(solve_patterns(remaining, depth), remaining)


def solve_patterns(remaining: np.ndarray, depth: int) -> list[PackingPattern]:
    """Return the rounded NNLS solution, capped by the available chunks. Decrements ``remaining`` in place."""
    window = len(remaining) - 1
    bin_width = -(-window // LENGTH_CLASSES)
    bins = [
        range(size * bin_width, (size - 1) * bin_width, -1)
        for size in range(1, window // bin_width + 1)
    ]
    bin_counts = np.array([remaining[lengths].sum() for lengths in bins], float)
    candidates = [
        sizes
        for sizes in integer_partitions(len(bins), depth)
        if all(bin_counts[size - 1] for size in sizes)
    ]
    packing_matrix = np.zeros((len(bins), len(candidates)))
    for column, sizes in enumerate(candidates):
        np.add.at(packing_matrix[:, column], np.array(sizes) - 1, 1)
    repeats = np.rint(nnls(packing_matrix, bin_counts)).astype(np.int64)
    patterns = []
    for column in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        repeat_limits = (
            remaining[bins[size - 1]].sum() // copies
            for size, copies in Counter(candidates[column]).items()
        )
        new_patterns = [PackingPattern((), int(min(repeats[column], *repeat_limits)))]
        for size in candidates[column]:
            new_patterns = [
                extended
                for pattern in new_patterns
                for extended in _extend_pattern(pattern, bins[size - 1], remaining)
            ]
        patterns += new_patterns
    return patterns


def integer_partitions(
    total: int, depth: int, max_part: int | None = None
) -> Iterator[tuple[int, ...]]:
    """Yield every partition of ``total`` into at most ``depth`` positive integers, with parts in non-increasing order."""
    if total == 0:
        yield ()
    elif depth:
        for first in range(min(total, max_part or total), -(-total // depth) - 1, -1):
            yield from (
                (first, *rest)
                for rest in integer_partitions(total - first, depth - 1, first)
            )


def nnls(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the ``x >= 0`` that minimises ``|matrix @ x - target|``, using the Lawson-Hanson active-set method.

    The solution has no more non-zero entries than the matrix has rows, so rounding it introduces little error.
    """
    active, values = np.zeros(0, np.int64), np.zeros(0)
    rows, columns = np.nonzero(matrix)
    entries = matrix[rows, columns]
    tolerance = 1e-9 * max(np.abs(target).max(), 1)
    for _ in range(3 * matrix.shape[1]):
        residual = target - matrix[:, active] @ values
        neg_gradient = np.bincount(columns, entries * residual[rows], matrix.shape[1])
        neg_gradient[active] = 0
        if neg_gradient.max() <= tolerance:
            break
        active, values = np.append(active, neg_gradient.argmax()), np.append(
            values, 0.0
        )
        while True:
            submatrix = matrix[:, active]
            unconstrained = np.linalg.solve(
                submatrix.T @ submatrix, submatrix.T @ target
            )
            negative = np.flatnonzero(unconstrained < 0)
            if not len(negative):
                values = unconstrained
                break
            step_sizes = values[negative] / (values[negative] - unconstrained[negative])
            values = np.maximum(values + step_sizes.min() * (unconstrained - values), 0)
            active, values = (
                np.delete(array, negative[step_sizes.argmin()])
                for array in (active, values)
            )
    solution = np.zeros(matrix.shape[1])
    solution[active] = values
    return solution


def pack_best_fit(
    patterns: list[PackingPattern], remaining: np.ndarray
) -> list[PackingPattern]:
    """Pack the ``remaining`` chunks, longest first, into the fullest sequences they fit, adding sequences as needed."""
    window = len(remaining) - 1
    by_capacity: list[list[PackingPattern]] = [[] for _ in range(window + 1)]

    def add_pattern(pattern: PackingPattern) -> None:
        if pattern.repeats and pattern.slots:
            by_capacity[window - pattern.filled].append(pattern)

    for pattern in patterns:
        add_pattern(pattern)
    for length in range(window, 0, -1):
        n_pending = int(remaining[length])
        while n_pending:
            capacity = next(
                (
                    capacity
                    for capacity in range(length, window)
                    if by_capacity[capacity]
                ),
                window,
            )
            best_fit = (
                by_capacity[capacity].pop()
                if capacity < window
                else PackingPattern((), n_pending)
            )
            copies = min(capacity // length, n_pending)
            repeats = min(best_fit.repeats, n_pending // copies)
            add_pattern(PackingPattern((*best_fit.slots, (length, copies)), repeats))
            add_pattern(PackingPattern(best_fit.slots, best_fit.repeats - repeats))
            n_pending -= copies * repeats
    return [pattern for group in by_capacity for pattern in group]


def _extend_pattern(
    pattern: PackingPattern, lengths: range, remaining: np.ndarray
) -> Iterator[PackingPattern]:
    """Append one chunk from a length bin to each of a pattern's sequences, splitting the pattern by exact length."""
    n_pending = pattern.repeats
    for length in lengths:
        if n_assigned := int(min(n_pending, remaining[length])):
            remaining[length] -= n_assigned
            n_pending -= n_assigned
            yield PackingPattern((*pattern.slots, (length, 1)), n_assigned)

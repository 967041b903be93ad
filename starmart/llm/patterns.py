"""Build a sequence packing plan from a length histogram using non-negative least squares.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021): enumerate
the patterns of a few lengths that fill a sequence, fit their repeat counts to the histogram, round
the counts, and pack the residual pieces. The cost depends on the capacity, not on the corpus size.

Exact lengths would produce billions of patterns, so similar lengths are bucketed into classes.
Actual lengths are then selected from each class, and the last slot of a pattern takes the longest
piece that fits, which compensates for the rounding.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

_LENGTH_CLASSES = 64


class Run(NamedTuple):
    """A placement of equal-length pieces across a range of consecutive sequences.

    Each sequence in the range holds ``per_sequence`` pieces, starting at ``offset``.
    """

    length: int
    first_sequence: int
    sequences: int
    per_sequence: int
    offset: int


def plan_runs(
    histogram: Mapping[int, int], capacity: int, pattern_size: int
) -> list[Run]:
    """Return runs that place exactly the pieces in the length ``histogram``, shortest first."""
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    plan = _PackingPlan(histogram, capacity)
    for pattern, repeats in fit_patterns(histogram, capacity, pattern_size):
        plan.follow(pattern, repeats)
    plan.pack_residuals()
    return sorted(plan.runs)


def fit_patterns(
    histogram: Mapping[int, int], capacity: int, pattern_size: int
) -> list[tuple[tuple[int, ...], int]]:
    """Return patterns of up to ``pattern_size`` length classes with their rounded repeat counts."""
    max_class = _length_class(capacity, capacity)
    class_counts = np.zeros(max_class + 1)
    for length, count in histogram.items():
        class_counts[_length_class(length, capacity)] += count
    nonempty_classes = [
        length_class
        for length_class in range(max_class, 0, -1)
        if class_counts[length_class]
    ]
    patterns = list(_integer_partitions(max_class, nonempty_classes, pattern_size))
    if not patterns:
        return []
    packing_matrix = np.zeros((max_class + 1, len(patterns)))
    for column, pattern in enumerate(patterns):
        packing_matrix[:, column] = np.bincount(pattern, minlength=max_class + 1)
    # Pieces in class 0 are too short to include in the fit; they fill gaps as residuals.
    repeats = np.rint(nnls(packing_matrix[1:], class_counts[1:]))
    return [(patterns[index], int(repeats[index])) for index in np.flatnonzero(repeats)]


def nnls(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the ``x >= 0`` that minimizes ``||matrix @ x - target||`` (Lawson and Hanson, 1974)."""
    x = np.zeros(matrix.shape[1])
    squared_error = np.inf
    while True:
        residual = target - matrix[:, x > 0] @ x[x > 0]
        dual = np.where(x > 0, 0, matrix.T @ residual)
        if (
            dual.max() <= 1e-10 * np.linalg.norm(target)
            or residual @ residual >= squared_error
        ):
            return x
        squared_error = residual @ residual
        passive_set = np.append(np.flatnonzero(x), dual.argmax())
        while (
            candidate := np.linalg.lstsq(matrix[:, passive_set], target)[0]
        ).min() < 0:
            # Step towards the unconstrained solution until a coefficient reaches zero, then remove
            # that coefficient from the passive set.
            infeasible = np.flatnonzero(candidate < 0)
            step_sizes = x[passive_set[infeasible]] / (
                x[passive_set[infeasible]] - candidate[infeasible]
            )
            x[passive_set] += step_sizes.min() * (candidate - x[passive_set])
            x[passive_set[infeasible[step_sizes.argmin()]]] = 0
            passive_set = np.delete(passive_set, infeasible[step_sizes.argmin()])
        x[passive_set] = candidate


def _length_class(length: int, capacity: int) -> int:
    return int(length * min(_LENGTH_CLASSES, capacity) / capacity + 0.5)


def _integer_partitions(
    total: int, sizes: Sequence[int], max_parts: int
) -> Iterator[tuple[int, ...]]:
    """Yield the partitions of ``total`` into at most ``max_parts`` values from ``sizes``.

    ``sizes`` must be in descending order. A size may be used more than once.
    """
    for index, size in enumerate(sizes):
        if size * max_parts < total:
            return
        if size == total:
            yield (size,)
        elif size < total:
            yield from (
                (size, *rest)
                for rest in _integer_partitions(
                    total - size, sizes[index:], max_parts - 1
                )
            )


class _PackingPlan:
    """Packs ranges of sequences with the same layout, so one step places any number of pieces."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.runs: list[Run] = []
        self._capacity = capacity
        self._left = dict(histogram)
        self._lengths = sorted(histogram)
        self._gaps: list[tuple[int, int, int]] = (
            []
        )  # (free space, first sequence, sequence count)
        self._sequences = 0

    def follow(self, pattern: Sequence[int], repeats: int) -> None:
        """Fill up to ``repeats`` new sequences using ``pattern``, while matching pieces remain."""
        while repeats and (lengths := self._draw(pattern)):
            num_sequences = min(
                repeats, *(self._left[n] // lengths.count(n) for n in lengths)
            )
            free_space = self._capacity
            first_id = self._open(num_sequences)
            for length in lengths:
                free_space = self._place(length, 1, free_space, first_id, num_sequences)
            insort(self._gaps, (free_space, first_id, num_sequences))
            repeats -= num_sequences

    def pack_residuals(self) -> None:
        """Pack the remaining pieces by best-fit decreasing, opening new sequences as needed."""
        while self._lengths:
            length = self._lengths[-1]
            gap_index = bisect_left(self._gaps, (length,))
            if gap_index < len(self._gaps):
                free_space, first_id, num_available = self._gaps.pop(gap_index)
            else:
                num_available = max(self._left[length] // (self._capacity // length), 1)
                free_space = self._capacity
                first_id = self._open(num_available)
            per_sequence = min(free_space // length, self._left[length])
            num_sequences = min(num_available, self._left[length] // per_sequence)
            if num_sequences < num_available:
                insort(
                    self._gaps,
                    (
                        free_space,
                        first_id + num_sequences,
                        num_available - num_sequences,
                    ),
                )
            insort(
                self._gaps,
                (
                    self._place(
                        length, per_sequence, free_space, first_id, num_sequences
                    ),
                    first_id,
                    num_sequences,
                ),
            )

    def _draw(self, pattern: Sequence[int]) -> list[int]:
        """Return actual lengths for ``pattern``, or ``[]`` if remaining pieces cannot fill it."""
        selected: list[int] = []
        for slot, length_class in enumerate(pattern, 1):
            end = bisect_right(self._lengths, self._capacity - sum(selected))
            is_filler_slot = 1 < slot == len(pattern)
            if not is_filler_slot:
                end = min(
                    end, bisect_right(self._lengths, length_class, key=self._class)
                )
            while end and self._left[self._lengths[end - 1]] == selected.count(
                self._lengths[end - 1]
            ):
                end -= 1
            if not end or not (
                is_filler_slot or self._class(self._lengths[end - 1]) == length_class
            ):
                return []
            selected.append(self._lengths[end - 1])
        return selected if self._class(self._capacity - sum(selected)) == 0 else []

    def _class(self, length: int) -> int:
        return _length_class(length, self._capacity)

    def _open(self, num_sequences: int) -> int:
        self._sequences += num_sequences
        return self._sequences - num_sequences

    def _place(
        self,
        length: int,
        per_sequence: int,
        free_space: int,
        first_id: int,
        num_sequences: int,
    ) -> int:
        """Add ``per_sequence`` pieces to each sequence in a range; return the free space left."""
        self.runs.append(
            Run(
                length,
                first_id,
                num_sequences,
                per_sequence,
                self._capacity - free_space,
            )
        )
        self._left[length] -= per_sequence * num_sequences
        if not self._left[length]:
            del self._lengths[bisect_left(self._lengths, length)]
        return free_space - per_sequence * length

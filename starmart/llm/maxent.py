"""NumPy implementation of a hashed maximum-entropy model with a hierarchical softmax.

Every symbol is a leaf in a tree of classes, with rarer symbols placed deeper. Each node has its
own small softmax (Goodman, "Classes for Fast Maximum Entropy Training", 2001), whose logits are
the log unigram mass plus one weight row per feature. Rows are indexed by hashing the feature with
the node (Mikolov et al., 2011). The tree and the weight table grow with the number of symbols.

A node's child slots are called *cells* and are numbered from ``FAN_OUT * node``. The root is node
0. A *decision* is the selection of one child on the path from the root to a symbol's leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import count

import numpy as np

_DIGIT_BITS = 4
FAN_OUT = 1 << _DIGIT_BITS

# Lookback distances of each feature: the bigram, the trigram and the one-token skip-gram.
FEATURES = ((1,), (1, 2), (2,))

_MIN_ROWS = 1 << 17
_SOFT_MAX_ROWS = 1 << 19
_BATCH_TOKENS = 2048
_CACHED_CHOICES = 1024
_BEFORE_START = np.uint64(1 << 32)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ONES = np.ones(FAN_OUT, np.float32)
_ROW = np.dtype((np.void, _ONES.nbytes))


@dataclass
class MaxEnt:
    """A model with ``weights`` and a count of ``visits`` per hashed row, and ``priors`` per node.

    ``leaves`` maps each symbol to its cell, and ``branches`` maps each node to its cell.
    """

    weights: np.ndarray
    visits: np.ndarray
    priors: np.ndarray
    leaves: np.ndarray
    branches: np.ndarray

    @classmethod
    def unigram(cls, masses: np.ndarray, hash_bits: int | None = None) -> MaxEnt:
        """Create a context-independent model with probabilities proportional to ``masses``.

        If ``hash_bits`` is omitted, the table has a row per symbol up to a soft limit, and always
        at least one weight per feature and symbol. A larger table has fewer n-gram collisions.
        """
        if hash_bits is None:
            required_rows = len(FEATURES) * len(masses) // FAN_OUT
            hash_bits = (
                max(_MIN_ROWS, min(len(masses), _SOFT_MAX_ROWS), required_rows) - 1
            ).bit_length()
        num_rows = 1 << hash_bits
        return cls(
            _aligned_zeros(num_rows), np.zeros(num_rows, np.int64), *_build_tree(masses)
        )

    def __getstate__(self) -> dict:
        """Pickle only visited weight rows, as float16, as executors keep each broadcast on disk."""
        return vars(
            replace(self, weights=self.weights[self.visits > 0].astype(np.float16))
        )

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state, weights=_aligned_zeros(len(state["visits"])))
        self.weights[self.visits > 0] = state["weights"]

    def copy(self) -> MaxEnt:
        weights = _aligned_zeros(len(self.weights))
        priors = _aligned_zeros(len(self.priors))
        weights[:], priors[:] = self.weights, self.priors
        return replace(self, weights=weights, priors=priors, visits=self.visits.copy())

    def log10_probabilities(
        self, symbols: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each symbol given the preceding symbols in its text.

        ``text_offsets`` holds the start index of each text in ``symbols``.
        """
        (priors, factors), batch_log_probs = self._factors, []
        for token_indices, rows, nodes, targets in self._batches(symbols, text_offsets):
            masses = _gather_rows(priors, nodes)
            for feature_rows in rows:
                masses *= _gather_rows(factors, feature_rows)
            probabilities = masses.take(targets) / (masses @ _ONES)
            batch_log_probs.append(
                np.bincount(token_indices, np.log10(probabilities, dtype=np.float64))
            )
        return np.concatenate(batch_log_probs)

    def learn(
        self, symbols: np.ndarray, text_offsets: np.ndarray, learning_rate: float
    ) -> None:
        """Take one gradient step per batch. A row's step size decays as ``1 / sqrt(visits)``."""
        vars(self).pop("_factors", None)
        for _, rows, nodes, targets in self._batches(symbols, text_offsets):
            visits_before = self.visits.take(rows)
            np.add.at(self.visits, rows.ravel(), 1)
            visits_after = self.visits.take(rows)
            # Cap the update of a frequently visited row at the mean of its gradients in the batch.
            batch_visits = (visits_after - visits_before).astype(np.float32)
            step_sizes = -1 / np.maximum(
                np.sqrt(visits_after.astype(np.float32)) / learning_rate, batch_visits
            )
            errors = self._move_single(
                rows, nodes, targets, step_sizes * (batch_visits == 1)
            )
            repeated = np.flatnonzero(batch_visits > 1)
            gradients = errors.take(repeated, axis=0, mode="wrap")
            self._scatter(
                rows.take(repeated), _scale_rows(gradients, step_sizes.take(repeated))
            )

    def _move_single(
        self,
        rows: np.ndarray,
        nodes: np.ndarray,
        targets: np.ndarray,
        step_sizes: np.ndarray,
    ) -> np.ndarray:
        """Update the rows visited once in a batch and return the errors by decision and child.

        No other decision reads such a row, so it is written back while still in the CPU cache.
        ``step_sizes`` must be zero for all other rows.
        """
        errors = np.empty((len(nodes), FAN_OUT), np.float32)
        # Avoid a final chunk of size 1: it is summed by another routine that rounds differently.
        bounds = [
            0,
            *range(_CACHED_CHOICES, len(nodes) - 1, _CACHED_CHOICES),
            len(nodes),
        ]
        for chunk in map(slice, bounds, bounds[1:]):
            chunk_rows = rows[:, chunk].copy()
            weights = _gather_rows(self.weights, chunk_rows)
            scores = _gather_rows(self.priors, nodes[chunk])
            for feature_weights in weights:
                scores += feature_weights
            np.exp(scores, out=scores)
            errors[chunk] = _scale_rows(scores, 1 / (scores @ _ONES))
            errors.ravel()[targets[chunk]] -= 1
            weights += _scale_rows(errors[chunk], step_sizes[:, chunk])
            _as_row_view(self.weights).put(chunk_rows, _as_row_view(weights))
        return errors

    def _scatter(self, rows: np.ndarray, deltas: np.ndarray) -> None:
        """Scatter-add ``deltas`` to the weights at ``rows``, which may contain duplicates."""
        # Viewing each pair of weights as one complex number halves the scattered writes.
        weight_pairs = self.weights.view(np.complex64).ravel()
        pairs_per_row = FAN_OUT // 2
        row_offsets = rows * pairs_per_row
        for pair_index, pair_deltas in enumerate(deltas.view(np.complex64).T):
            np.add.at(weight_pairs[pair_index:], row_offsets, pair_deltas)

    @cached_property
    def _factors(self) -> tuple[np.ndarray, ...]:
        """The exponentiated priors and weights, cached so that scoring only has to multiply."""
        return tuple(
            np.exp(table, out=_aligned_zeros(len(table)))
            for table in (self.priors, self.weights)
        )

    def _batches(
        self, symbols: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Yield batches of decisions as (token indices, weight rows by feature, nodes, targets).

        Targets are the flat indices of the correct children in a (decision, child) array.
        """
        contexts = _hash_contexts(symbols, text_offsets)
        hash_shift = np.uint64(65 - len(self.weights).bit_length())
        for start in range(0, len(symbols), _BATCH_TOKENS):
            token_indices, cells = self._choices(symbols[start : start + _BATCH_TOKENS])
            nodes = cells >> _DIGIT_BITS
            child_indices = cells & (FAN_OUT - 1)
            rows = _mix_hash(
                contexts.take(start + token_indices, axis=1), nodes.view(np.uint64)
            )
            rows >>= hash_shift
            yield token_indices, rows.view(np.int64), nodes, np.arange(
                len(cells)
            ) * FAN_OUT + child_indices

    def _choices(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token index and cell of every decision on each symbol's leaf-to-root path."""
        token_indices = [np.arange(len(symbols))]
        cells = [self.leaves.take(symbols)]
        while len(below_root := np.flatnonzero(cells[-1] >= FAN_OUT)):
            token_indices.append(token_indices[-1].take(below_root))
            cells.append(self.branches.take(cells[-1].take(below_root) >> _DIGIT_BITS))
        return np.concatenate(token_indices), np.concatenate(cells, dtype=np.int64)


def _aligned_zeros(num_rows: int) -> np.ndarray:
    """Allocate a zeroed table with one row per cache line. By default, rows would span two."""
    buffer = np.zeros((num_rows + 1) * _ROW.itemsize, np.uint8)
    aligned = buffer[-buffer.ctypes.data % _ROW.itemsize :][: num_rows * _ROW.itemsize]
    return aligned.view(np.float32).reshape(num_rows, FAN_OUT)


def _gather_rows(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Gather ``rows`` from ``table``, prefetching one value of each so cache misses overlap."""
    table.take(rows * FAN_OUT)
    return table.take(rows, axis=0)


def _scale_rows(rows: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply each row by its factor. NumPy broadcasting is slow for rows this short."""
    return np.einsum("ij,...i->...ij", rows, factors)


def _as_row_view(weights: np.ndarray) -> np.ndarray:
    return weights.view(_ROW).ravel()


def _code_lengths(masses: np.ndarray) -> np.ndarray:
    """Return Shannon code lengths, rounded down as far as the Kraft inequality allows."""
    lengths = np.log2(masses.sum() / masses, dtype=np.float32) / _DIGIT_BITS
    candidates = (
        np.ceil(lengths + shift).clip(1).astype(np.uint8)
        for shift in count(-0.75, 1 / 16)
    )
    return next(
        depths
        for depths in candidates
        if np.polyval(np.bincount(depths)[::-1], 1 / FAN_OUT) <= 1
    )


def _build_tree(masses: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the class tree and return its priors, leaves and branches.

    Each level's cells hold its symbols first, followed by the nodes of the next level.
    """
    depths = _code_lengths(masses)
    levels, node_masses = [], np.empty(0)
    for depth in range(depths.max(), 0, -1):
        cells = np.append(masses[depths == depth], node_masses)
        nodes = np.pad(cells, (0, -len(cells) % FAN_OUT)).reshape(-1, FAN_OUT)
        node_masses = nodes.sum(axis=1)
        levels.insert(
            0, np.log((nodes + 1e-12) / node_masses[:, None]).astype(np.float32)
        )

    leaves = np.empty(len(masses), np.uint32)
    branches = [np.zeros(1, np.uint32)]
    first_cell = 0
    for depth, (level, next_level) in enumerate(
        zip(levels, [*levels[1:], ()], strict=True), 1
    ):
        level_symbols = np.flatnonzero(depths == depth)
        cells = np.arange(
            first_cell,
            first_cell + len(level_symbols) + len(next_level),
            dtype=np.uint32,
        )
        leaves[level_symbols] = cells[: len(level_symbols)]
        branches.append(cells[len(level_symbols) :])
        first_cell += level.size
    return np.vstack(levels), leaves, np.concatenate(branches)


def _hash_contexts(symbols: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Hash each feature's context at every token position."""
    history = [symbols.astype(np.uint64)]
    for _ in range(max(map(max, FEATURES))):
        history.append(np.roll(history[-1], 1))
        history[-1][text_offsets] = _BEFORE_START
    contexts = np.empty((len(FEATURES), len(symbols)), np.uint64)
    for feature_index, distances in enumerate(FEATURES):
        contexts[feature_index] = (feature_index + 1) << 40
        for distance in distances:
            _mix_hash(contexts[feature_index], history[distance])
    return contexts


def _mix_hash(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Mix ``value`` into the hash ``state`` in place and return ``state``."""
    state ^= value
    state *= _MULTIPLIER
    state ^= state >> np.uint64(32)
    state *= _MULTIPLIER
    return state

"""A k-nearest-neighbours classifier for document quality.

Texts are compared in a latent semantic space, spanned by the top singular vectors of the n-gram
features of a bounded sample of labelled rows. The sample's embeddings are broadcast, and every
document is compared with all of them, block by block. The corpus is read once and not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.batches import map_texts, select_texts
from starmart.llm.features import SparseRows, hash_ngrams, collect_labelled_sample

_REFERENCES_PER_BLOCK = 2048
_POWER_ITERATIONS = 3
# Weight of the prior (the overall positive rate). It only matters if no neighbour is similar.
_PRIOR_WEIGHT = 1e-6


@dataclass(frozen=True)
class NeighbourModel:
    """A k-nearest-neighbours model in a latent semantic space.

    ``basis`` projects n-gram features into that space, and ``voters`` holds the unit-length
    embeddings of the labelled reference documents.
    """

    basis: np.ndarray
    voters: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _unit_vectors(
            hash_ngrams(texts, len(self.basis).bit_length() - 1), self.basis
        )

    def scores(self, texts: pa.Array) -> list[np.ndarray]:
        similarities, labels = self._nearest(self.embed(texts))
        weights = similarities.clip(0, None).astype(np.float64)
        prior = self.labels.mean() if len(self.labels) else 0.5
        weighted_votes = (weights * labels).sum(axis=1) + _PRIOR_WEIGHT * prior
        return [weighted_votes / (weights.sum(axis=1) + _PRIOR_WEIGHT)]

    def _nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cosine similarities and labels of each vector's nearest neighbours."""
        similarities = labels = np.empty((len(vectors), 0), np.float32)
        for start in range(0, len(self.voters), _REFERENCES_PER_BLOCK):
            block = slice(start, start + _REFERENCES_PER_BLOCK)
            block_similarities = vectors @ self.voters[block].T
            similarities = np.hstack([similarities, block_similarities])
            labels = np.hstack(
                [labels, np.broadcast_to(self.labels[block], block_similarities.shape)]
            )
            if similarities.shape[1] > self.neighbours:
                top_k = similarities.argpartition(-self.neighbours, axis=1)[
                    :, -self.neighbours :
                ]
                similarities, labels = (
                    np.take_along_axis(array, top_k, 1)
                    for array in (similarities, labels)
                )
        return similarities, labels


def fit_neighbour_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    dimensions: int = 64,
    neighbours: int = 9,
    hash_bits: int = 14,
) -> NeighbourModel:
    """Fit a nearest-neighbours model on at most ``max_rows`` labelled documents.

    ``labels`` must have ``doc_id`` and a 0 or 1 ``label``. The model stores at most
    ``(max_rows + 2 ** hash_bits) * dimensions`` values.
    """
    features, sample_labels = collect_labelled_sample(docs, labels, max_rows, hash_bits)
    basis = _top_singular_vectors(features, min(dimensions, max(len(features), 1)))
    return NeighbourModel(
        basis,
        _unit_vectors(features, basis),
        sample_labels.astype(np.float32),
        neighbours,
    )


def score_by_neighbours(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the cosine-weighted mean label of its neighbours.

    Rows are scored regardless of their id. A text with no similar neighbour, such as a null or
    empty one, gets the sample's mean label, or 0.5 if the sample is empty. Distance ties are broken
    in an arbitrary but deterministic order. A document in the training sample is its own nearest
    neighbour, so measure accuracy on held-out documents.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        select_texts(docs, "doc_id"),
        lambda texts: model_bc.value.scores(texts),
        "score double",
    )


def _top_singular_vectors(features: SparseRows, num_vectors: int) -> np.ndarray:
    """Find a basis of the top right singular vectors by subspace iteration (Halko et al., 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (features.width, num_vectors), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        block_products = (
            block.T @ (block @ basis) for block in _dense_blocks(features)
        )
        basis = np.linalg.qr(sum(block_products, np.zeros_like(basis))).Q
    return basis


def _unit_vectors(features: SparseRows, basis: np.ndarray) -> np.ndarray:
    vectors = np.vstack(
        [basis[:0], *(block @ basis for block in _dense_blocks(features))]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-12, None)


def _dense_blocks(features: SparseRows) -> Iterator[np.ndarray]:
    return (block.dense() for _, block in features.blocks())

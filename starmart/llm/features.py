"""Feature hashing of word and character n-grams, and bounded sampling of labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import map_texts, repartition_if_small
from starmart.operators.joins import broadcast_if_small
from starmart.sources.scratch import materialize

_SPACE = ord(" ")
_REPEAT_SLOT = 0
_BLOCK_ROWS = 256
# Odd 32-bit multipliers with well-mixed bits.
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix with row offsets ``bounds``, column indices ``slots`` and data ``values``."""

    bounds: np.ndarray
    slots: np.ndarray
    values: np.ndarray
    width: int

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def rows(self, start: int, stop: int) -> SparseRows:
        bounds = self.bounds[start : stop + 1]
        entries = slice(bounds[0], bounds[-1])
        return SparseRows(
            bounds - bounds[0], self.slots[entries], self.values[entries], self.width
        )

    def blocks(self) -> Iterator[tuple[slice, SparseRows]]:
        """Yield the rows in blocks to keep temporary arrays small."""
        for start in range(0, len(self), _BLOCK_ROWS):
            yield slice(start, start + _BLOCK_ROWS), self.rows(
                start, start + _BLOCK_ROWS
            )

    def times(self, vector: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self))
        for rows, block in self.blocks():
            products = np.append(vector.take(block.slots) * block.values, 0)
            sums[rows] = np.add.reduceat(products, block.bounds[:-1])
        return np.where(np.diff(self.bounds), sums, 0)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.width)
        for rows, block in self.blocks():
            np.add.at(
                sums,
                block.slots,
                vector[rows].repeat(np.diff(block.bounds)) * block.values,
            )
        return sums

    def dense(self) -> np.ndarray:
        matrix = np.zeros((len(self), self.width), np.float32)
        matrix[np.repeat(np.arange(len(self)), np.diff(self.bounds)), self.slots] = (
            self.values
        )
        return matrix


def hash_ngrams(texts: pa.Array, hash_bits: int) -> SparseRows:
    """Hash each text's words, word bigrams and character trigrams into ``2 ** hash_bits`` slots.

    An extra feature counts repeated bigrams within a text. Each value is the square root of the
    slot's relative frequency in the text, so rows have unit L2 norm unless the text is empty.
    """
    joined = " ".join(["", *texts.to_pylist(), ""])
    codepoints = np.frombuffer(joined.encode("utf-32-le"), np.uint32).copy()
    codepoints[(codepoints >= 9) & (codepoints <= 13)] = _SPACE
    # Trigram i is centred on codepoints[i + 1], and a text's last trigram on the space after it.
    trigrams = _mix_hashes(codepoints[:-2], codepoints[1:-1], codepoints[2:])
    lengths = pc.utf8_length(texts).to_numpy()
    text_ends = np.cumsum(lengths + 1)

    in_word = codepoints != _SPACE
    word_starts = np.flatnonzero(in_word[1:] & ~in_word[:-1])
    words = _mix_hashes(
        np.add.reduceat(trigrams * in_word[1:-1], word_starts, dtype=np.uint32)
    )
    word_rows = np.searchsorted(text_ends, word_starts, "right")
    same_text = word_rows[1:] == word_rows[:-1]
    bigrams = _mix_hashes(words[:-1], words[1:])[same_text]
    bigram_rows = word_rows[1:][same_text]
    sorted_bigrams = np.sort(bigram_rows << 32 | bigrams)
    repeat_rows = sorted_bigrams[1:][sorted_bigrams[1:] == sorted_bigrams[:-1]] >> 32

    key_type = np.uint32 if len(texts) << hash_bits < 1 << 32 else np.uint64
    row_prefixes = np.arange(len(texts) + 1, dtype=key_type) << key_type(hash_bits)
    slot_shift = np.uint32(32 - hash_bits)
    text_trigrams = np.delete(trigrams, text_ends[:-1] - 1)
    keys, counts = np.unique(
        np.concatenate(
            [
                np.repeat(row_prefixes[:-1], lengths) | text_trigrams >> slot_shift,
                row_prefixes[word_rows] | words >> slot_shift,
                row_prefixes[bigram_rows] | bigrams >> slot_shift,
                row_prefixes[repeat_rows] | _REPEAT_SLOT,
            ]
        ),
        return_counts=True,
    )
    bounds = np.searchsorted(keys, row_prefixes)
    totals = np.diff(np.append(0, counts.cumsum())[bounds]).astype(np.float32)
    values = np.sqrt(counts.astype(np.float32) / np.repeat(totals, np.diff(bounds)))
    slots = (keys & key_type((1 << hash_bits) - 1)).astype(np.int32)
    return SparseRows(bounds, slots, values, 1 << hash_bits)


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, hash_bits: int
) -> tuple[SparseRows, np.ndarray]:
    """Collect n-gram features and labels for up to ``max_rows`` documents in pseudorandom order.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored, and
    conflicts resolve to 0. The ids with the smallest hashes are sampled, so the result does not
    depend on partitioning.
    """
    sampled_labels = materialize(
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").cast("double").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = repartition_if_small(
        materialize(
            docs.select("doc_id", "text")
            .join(broadcast_if_small(sampled_labels, max_rows), "doc_id")
            .groupBy(F.xxhash64("doc_id").alias("place"), "label")
            .agg(F.expr("coalesce(min(text), '') AS text"))
        )
    )

    def extract_features(chunk: pa.Array) -> list[pa.Array]:
        features = hash_ngrams(chunk, hash_bits)
        bounds = features.bounds.astype(np.int32)
        return [
            pa.ListArray.from_arrays(bounds, arr)
            for arr in (features.slots, features.values)
        ]

    sample = map_texts(texts, extract_features, "slots array<int>, shares array<float>")
    table = sample.toArrow()
    order = table["place"].to_numpy().argsort()
    slots, values = (
        [table[name][row].values.to_numpy() for row in order]
        for name in ("slots", "shares")
    )
    features = SparseRows(
        np.cumsum([0, *map(len, slots)]),
        np.concatenate([np.empty(0, np.int32), *slots]),
        np.concatenate([np.empty(0, np.float32), *values]),
        1 << hash_bits,
    )
    return features, table["label"].to_numpy()[order]


def _mix_hashes(*parts: np.ndarray) -> np.ndarray:
    mixed = sum(
        part * factor for part, factor in zip(parts, _MULTIPLIERS, strict=False)
    )
    mixed ^= mixed >> np.uint32(15)
    return mixed * _MULTIPLIERS[1]

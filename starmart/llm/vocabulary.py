"""Language model vocabulary: exact token counts, with the frequent tokens broadcast to tasks.

A text is tokenized into ASCII-lowercased words followed by an end token. The model predicts
*symbols* (token IDs): each counted token's symbol is its frequency rank, and one extra symbol
represents out-of-vocabulary (OOV) tokens. Frequent tokens are looked up map-side, and rare tokens
are resolved with a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import (
    WORD_CHUNK_SCALE,
    Words,
    iter_chunks,
    map_batches,
    map_texts,
)
from starmart.operators.joins import join_skew_aware
from starmart.operators.numbering import number_rows
from starmart.sources.scratch import materialize, materialize_result

END = ""  # Safe as a sentinel because words are never empty.
PSEUDO_COUNT = 0.5

_CHUNKS_PER_COUNT = 64 // WORD_CHUNK_SCALE


class Tokens:
    """Dictionary-encoded tokens for a batch of texts: ``ids`` index into ``distinct``."""

    def __init__(self, texts: pa.Array):
        words = Words(pc.ascii_lower(texts))
        encoded = words.values.dictionary_encode()
        self.distinct = pa.concat_arrays(
            [encoded.dictionary, pa.array([END], words.values.type)]
        )
        self.ids = np.insert(
            encoded.indices.to_numpy(), words.per_text.cumsum(), len(encoded.dictionary)
        )
        self.per_text = words.per_text + 1


@dataclass(frozen=True)
class Vocabulary:
    """The ``frequent`` tokens in descending frequency, plus a histogram of all token counts.

    ``kinds[i]`` distinct tokens occur ``counts[i]`` times each. ``counts`` is sorted descending,
    so any symbol's count can be recovered from its rank.
    """

    frequent: pa.Array
    counts: np.ndarray
    kinds: np.ndarray

    @cached_property
    def total(self) -> int:
        return int(self.counts @ self.kinds)

    @cached_property
    def size(self) -> int:
        """The number of distinct tokens, which is also the OOV symbol."""
        return int(self.kinds.sum())

    def masses(self) -> np.ndarray:
        """Return the smoothed count of each symbol."""
        return np.append(self.counts.repeat(self.kinds), 0) + PSEUDO_COUNT

    def counts_of(self, symbols: np.ndarray) -> np.ndarray:
        return np.append(self.counts, 0)[
            self.kinds.cumsum().searchsorted(symbols, "right")
        ]

    def pack(self, texts: pa.Array) -> list:
        """Return each text's symbols as bytes, and its rare tokens, which are encoded as OOV."""
        tokens = Tokens(texts)
        frequent_indices = pc.index_in(tokens.distinct, value_set=self.frequent)
        ranks = frequent_indices.cast(pa.uint32()).fill_null(self.size).to_numpy()
        symbols = ranks[tokens.ids]
        offsets = np.append(0, tokens.per_text.cumsum())
        oov_positions = np.flatnonzero(symbols == self.size)
        rare_tokens = tokens.distinct.take(tokens.ids[oov_positions])
        return [
            [text.tobytes() for text in np.split(symbols, offsets[1:-1])],
            pa.ListArray.from_arrays(
                oov_positions.searchsorted(offsets).astype(np.int32), rare_tokens
            ),
        ]

    def unpack(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Decode a batch of ``encode_texts`` rows into symbols and each text's start offset."""
        packed = bytearray().join(chunk["text"].to_pylist())
        symbols = np.frombuffer(packed, np.uint32)
        lengths = pc.binary_length(chunk["text"]).to_numpy() // symbols.itemsize
        starts = lengths.cumsum() - lengths
        oov_positions = np.flatnonzero(symbols == self.size)
        text_indices = pc.list_parent_indices(chunk["rare"]).to_numpy()
        oov_indices, rare_symbols = (
            field.to_numpy() for field in chunk["rare"].flatten().flatten()
        )
        symbols[
            oov_positions[
                oov_positions.searchsorted(starts)[text_indices] + oov_indices
            ]
        ] = rare_symbols
        return symbols, starts


def count_tokens(texts: DataFrame, max_frequent: int) -> tuple[Vocabulary, DataFrame]:
    """Return a vocabulary storing up to ``max_frequent`` tokens and a rare-token symbol table."""
    spark = texts.sparkSession
    partial_counts = map_batches(texts, _partial_counts, "token string, count long")
    totals = partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    token_counts = materialize_result(spark, lambda: totals)
    histogram = token_counts.groupBy("count").agg(F.count("*").alias("kinds")).toArrow()
    counts, num_tokens = (
        c.to_numpy() for c in histogram.sort_by([("count", "descending")]).columns
    )
    is_frequent = F.col("count") > int(
        counts[num_tokens.cumsum() > max_frequent].max(initial=0)
    )
    sort_keys = [("count", "descending"), ("token", "ascending")]
    frequent = token_counts.filter(is_frequent).toArrow().sort_by(sort_keys)["token"]

    def build_rare_symbols() -> DataFrame:
        ranked = number_rows(
            token_counts.filter(~is_frequent), [-F.col("count"), "token"], "rank"
        )
        return ranked.selectExpr("token", f"rank - 1 + {len(frequent)} AS symbol")

    vocabulary = Vocabulary(frequent.combine_chunks(), counts, num_tokens)
    return vocabulary, materialize_result(spark, build_rare_symbols)


def encode_texts(
    texts: DataFrame, vocabulary: Broadcast[Vocabulary], rare_symbols: DataFrame
) -> DataFrame:
    """Replace ``text`` with packed symbols and add ``rare`` symbols for its OOV placeholders."""
    packed = materialize(
        map_texts(
            texts,
            lambda chunk: vocabulary.value.pack(chunk),
            "text binary, rare array<string>",
            WORD_CHUNK_SCALE,
        ).withColumn("row", F.monotonically_increasing_id())
    )
    rare_tokens = packed.select("row", F.posexplode("rare").alias("gap", "token"))
    resolved = (
        join_skew_aware(rare_tokens, rare_symbols, ["token"])
        .groupBy("row")
        .agg(F.collect_list(F.struct("gap", "symbol")).alias("rare"))
    )
    return packed.drop("rare").join(resolved, "row", "left").drop("row")


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for group in batched(
        map(_chunk_counts, iter_chunks(batches, WORD_CHUNK_SCALE)), _CHUNKS_PER_COUNT
    ):
        by_token = pa.concat_tables(group).group_by("token", use_threads=False)
        totals = by_token.aggregate([("n", "sum")])
        yield [totals["token"].combine_chunks(), totals["n_sum"].combine_chunks()]


def _chunk_counts(chunk: pa.RecordBatch) -> pa.Table:
    tokens = Tokens(chunk["text"])
    return pa.table({"token": tokens.distinct, "n": np.bincount(tokens.ids)})

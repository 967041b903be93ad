"""Train a maximum-entropy language model on a corpus and score documents with it.

Training uses iterative parameter mixing (McDonald et al., 2010). The documents are split into a
few shards. For each shard in turn, every task runs gradient descent on its own partition, starting
from the broadcast weights, and Spark then averages the weight deltas. Each training token is
therefore used once. Only the model, which grows with the vocabulary, and the frequent tokens are
collected to the driver; all other tokens stay in a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from math import log10
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.llm.batches import iter_chunks, map_batches, select_texts
from starmart.llm.maxent import FAN_OUT, MaxEnt
from starmart.llm.vocabulary import PSEUDO_COUNT, Vocabulary, count_tokens, encode_texts
from starmart.operators.joins import lookup
from starmart.sources.scratch import materialize_result, scratch_scope

# Weight deltas are serialized in blocks of rows, at half precision.
_BLOCK_ROWS = 1 << 10
_BLOCKS_PER_COLLECT = 1 << 10
_UPDATE_SCHEMA = "block int, rows binary, visits binary, changes binary"
_SHUFFLE_KEY = "xxhash64(doc_id) AS lot"
_SCORE_SCHEMA = "n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """A broadcast vocabulary and model, plus a ``token`` to ``symbol`` table for rare tokens.

    ``encoded`` holds the encoded training ``corpus``, so scoring it needs no second token lookup.
    """

    vocabulary: Broadcast[Vocabulary]
    maxent: Broadcast[MaxEnt]
    rare_symbols: DataFrame
    corpus: DataFrame
    encoded: DataFrame


def train_language_model(
    docs: DataFrame,
    num_shards: int = 3,
    learning_rate: float = 0.5,
    hash_bits: int | None = None,
    max_frequent: int = 1 << 18,
) -> LanguageModel:
    """Train a language model on every row of ``docs``, including duplicates.

    The weight table has ``2 ** hash_bits`` rows and by default scales with the vocabulary. At most
    ``max_frequent`` tokens are broadcast; the remaining tokens are still modelled the same way.
    """
    spark = docs.sparkSession
    sc = docs.sparkSession.sparkContext
    vocabulary, rare_symbols = count_tokens(select_texts(docs), max_frequent)
    vocabulary_bc = sc.broadcast(vocabulary)
    maxent = MaxEnt.unigram(vocabulary.masses(), hash_bits)
    texts = select_texts(docs, _SHUFFLE_KEY)
    encoded = materialize_result(
        spark, lambda: encode_texts(texts, vocabulary_bc, rare_symbols)
    )
    with scratch_scope():
        for shard in range(num_shards):
            _train_and_mix_weights(
                encoded.filter(f"pmod(lot, {num_shards}) = {shard}"),
                vocabulary_bc,
                maxent,
                learning_rate,
            )
    return LanguageModel(
        vocabulary_bc, sc.broadcast(maxent), rare_symbols, docs, encoded
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score`` for each row.

    Both scores are log10 probabilities of the whole text. Given ``N`` training tokens and a
    vocabulary of size ``V``, the unigram probability of a token seen ``c`` times is
    ``(c + 0.5) / (N + 0.5 * (V + 1))``. ``n_known`` counts the tokens with ``c > 0``. A null or
    empty text consists of the end token only. Rows with null or duplicate ids are scored
    independently.
    """
    if docs is not model.corpus:
        encoded = encode_texts(
            select_texts(docs, "doc_id"), model.vocabulary, model.rare_symbols
        )
        return _score_encoded(encoded, "doc_id", model)
    doc_ids = docs.select("doc_id").distinct().selectExpr("doc_id", _SHUFFLE_KEY)
    scores = _score_encoded(model.encoded, "lot", model)
    return lookup(scores, doc_ids, ["lot"]).select(
        "doc_id", *scores.drop("lot").columns
    )


def _score_encoded(encoded: DataFrame, key_col: str, model: LanguageModel) -> DataFrame:
    vocabulary_bc = model.vocabulary
    maxent_bc = model.maxent

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_chunks(batches):
            yield [
                chunk[key_col],
                *_score_chunk(chunk, vocabulary_bc.value, maxent_bc.value),
            ]

    schema = StructType([encoded.schema[key_col], *StructType.fromDDL(_SCORE_SCHEMA)])
    return map_batches(encoded, score_partition, schema)


def _score_chunk(chunk: pa.RecordBatch, vocabulary: Vocabulary, maxent: MaxEnt) -> list:
    symbols, text_offsets = vocabulary.unpack(chunk)
    counts = vocabulary.counts_of(symbols)
    log_total = log10(vocabulary.total + PSEUDO_COUNT * (vocabulary.size + 1))
    return [
        np.diff(text_offsets, append=len(symbols)),
        np.add.reduceat(counts > 0, text_offsets, dtype=np.int64),
        np.add.reduceat(np.log10(counts + PSEUDO_COUNT) - log_total, text_offsets),
        np.add.reduceat(
            maxent.log10_probabilities(symbols, text_offsets), text_offsets
        ),
    ]


def _train_and_mix_weights(
    texts: DataFrame,
    vocabulary_bc: Broadcast[Vocabulary],
    maxent: MaxEnt,
    learning_rate: float,
) -> None:
    """Train on each partition of ``texts`` and add the averaged deltas to ``maxent`` in place.

    Each task's delta for a weight row is weighted by the task's visit count for that row.
    """
    sc = texts.sparkSession.sparkContext
    initial_model_bc = sc.broadcast(maxent)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        local_model = initial_model_bc.value.copy()
        for chunk in iter_chunks(batches):
            local_model.learn(*vocabulary_bc.value.unpack(chunk), learning_rate)
        local_model.visits -= initial_model_bc.value.visits
        local_model.weights -= initial_model_bc.value.weights
        for block, first_row in enumerate(
            range(0, len(local_model.visits), _BLOCK_ROWS)
        ):
            rows = slice(first_row, first_row + _BLOCK_ROWS)
            yield _pack_update(
                block, local_model.visits[rows], local_model.weights[rows]
            )

    # Limit to one task per core: a few megabytes of text touch nearly every weight row, so each
    # task emits an update about as large as the whole model.
    coalesced = texts.coalesce(sc.defaultParallelism)
    task_updates = map_batches(coalesced, train_partition, _UPDATE_SCHEMA).repartition(
        "block"
    )
    averaged = map_batches(
        task_updates.sortWithinPartitions("block"), _average_updates, _UPDATE_SCHEMA
    )
    updates = materialize_result(texts.sparkSession, lambda: averaged)
    initial_model_bc.destroy()
    for first_block in range(
        0, max(len(maxent.visits) // _BLOCK_ROWS, 1), _BLOCKS_PER_COLLECT
    ):
        block_updates = updates.filter(
            F.col("block").between(first_block, first_block + _BLOCKS_PER_COLLECT - 1)
        )
        for block, rows, visits, deltas in _unpack_updates(
            block_updates.toArrow().to_batches()
        ):
            maxent.visits[block * _BLOCK_ROWS :][rows] += visits
            maxent.weights[block * _BLOCK_ROWS :][rows] += deltas


def _average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for block, updates in groupby(_unpack_updates(batches), itemgetter(0)):
        total_visits = np.zeros(_BLOCK_ROWS, np.int64)
        weighted_sums = np.zeros((_BLOCK_ROWS, FAN_OUT))
        for _, rows, visits, deltas in updates:
            total_visits[rows] += visits
            weighted_sums[rows] += visits[:, None] * deltas
        yield _pack_update(
            block, total_visits, weighted_sums / total_visits.clip(1)[:, None]
        )


def _pack_update(block: int, visits: np.ndarray, deltas: np.ndarray) -> list:
    """Serialize the visited rows of one block as a single-record update batch."""
    rows = np.flatnonzero(visits).astype(np.uint16)
    arrays = rows, visits[rows], deltas[rows].astype(np.float16)
    return [[block], *([array.tobytes()] for array in arrays)]


def _unpack_updates(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for update in batch.to_pylist():
            yield (
                update["block"],
                np.frombuffer(update["rows"], np.uint16),
                np.frombuffer(update["visits"], np.int64),
                np.frombuffer(update["changes"], np.float16).reshape(-1, FAN_OUT),
            )

"""Text tokenization using a ``tokenizers`` file, which must be readable by every executor."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starmart.llm.batches import (
    WORD_CHUNK_SCALE,
    Words,
    as_bytes,
    iter_chunks,
    map_batches,
    select_texts,
)

# Token ids are stored as little-endian unsigned 32-bit integers in a binary column.
ID_TYPE = np.dtype("<u4")

_BYTES = pa.large_binary()
_CACHED_WORDS = 600_000
_TEXTS_PER_CALL = 256
_WORDS_PER_TEXT = 32
_DIVIDER = " \x01 "
_WHITE_SPACE_PROBE = " It's  two\twords,\n\n12 . \x0b\x0cAnd\r\nmore ! "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class _WordCache:
    """An array-backed cache of token ids for the first words seen, usually the frequent ones.

    Words are looked up by hash slot. A word that collides with an occupied slot is not cached.
    """

    def __init__(self):
        # Unused slots point to the empty word, a sentinel that never occurs in a text.
        self._words = self._ids = pa.array([b""], _BYTES)
        self._places = np.zeros(4 * _CACHED_WORDS, np.int32)

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of distinct ``words``, calling ``encode`` for cache misses."""
        slots = np.fromiter(map(hash, as_bytes(words)), np.int64) % len(self._places)
        indices = self._places[slots]
        ids = self._ids.take(indices)
        is_miss = pc.not_equal(self._words.take(indices), words)
        if is_miss.true_count:
            ids = pc.replace_with_mask(ids, is_miss, encode(words.filter(is_miss)))
        cache_size = len(self._words)
        if len(to_cache := np.flatnonzero(indices == 0)[: _CACHED_WORDS - cache_size]):
            self._places[slots[to_cache]] = np.arange(
                cache_size, cache_size + len(to_cache)
            )
            self._words = pa.concat_arrays([self._words, words.take(to_cache)])
            self._ids = pa.concat_arrays([self._ids, ids.take(to_cache)])
        return ids


class Encoder:
    """A tokenizer wrapper that caches ids per word if its tokens never contain whitespace."""

    def __init__(self, path: str, special_as_text: bool):
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self._known = _WordCache()
        per_word_ids = b"".join(self._encode(_WHITE_SPACE_PROBE.split()))
        self._drops_white_space = [per_word_ids] == self._encode([_WHITE_SPACE_PROBE])
        self._divider_ids = np.frombuffer(self._encode([_DIVIDER])[0], ID_TYPE)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, without adding special tokens."""
        if not self._drops_white_space:
            return self._encode(texts.to_pylist())
        words = Words(texts)
        dict_encoded = words.values.dictionary_encode()
        ids = self._known.ids_of(
            dict_encoded.dictionary.cast(_BYTES), self._encode_words
        )
        return _join_slices(
            ids.take(dict_encoded.indices), np.append(0, words.per_text.cumsum()), b""
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated batches to amortize the tokenizer's per-text overhead.

        The output is split on the divider's token id. If any word also produces that id, fall back
        to encoding each word separately.
        """
        if len(self._divider_ids) == 1:
            bounds = [*range(0, len(words), _WORDS_PER_TEXT), len(words)]
            texts = [
                text.decode() + _DIVIDER
                for text in _join_slices(words, bounds, _DIVIDER.encode())
            ]
            ids = np.frombuffer(b"".join(self._encode(texts)), ID_TYPE)
            split_points = np.flatnonzero(ids == self._divider_ids)
            if len(split_points) == len(words):
                offsets = ID_TYPE.itemsize * np.append(
                    0, split_points - np.arange(len(split_points))
                )
                buffers = [
                    None,
                    pa.py_buffer(offsets),
                    pa.py_buffer(np.delete(ids, split_points)),
                ]
                return pa.Array.from_buffers(_BYTES, len(words), buffers)
        return pa.array(
            self._encode([word.decode() for word in as_bytes(words)]), _BYTES
        )

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for batch in batched(texts, _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]


def _join_slices(
    values: pa.Array, bounds: Sequence[int], separator: bytes
) -> list[bytes]:
    """Join each slice of ``values`` between consecutive ``bounds`` with ``separator``."""
    groups = pa.LargeListArray.from_arrays(bounds, values)
    return pc.binary_join(groups, pa.scalar(separator, _BYTES)).to_pylist()


@lru_cache(maxsize=1)
def encoder(path: str, special_as_text: bool = False) -> Encoder:
    """Return the cached encoder for ``path``, shared by all tasks in this process."""
    return Encoder(path, special_as_text)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of up to ``max_length`` ids.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids``. A null or empty text produces only ``end_id``. Each row produces its own pieces,
    even if its ``doc_id`` is null or duplicated.
    """
    end_bytes = np.array([end_id], ID_TYPE).tobytes()
    id_width = ID_TYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_chunks(batches, WORD_CHUNK_SCALE):
            encoded = [
                ids + end_bytes for ids in encoder(tokenizer_path).encode(chunk["text"])
            ]
            offsets = [
                (row, start)
                for row, ids in enumerate(encoded)
                for start in range(0, len(ids) // id_width, max_length)
            ]
            pieces = [
                encoded[row][i * id_width : (i + max_length) * id_width]
                for row, i in offsets
            ]
            rows, starts = np.array(offsets).T
            lengths = [len(piece) // id_width for piece in pieces]
            yield [
                chunk["doc_id"].take(rows),
                starts // max_length,
                starts,
                lengths,
                pieces,
            ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(select_texts(docs, "doc_id"), tokenize_batches, schema)

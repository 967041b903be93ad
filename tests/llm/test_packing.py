from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import tokens
from starmart.llm.packing import assemble_sequences, pack_pieces
from starmart.llm.patterns import fit_patterns, nnls, plan_runs
from starmart.llm.tokens import (
    ID_TYPE,
    Encoder,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from tests.helpers import row_multiset, make_df
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text

WORD_TOKENIZER = "word_bpe_49k.json"


def count_packed_sequences(
    histogram: dict[int, int], capacity: int, pattern_size: int = 6
) -> int:
    """Return the plan's sequence count, asserting that it places every piece once with no gaps."""
    placements = defaultdict(list)
    for length, first_id, count, per_sequence, offset in plan_runs(
        histogram, capacity, pattern_size
    ):
        for sequence_id in range(first_id, first_id + count):
            placements[sequence_id] += [
                (offset + n * length, length) for n in range(per_sequence)
            ]
    for pieces in placements.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert offsets == (0, *np.cumsum(lengths)[:-1]) and sum(lengths) <= capacity
    assert (
        Counter(length for pieces in placements.values() for _, length in pieces)
        == histogram
    )
    assert sorted(placements) == list(range(len(placements)))
    return len(placements)


def first_fit_decreasing(lengths: list[int], capacity: int) -> int:
    bins = [0] * len(lengths)
    for length in sorted(lengths, reverse=True):
        bins[
            next(i for i, used in enumerate(bins) if used + length <= capacity)
        ] += length
    return len(bins) - bins.count(0)


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(st.data(), st.sampled_from([1, 7, 100, 4096]))
def test_plan_places_all_pieces_for_any_histogram(data, capacity):
    lengths = st.integers(1, capacity)
    count_packed_sequences(
        data.draw(st.dictionaries(lengths, st.integers(1, 40), max_size=25)),
        capacity,
        4,
    )


def test_long_tailed_corpus_wastes_under_half_a_percent():
    lengths = np.random.default_rng(0).lognormal(6.4, 1, 20_000).astype(int) % 4096 + 1
    assert count_packed_sequences(Counter(lengths.tolist()), 4096) <= 1.005 * ceil(
        lengths.sum() / 4096
    )


def test_pattern_packing_beats_first_fit_decreasing():
    histogram = {26: 100, 19: 200}
    assert fit_patterns(histogram, 64, 3) == [((26, 19, 19), 100)]
    assert count_packed_sequences(histogram, 64) == 100


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_runs({length: 10**9 // length for length in range(1, 257)}, 256, 4))
        < 5000
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_runs({9: 1}, 8, 3)


def test_nnls_satisfies_kkt_conditions():
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(30, 25))
    target = rng.normal(size=30)
    x = nnls(matrix, target)
    neg_gradient = matrix.T @ (target - matrix @ x)
    assert (
        x.min() == 0
        and neg_gradient.max() < 1e-8
        and np.abs(neg_gradient[x > 0]).max() < 1e-8
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 100)
    rng = np.random.default_rng(4)
    parts = [
        *" \t\n\x0b\x1c\x85\u00a0\u0301\u3000'sΣİe1.,\"",
        "<|endoftext|>",
        "'re",
        "\U0001f4fa",
    ]
    texts = ["".join(rng.choice(parts, 12)) for _ in range(500)] + [
        "",
        generate_text(1, 50),
    ]
    expected = Tokenizer.from_file(resolve_tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    actual = Encoder(resolve_tokenizer_path(name), special_as_text=False).encode(
        pa.array(texts)
    )
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in actual] == [
        encoding.ids for encoding in expected
    ]


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [*EDGE_CASE_ROWS, *((n, generate_text(n, 7 * n)) for n in range(40))]
    rows += [(41, "a " * 255), (42, "a " * 256)]
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    packed_df = pack_pieces(
        tokenize_into_pieces(corpus(spark, rows), path, end_id=1, max_length=256), 256
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE).tolist()
        for row in assemble_sequences(packed_df).collect()
    }

    tokenizer, expected = Tokenizer.from_file(path), []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start // 256, start, ids[start : start + 256])
            for start in range(0, len(ids), 256)
        ]
    assert row_multiset(expected) == row_multiset(
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    )
    assert max(map(len, sequences.values())) == 256
    assert len(sequences) <= first_fit_decreasing(
        [len(ids) for *_, ids in expected], 256
    )


def test_packing_preserves_extra_columns(spark):
    schema = "doc_id bigint, piece int, length bigint, row string, rank string, offset string"
    packed_df = pack_pieces(make_df(spark, [(1, 0, 3, "a", "b", "old")] * 2, schema), 8)
    assert row_multiset(packed_df) == row_multiset(
        [(1, 0, 3, "a", "b", 0, 0), (1, 0, 3, "a", "b", 0, 3)]
    )


@pytest.mark.parametrize("cached", [100, 10_000])
def test_uncached_words_are_batched_into_few_tokenizer_inputs(cached, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", cached)
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    tokenizer_inputs = []
    tokenizer = Tokenizer.from_file(path)
    encoder = Encoder(path, special_as_text=False)
    original_encode = encoder._encode
    monkeypatch.setattr(
        encoder,
        "_encode",
        lambda texts: tokenizer_inputs.extend(texts) or original_encode(texts),
    )

    for seeds in ([1, 2], [2, 3], [3, 1]):
        texts = [
            *(generate_text(seed, 1000) for seed in seeds),
            "",
            "\u00a0",
            "It's \u3000 12,5",
        ]
        actual = [
            np.frombuffer(ids, ID_TYPE).tolist()
            for ids in encoder.encode(pa.array(texts))
        ]
        assert actual == [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
    assert len(tokenizer_inputs) < 300


# The control characters are synthetic test data.
@pytest.mark.parametrize(
    "texts", [["a \x01 b", "c\x01d \x01\x01 e\x01"], ["", " "], ["\u00a0"]]
)
def test_texts_with_delimiter_or_no_tokens_match_reference_tokenizer(texts):
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    actual = Encoder(path, special_as_text=False).encode(pa.array(texts))
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in actual] == [
        encoding.ids for encoding in expected
    ]

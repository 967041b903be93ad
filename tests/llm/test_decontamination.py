import re
from collections import Counter
from math import log1p

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starmart.llm import decontamination
from starmart.llm.decontamination import (
    LeakMatchConfig,
    drop_contaminated,
    find_leaks,
    with_long_lines,
)
from starmart.llm.window_hashes import window_fingerprints
from tests.helpers import row_multiset, make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    corpus,
    replace_words,
    generate_text,
    with_extra_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def fingerprint(words: list[str]) -> int:
    hashes = np.array([xxh64_intdigest(word.encode(), 42) for word in words], np.uint64)
    bit_counts = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).sum(axis=0)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * bit_counts > len(words)))


def shingles(words: list[str]) -> list[tuple]:
    return [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]


def brute_force_leaks(
    docs: list[tuple], items: list[tuple], radius: int = 64
) -> list[tuple]:
    """Compare each item with every window of its size. A Hamming radius of 64 filters nothing."""
    words_by_item = {
        item_id: re.findall(r"\w+", text.lower()) for item_id, text in items
    }
    item_freq = Counter(
        shingle for words in words_by_item.values() for shingle in set(shingles(words))
    )
    leaks = []
    for doc_id, text in docs:
        doc_words = re.findall(r"\w+", text.lower())
        for item_id, item_words in words_by_item.items():
            weights = [
                (shingle, log1p(len(items) / item_freq[shingle]))
                for shingle in shingles(item_words)
            ]
            windows = [
                doc_words[i : i + len(item_words)]
                for i in range(len(doc_words) - len(item_words) + 1)
            ]
            item_simhash = fingerprint(item_words)
            candidates = [
                w
                for w in windows
                if (fingerprint(w) ^ item_simhash).bit_count() <= radius
            ]
            shingle_sets = [set(shingles(w)) for w in candidates]
            overlaps = [
                sum(weight for shingle, weight in weights if shingle in s)
                for s in shingle_sets
            ]
            if (
                similarity := max(overlaps, default=0)
                / sum(weight for _, weight in weights)
            ) >= 0.8:
                leaks.append((doc_id, item_id, similarity))
    return leaks


@pytest.mark.parametrize("stride", [1, 7])
def test_window_fingerprints_match_reference_simhash(spark, stride):
    segments = [generate_text(1, 100).split(), ["same"] * 700, ["short"], []]
    segments_df = make_df(
        spark, enumerate(segments), "segment int, words array<string>"
    )
    actual = window_fingerprints(segments_df, stride, 200, [1, 14, 63, 64]).collect()
    assert row_multiset(
        (*row[:3], row.fingerprint % 2**64) for row in actual
    ) == row_multiset(
        (segment_id, start, size, fingerprint(words[start : start + size]))
        for segment_id, words in enumerate(segments)
        for size in (1, 14, 63, 64)
        for start in range(0, min(200, len(words) - size + 1), stride)
    )


def test_finds_and_scores_all_windows_within_hamming_radius(spark, only_spark_sql):
    template = generate_text(100, 30)
    items = [(n, f"{template} {generate_text(101 + n, 8)}") for n in range(4)] + [
        (9, generate_text(109, 60))
    ]
    passages = [
        replace_words(text, i) for _, text in items[-2:] for i in range(0, 60, 3)
    ]
    passages += [
        f"{template} {generate_text(200, 8)}",
        replace_words(items[-1][1], 10, 25, 40),
    ]
    docs = [
        (n, f"{generate_text(n, n)} {passage} {generate_text(-n, 5)}")
        for n, passage in enumerate(passages)
    ]

    expected = brute_force_leaks(docs, items, radius=7)
    assert 20 < len(expected) < len(docs)
    config = LeakMatchConfig(radius=7, stride=1)
    leaks_df = find_leaks(
        corpus(spark, docs), make_df(spark, items, ITEM_SCHEMA), config
    )
    assert row_multiset(
        leaks_df.select("doc_id", "item_id", "similarity")
    ) == row_multiset(expected)


def test_finds_all_edited_copies_meeting_threshold(spark, only_spark_sql):
    items = [
        (n, f"{generate_text(99, 6)} {generate_text(300 + n, 20 + 4 * n)}")
        for n in range(5)
    ]
    items.append((9, " ".join([generate_text(309, 12)] * 3)))
    passages = []
    for _, text in items:
        words = text.split()
        passages += [replace_words(text, i) for i in range(0, len(words), 4)]
        passages += [
            replace_words(text, 0, 1, len(words) - 1),
            " ".join([*words[:9], "zz", *words[9:]]),
        ]
        passages += [
            " ".join(truncated)
            for n in range(1, 7)
            for truncated in (words[n:], words[:-n])
        ]
    docs = [
        (n, f"{generate_text(n, n % 41)} {text} {generate_text(-n, 7)}")
        for n, text in enumerate(passages)
    ]

    expected = brute_force_leaks(docs, items)
    assert len(brute_force_leaks(docs, items, radius=7)) < len(expected) < len(docs)
    leaks_df = find_leaks(corpus(spark, docs), make_df(spark, items, ITEM_SCHEMA))
    assert row_multiset(
        leaks_df.select("doc_id", "item_id", "similarity")
    ) == row_multiset(expected)


@pytest.mark.parametrize(("radius", "max_rows"), [(7, 16_000), (None, 100)])
def test_finds_copies_of_any_size_at_any_offset(spark, monkeypatch, radius, max_rows):
    # Lower the broadcast limit so that the index is searched in two chunks.
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", max_rows)
    sizes = [1, 4, 10, 11, 12, 13, 14, 37, 67, 68, 300]
    items = [
        (size, f"item{size} {generate_text(1000 + size, size - 1)}") for size in sizes
    ]
    offsets = [0, 1, 2, 3, 117, 118, 445, 447, 448, 449, 1000]
    docs = [
        (
            1000 * size + offset,
            f"{generate_text(offset, offset)}\n«{text.upper()}»!! {generate_text(7, offset % 2)}",
        )
        for size, text in items
        for offset in offsets
    ]
    leaks_df = find_leaks(
        corpus(spark, docs),
        make_df(spark, items, ITEM_SCHEMA),
        LeakMatchConfig(radius=radius),
    )
    assert row_multiset(
        leaks_df.select("doc_id", "item_id", "start", "similarity")
    ) == row_multiset(
        (1000 * size + offset, size, offset, 1.0)
        for size in sizes
        for offset in offsets
    )


def test_drops_only_contaminated_rows(spark):
    leak = generate_text(5000, 30)
    items_df = make_df(
        spark, [(1, leak), (1, leak), (None, leak), (2, None), (3, "?!")], ITEM_SCHEMA
    )
    clean = [
        *EDGE_CASE_ROWS,
        (1, " ".join(leak.split()[:15])),
        (2, " ".join(reversed(leak.split()))),
    ]
    contaminated = [
        (None, leak),
        (907, f"{generate_text(1, 9000)} {leak}"),
        (3, leak),
        (3, leak),
    ]
    assert row_multiset(
        drop_contaminated(corpus(spark, clean + contaminated), items_df)
    ) == row_multiset(with_extra_columns(clean))


def test_adds_only_long_lines_as_extra_item_rows(spark):
    text = f"{generate_text(1, 13)}\n{generate_text(2, 12)}"
    actual_df = with_long_lines(make_df(spark, [(1, text), (2, None)], ITEM_SCHEMA))
    assert row_multiset(actual_df) == row_multiset(
        [(1, text), (1, generate_text(1, 13)), (2, None)]
    )

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starmart.llm import similar_lines
from starmart.llm.line_dedup import deduplicate_lines, drop_duplicate_lines
from starmart.llm.similar_lines import LineSimilarityConfig
from tests.helpers import row_multiset, make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    corpus,
    replace_words,
    find_connected_components,
    generate_text,
    with_extra_columns,
    split_words,
)


def shingles(line: str) -> set[bytes]:
    encoded = line.encode("utf-16-le")
    return {encoded[i : i + 18] for i in range(0, max(len(encoded) - 17, 1), 2)}


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    """Deduplicate lines by pairwise comparison, keeping the first occurrence in doc id order."""
    shingle_sets = {
        line: shingles(line) for _, text in rows for line in (text or "").split("\n")
    }
    pairs = [(a, b) for a, b in combinations(shingle_sets, 2) if len(a) < 999 > len(b)]
    components = find_connected_components(
        shingle_sets,
        [(a, b) for a, b in pairs if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8],
    )
    seen, result = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            if not split_words(line) or line not in seen:
                retained_lines.append(line)
                seen |= components[line]
        result[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines) - len(retained_lines),
        )
    return [result[row] for row in rows]


def test_line_dedup_matches_brute_force(spark, only_spark_sql, monkeypatch):
    """A large cluster of near-duplicates needs sampled passes and multiple tiles to resolve."""
    monkeypatch.setattr(similar_lines, "_TILE_SIDE", 16)
    rng = random.Random(1)
    base_line = generate_text(1, 40)
    variants = [
        replace_words(
            base_line, *rng.sample(range(40), rng.randint(1, 4)), word=rng.choice("xyz")
        )
        for _ in range(150)
    ]
    lines = [
        *variants,
        *(generate_text(n, rng.randint(1, 30)) for n in range(100, 200)),
        "",
        "  ",
        "Hi",
        "\r",
    ]
    rows = [(n, "\n".join(rng.choices(lines, k=6))) for n in range(80)] + EDGE_CASE_ROWS

    # With this many short LSH bands, the chance of a false negative is negligible.
    actual_df = deduplicate_lines(
        corpus(spark, rows), LineSimilarityConfig(bands=16, band_rows=2)
    )
    assert row_multiset(actual_df) == row_multiset(brute_force_line_dedup(rows))


def test_default_bands_have_high_recall_just_above_threshold(spark):
    pairs = [(line := generate_text(n, 19), replace_words(line, 9)) for n in range(600)]
    expected_ids = {
        n for n, (a, b) in enumerate(pairs) if jaccard(shingles(a), shingles(b)) >= 0.8
    }
    assert 100 < len(expected_ids) < 500

    docs_df = corpus(spark, enumerate(map("\n".join, pairs)))
    actual_ids = {
        row.doc_id for row in deduplicate_lines(docs_df).collect() if row.n_removed
    }
    assert actual_ids <= expected_ids and len(actual_ids) >= 0.97 * len(expected_ids)


def test_drops_rows_emptied_by_dedup_and_preserves_other_columns(spark):
    rows = [
        (1, "a\n\nb\na"),
        (2, "b\n \na"),
        (3, " b\nb"),
        (None, "a\nc"),
        (4, None),
        (5, "\n"),
    ]
    assert row_multiset(drop_duplicate_lines(corpus(spark, rows))) == row_multiset(
        with_extra_columns(
            [(1, "a\n\nb"), (3, " b"), (None, "c"), (4, None), (5, "\n")]
        )
    )


def test_branchless_minhash_is_exact_at_int32_bounds(spark, configure):
    configure(similar_lines._HASHING)
    rng = np.random.default_rng(2)
    multipliers = [1, 3, 2**31 - 1, 123_456_789, 77, 987_654_321]
    hashes = rng.integers(-(2**31), 2**31, (20, 16), np.int32)
    hashes[0], hashes[1], hashes[2] = 2**31 - 1, -(2**31), [2**31 - 1, -(2**31)] * 8
    schema = ", ".join(["line_id bigint", *(f"hash_{i} int" for i in range(16))])
    hashes_df = make_df(
        spark, [(n, *row) for n, row in enumerate(hashes.tolist())], schema
    )

    actual = np.array(
        sorted(similar_lines._compute_minhashes(hashes_df, multipliers).collect())
    )
    expected = (hashes[:, :, None] * np.array(multipliers, np.int32)).min(axis=1)
    assert (
        actual[:, 2:].reshape(20, -1)[:, : len(multipliers)].tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize(
    "line",
    [
        "a",
        "ab" * 50,
        generate_text(3, 9)[:24],
        generate_text(3, 9)[:25],
        generate_text(4, 70),
    ],
)
def test_each_distinct_shingle_flips_one_bitmap_bit(spark, line):
    expected_bitmap = 0
    for shingle in shingles(line):
        expected_bitmap ^= 1 << xxh64_intdigest(shingle, 42) % 1024

    lines_df = make_df(spark, [(1, line)], "line_id bigint, line string")
    ((_, shingle_count, *bitmap_words),) = similar_lines._bitmap_sketches(
        lines_df, LineSimilarityConfig()
    ).collect()
    assert shingle_count == len(shingles(line))
    assert (
        sum(word % 2**64 << 64 * n for n, word in enumerate(bitmap_words))
        == expected_bitmap
    )

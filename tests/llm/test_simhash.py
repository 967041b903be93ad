import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starmart.llm import hamming
from starmart.llm.simhash import drop_near_duplicates, group_near_duplicates
from starmart.operators.components import connected_components
from tests.helpers import row_multiset, make_df, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    corpus,
    replace_words,
    find_connected_components,
    generate_text,
    with_extra_columns,
    split_words,
)


def fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def generate_clustered_values(count: int) -> list[int]:
    """Generate distinct 64-bit values by flipping one to seven bits of an earlier value."""
    rng, values = random.Random(1), [0, 2**64 - 1]
    while len(values) < count:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 7))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits_to_flip))
    return list(dict.fromkeys(values))


def close(values, radius: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 15])
def test_bit_sliced_comparison_matches_brute_force_per_tile(radius):
    values = generate_clustered_values(300)
    values += values[-1:]
    tile_ends = np.where(np.arange(len(values)) < 130, 130, len(values))
    pair_batches = hamming.find_close_pairs(
        np.array(values, np.uint64), tile_ends, radius
    )
    assert sorted(
        pair for batch in pair_batches for pair in zip(*batch, strict=True)
    ) == [
        (i, j)
        for i, j in combinations(range(len(values)), 2)
        if j < tile_ends[i] and (values[i] ^ values[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("count", [10, 10**8, 10**11])
def test_values_within_radius_share_a_bucket_at_any_scale(count):
    rng = random.Random(2)
    masks = hamming.table_masks(count, 4)
    assert count / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 1024
    for _ in range(2000):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not diff_bits & mask for mask in masks)


def test_tiling_skewed_buckets_preserves_connected_components(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    values = np.array(generate_clustered_values(400), np.uint64).view(np.int64).tolist()
    fingerprints_df = make_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    edges_df = hamming.link_close_fingerprints(fingerprints_df, radius=4, slice_rows=8)

    roots = {
        value: min(group)
        for value, group in find_connected_components(values, close(values, 4)).items()
    }
    expected = {value: root for value, root in roots.items() if value != root}
    assert dict(collect_tuples(connected_components(edges_df))) == expected


def test_near_duplicate_groups_match_all_pairs_comparison(spark):
    base = generate_text(1, 300)
    variants = [
        (n, replace_words(base, *range(10, 10 + 20 * n, 20))) for n in range(1, 14)
    ]
    rows = [
        *variants,
        (50, base.upper()),
        (51, base.replace(" ", "\n ")),
        (52, base),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    components = find_connected_components(values, close(values, 4))
    assert max(map(len, components.values())) > 2

    def get_component_id(value: int) -> int | None:
        ids = [
            doc_id
            for doc_id, other in fingerprints
            if other in components[value] and doc_id is not None
        ]
        return min(ids, default=None)

    actual = group_near_duplicates(corpus(spark, rows)).collect()
    assert row_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == row_multiset(
        (doc_id, value, get_component_id(value)) for doc_id, value in fingerprints
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 50)
    rows = [(3, text), (3, text), (4, replace_words(text, 7)), (None, text)]
    rows += [(4, other_text), (5, None), (6, "")]
    assert row_multiset(drop_near_duplicates(corpus(spark, rows))) == row_multiset(
        with_extra_columns([(3, text), (4, other_text), (5, None)])
    )

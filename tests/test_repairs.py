"""Test the data repair jobs against brute-force implementations."""

import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

from starmart.plans import repairs
from starmart.queries.repairs import cluster_location_typos, merge_location_spellings
from starmart.queries.workspace import create_working_copy
from tests.helpers import row_multiset, fetch_duckdb_rows


def normalize_text(text):
    if text is None:
        return None
    base_chars = (
        c for c in unicodedata.normalize("NFD", text) if not 0x300 <= ord(c) <= 0x36F
    )
    return "".join(base_chars).lower().strip(" ")


def expected_survivors(data_dir) -> dict[int, tuple]:
    first_by_key = {}
    locations = fetch_duckdb_rows(data_dir, "FROM dim_location ORDER BY location_id")
    return {
        row[0]: first_by_key.setdefault(
            (normalize_text(row[1]), normalize_text(row[2])), row
        )
        for row in locations
    }


def within_one_edit(a: str, b: str) -> bool:
    shorter, longer = sorted([a, b], key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_spelling_variants_map_to_surviving_location(spark, data_dir):
    fact_counts = Counter(
        row[0]
        for row in fetch_duckdb_rows(data_dir, "SELECT location_id FROM fact_usage")
    )
    assert row_multiset(merge_location_spellings(spark, data_dir)) == row_multiset(
        (
            location_id,
            *survivor,
            0 if location_id == survivor[0] else fact_counts[location_id],
        )
        for location_id, survivor in expected_survivors(data_dir).items()
    )


def test_merged_locations_and_their_facts_are_published_together(spark, awkward_dir):
    survivor_by_id = expected_survivors(awkward_dir)
    groups = defaultdict(list)
    for usage_id, time_id, location_id, *rest in fetch_duckdb_rows(
        awkward_dir, "FROM fact_usage"
    ):
        key = (time_id, survivor_by_id.get(location_id, [location_id])[0], *rest[:2])
        groups[key, usage_id if None in key else None].append((usage_id, *rest[2:]))
    expected = []
    for (key, _), rows in groups.items():
        ids, *counts = (
            [value for value in column if value is not None] for column in zip(*rows)
        )
        expected.append(
            (min(ids), *key, *(sum(values) if values else None for values in counts))
        )

    warehouse = create_working_copy(spark, awkward_dir)
    repairs.merge_location_spellings(warehouse)
    release = warehouse.current()
    assert release.number == 2
    assert row_multiset(release["dim_location"]) == row_multiset(
        set(survivor_by_id.values())
    )
    assert row_multiset(release["fact_usage"]) == row_multiset(expected)


def test_fact_compaction_is_idempotent(spark, awkward_dir):
    warehouse = create_working_copy(spark, awkward_dir)
    compacted_rows = row_multiset(repairs.compact_fact(warehouse).drop("merged_rows"))
    assert row_multiset(warehouse.current()["fact_usage"]) == compacted_rows
    assert row_multiset(repairs.compact_fact(warehouse)) == row_multiset(
        (*row, 1) for row in compacted_rows
    )


def test_typo_clusters_match_pairwise_comparison(spark, data_dir):
    locations = fetch_duckdb_rows(data_dir, "FROM dim_location")
    cluster_by_id = {row[0]: {row[0]} for row in locations}
    for a, b in combinations([row for row in locations if None not in row], 2):
        if a[2] == b[2] and within_one_edit(a[1], b[1]):
            merged_cluster = cluster_by_id[a[0]] | cluster_by_id[b[0]]
            cluster_by_id.update(dict.fromkeys(merged_cluster, merged_cluster))

    assert row_multiset(cluster_location_typos(spark, data_dir)) == row_multiset(
        (location_id, min(ids), len(ids)) for location_id, ids in cluster_by_id.items()
    )

"""Test the distributed operators against pure-Python references on multi-partition data."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from starmart.operators import ranking, sequences
from starmart.operators.components import connected_components
from starmart.operators.joins import join_skew_aware
from starmart.operators.numbering import number_rows
from starmart.operators.sketches import quantile_boundaries
from starmart.session import estimate_size_bytes
from tests.helpers import row_multiset, make_df, collect_tuples

PARTITION_BOUNDARIES = [
    [],
    [300.0],
    [float(boundary) for boundary in range(-10, 620, 7)],
]


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="module")
def events():
    rng = random.Random(11)
    return [(rng.choice("hhhhhabcde"), seq, rng.random() < 0.75) for seq in range(600)]


def test_row_numbers_are_consecutive_and_follow_sort_order(spark):
    names = [f"{n * 7919 % 1000}" for n in range(1000)]
    numbered_df = number_rows(make_df(spark, zip(names), "name string"), ["name"], "n")
    assert row_multiset(numbered_df) == row_multiset(
        (name, n) for n, name in enumerate(sorted(names), 1)
    )


def test_duplicate_rows_are_numbered_across_multiple_partitions(spark):
    numbered_df = number_rows(
        spark.range(0, 8000, 1, 8).select(F.lit(1).alias("same")), ["same"], "n"
    )
    assert sorted(row.n for row in numbered_df.collect()) == list(range(1, 8001))
    assert (
        max(
            row[1]
            for row in numbered_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 2000
    )


@pytest.mark.parametrize("cuts", PARTITION_BOUNDARIES, ids=len)
@pytest.mark.parametrize("min_length", [1, 5])
def test_runs_are_independent_of_block_boundaries(spark, events, cuts, min_length):
    expected = []
    for key, rows in groupby(sorted(events), lambda row: row[0]):
        runs = [
            (hit, [row[1] for row in run]) for hit, run in groupby(rows, lambda r: r[2])
        ]
        for (hit, seqs), (_, next_seqs) in zip(runs, [*runs[1:], (False, [None])]):
            if hit and len(seqs) >= min_length:
                expected.append((key, seqs[0], seqs[-1], len(seqs), next_seqs[0]))

    rows = make_df(spark, events, "key string, seq bigint, hit boolean")
    runs_df = sequences.runs(rows, ["key"], "seq", F.col("hit"), min_length, cuts)
    assert row_multiset(runs_df) == row_multiset(expected)


@pytest.mark.parametrize("cuts", PARTITION_BOUNDARIES, ids=len)
def test_lag_and_lead_are_independent_of_block_boundaries(spark, events, cuts):
    expected = []
    for key, rows in groupby(sorted(events), lambda row: row[0]):
        seqs = [row[1] for row in rows]
        expected += [
            (key, *triple) for triple in zip(seqs, [None, *seqs], [*seqs[1:], None])
        ]

    rows = make_df(spark, events, "key string, seq bigint, hit boolean")
    lag_lead_df = sequences.with_lag_and_lead(
        rows, ["key"], "seq", F.struct("seq"), cuts
    )
    assert row_multiset(
        lag_lead_df.select("key", "seq", "previous.seq", "next")
    ) == row_multiset(expected)


def test_blocks_are_balanced_despite_an_outlier(spark):
    df = spark.range(8000).selectExpr("IF(id = 0, 9000000000000000000, id * id) AS seq")
    blocks_df = sequences.with_block(df, "seq", quantile_boundaries(df, "seq"), "block")
    block_sizes = [row[1] for row in blocks_df.groupBy("block").count().collect()]
    assert len(block_sizes) == 8 and max(block_sizes) < 1300


def test_ranks_leave_gaps_after_ties_and_put_nulls_first(spark):
    totals = [("a", 5), ("b", None), (None, 5), ("d", 9), ("e", 5), ("f", 1)]
    totals_df = make_df(spark, totals, "label string, total bigint")
    expected_ranks = {"b": 1, "d": 2, "a": 3, "e": 3, None: 3, "f": 6}
    assert (
        dict(
            collect_tuples(
                ranking.rank_by_total(totals_df, "total", "rank").drop("total")
            )
        )
        == expected_ranks
    )
    top_k_df = ranking.top_k(totals_df, "total", "label", "rank", k=4)
    assert dict(collect_tuples(top_k_df.drop("total"))) == {
        "b": 1,
        "d": 2,
        "a": 3,
        "e": 3,
    }


def test_connected_components_of_long_chains_and_star_graph(spark):
    shuffled_nodes = random.Random(2).sample(range(1000, 1300), 300)
    chains = [list(range(300)), shuffled_nodes]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    edges += [(5000, leaf) for leaf in range(4000, 4100)] + [
        (7, 7),
        (9000, 9000),
        (8, 7),
    ]

    components_df = connected_components(make_df(spark, edges, "a bigint, b bigint"))
    expected_components = [*chains, [5000, *range(4000, 4100)]]
    assert row_multiset(components_df) == row_multiset(
        (n, min(nodes))
        for nodes in expected_components
        for n in nodes
        if n != min(nodes)
    )


def test_components_have_realistic_size_estimate_and_are_joinable_after_many_iterations(
    spark,
):
    nodes_df = spark.range(100).toDF("node")
    components_df = connected_components(
        nodes_df.selectExpr("node", "node + 1 AS next")
    )

    assert estimate_size_bytes(components_df) < 1 << 20
    assert row_multiset(
        join_skew_aware(nodes_df, components_df, ["node"])
    ) == row_multiset((n, 0) for n in range(1, 100))

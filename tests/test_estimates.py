"""Check that each estimate is within its documented error bound of the exact value."""

from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest

from starmart.plans.estimates import update_reach_sketches, estimate_platform_reach
from starmart.queries import estimates
from starmart.queries.shared_sql import BATCH, LOG
from tests.helpers import (
    make_attempt,
    row_multiset,
    fetch_duckdb_rows,
    collect_tuples,
    make_log,
)


def about(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2) if exact else 0


def test_dimension_sizes(spark, data_dir):
    (exact,) = fetch_duckdb_rows(
        data_dir,
        f"""WITH {LOG}, {BATCH}
        SELECT count(DISTINCT locality), count(DISTINCT platform), count(DISTINCT device_type),
            count(DISTINCT event_day), (SELECT count(*) FROM batch) FROM parsed""",
    )
    table_names = [
        "dim_location",
        "dim_platform",
        "dim_device",
        "dim_time",
        "fact_usage",
    ]
    actual = collect_tuples(estimates.approx_dimension_sizes(spark, data_dir))
    assert actual == list(zip(table_names, map(about, exact)))


def test_platform_reach(spark, data_dir):
    exact = fetch_duckdb_rows(
        data_dir,
        f"""WITH {LOG}
        SELECT platform, coalesce('Q' || quarter, 'all'), count(*), count(DISTINCT locality)
        FROM parsed WHERE success = 1 AND platform IS NOT NULL AND locality IS NOT NULL
            AND NOT bad_date
        GROUP BY platform, ROLLUP (quarter)""",
    )
    actual = sorted(collect_tuples(estimates.approx_platform_reach(spark, data_dir)))
    assert actual == [(*row[:3], about(row[3])) for row in sorted(exact)]


def test_incremental_load_merges_into_stored_sketches(spark, warehouse):
    update_reach_sketches(
        warehouse, make_log(spark, [make_attempt(locality=name) for name in ("A", "")])
    )
    new_rows = [make_attempt(locality=name) for name in ("A", "B")]
    new_rows.append(make_attempt(locality="A", event_date="2020-7-1"))
    assert row_multiset(
        estimate_platform_reach(
            update_reach_sketches(warehouse, make_log(spark, new_rows))
        )
    ) == row_multiset([("Uno", "Q1", 4, 3), ("Uno", "Q3", 1, 1), ("Uno", "all", 5, 3)])


def test_attempt_quantiles(spark, data_dir):
    attempts_by_platform = dict(
        fetch_duckdb_rows(
            data_dir,
            """SELECT platform_id, list_sort(list(successes + failures)) FROM fact_usage
            WHERE platform_id + successes + failures IS NOT NULL GROUP BY platform_id""",
        )
    )
    actual = collect_tuples(estimates.approx_attempt_quantiles(spark, data_dir))
    assert row_multiset(row[:2] for row in actual) == row_multiset(
        (key, len(v)) for key, v in attempts_by_platform.items()
    )
    for platform_id, n, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for per_mille, value in zip((500, 900, 990), quantiles):
            min_rank = max(1, floor(Fraction(per_mille - 5, 1000) * n))
            max_rank = ceil(Fraction(per_mille + 5, 1000) * n)
            assert value in attempts_by_platform[platform_id][min_rank - 1 : max_rank]


def test_busiest_localities(spark, data_dir):
    locality_rows = fetch_duckdb_rows(
        data_dir, "SELECT locality FROM connection_log WHERE locality IS NOT NULL"
    )
    exact = Counter(row[0] for row in locality_rows)
    total = len(locality_rows)
    actual = collect_tuples(estimates.approx_busiest_localities(spark, data_dir))

    heavy_hitters = {name for name, count in exact.items() if count >= total / 100}
    assert heavy_hitters <= {row[0] for row in actual}
    for locality, estimate, total_rows in actual:
        assert exact[locality] >= total / 200 and total_rows == total
        assert abs(estimate - exact[locality]) <= ceil(total / 500)

"""Tests for reports and checks on small tables with hand-computed expected results."""

from datetime import date, datetime

import pytest

from starmart.queries import catalog
from tests.awkward_tables import write_tables
from tests.helpers import make_attempt, row_multiset, collect_tuples

UPDATED = "Actualizado"
OUTDATED = "No actualizado"
STAR = {
    "dim_time": [
        (1, 5, 1, 2023, 1),
        (2, 6, 2, 2024, 1),
        (3, 1, 4, 2024, 2),
        (4, 1, 7, 2024, 3),
    ],
    "dim_location": [
        (1, "Alba", "Norte"),
        (2, "Boca", "Norte"),
        (3, "Cima", None),
        (4, "Duna", "Sur"),
    ],
    "dim_platform": [(1, "Uno", "1"), (2, "Dos", "0")],
    "dim_device": [(1, "TV-A", "OS-1"), (2, "TV-B", None), (3, "TV-A", "OS-9")],
    "fact_usage": [
        (1, 1, 1, 1, 1, 4, 1),
        (2, 2, 1, 1, 1, 2, 3),
        (3, 3, 1, 1, 1, 6, 5),
        (4, 1, 2, 2, 1, 9, 1),
        (5, 1, 3, 2, 2, 7, None),
        (6, None, 2, 1, 2, 10, 1),
    ],
}


def make_log_rows(*attempts: tuple) -> list[tuple]:
    return [(seq, *row) for seq, row in enumerate(attempts, 1)]


def times(count: int, **overrides) -> list[tuple]:
    return [make_attempt(**overrides)] * count


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that collects a query's rows over ``STAR`` and the given tables."""

    def run_query(query_name: str, **tables: list[tuple]) -> list[tuple]:
        return collect_tuples(
            catalog()[query_name](spark, write_tables(tmp_path, STAR | tables))
        )

    return run_query


def test_detects_duplicate_keys(result):
    actual = result(
        "check_unique",
        fact_usage=[
            (n, time_id, 2, 3, 4, 0, 0)
            for n, time_id in enumerate([1, 1, 9, None, None])
        ],
        location_feed=[
            (1, "A", "X"),
            (2, "A", "X"),
            (3, "a", "X"),
            (4, "B", None),
            (5, "B", None),
        ],
        device_feed=[(1, "TV", "x"), (1, None, "x"), (2, None, "x"), (None, "TV", "y")],
    )
    assert sorted(actual, key=str) == [
        ("device_key", "TV", None, None, None, 2),
        ("device_pk", "1", None, None, None, 2),
        ("device_pk", None, None, None, None, 1),
        ("fact_key", "1", "2", "3", "4", 2),
        ("location_key", "A", "X", None, None, 2),
    ]


def test_detects_null_and_orphaned_foreign_keys(result):
    actual = result(
        "check_foreign_keys", usage_batches=[(7, 1, 1, 99, None, 1, 0, 0)] * 2
    )
    assert sorted(actual) == [
        ("fact_usage", 6, "time_id", None, "null_id"),
        ("usage_batches", 7, "location_id", 99, "orphan"),
        ("usage_batches", 7, "platform_id", None, "null_id"),
    ]


def test_detects_column_domain_violations(result):
    actual = result(
        "check_column_domains",
        connection_log=make_log_rows(
            make_attempt(os="ñ" * 255), make_attempt(locality="A, " + "x" * 256)
        ),
        usage_batches=[(7, 1, 1, 1, 1, 1, 2**31, -(2**31))] * 2,
    )
    assert sorted(actual) == [
        ("connection_log", 2, "province", "too_long", 256),
        ("usage_batches", 7, "successes", "out_of_range", 2**31),
    ]


def test_detects_unused_dimension_members(result):
    expected = [("dim_device", 3), ("dim_location", 4), ("dim_time", 4)]
    assert sorted(result("unused_dimension_members")) == expected


def test_tied_locations_share_rank_and_null_totals_rank_first(result):
    assert result("rank_locations") == [
        (3, "Cima", None, None, 1),
        (1, "Alba", "Norte", 21, 2),
        (2, "Boca", "Norte", 21, 2),
    ]


def test_rollup_distinguishes_subtotals_from_null_values(result):
    assert row_multiset(result("usage_rollup")) == row_multiset(
        [
            ("city", False, "Norte", "Alba", 1, 2, 6, 4),
            ("city", False, "Norte", "Alba", 2, 1, 6, 5),
            ("city", False, "Norte", "Boca", 1, 1, 9, 1),
            ("city", False, None, "Cima", 1, 1, 7, None),
            ("city", True, "Norte", "Alba", None, 3, 12, 9),
            ("city", True, "Norte", "Boca", None, 1, 9, 1),
            ("city", True, None, "Cima", None, 1, 7, None),
            ("province", False, "Norte", None, 1, 3, 15, 5),
            ("province", False, "Norte", None, 2, 1, 6, 5),
            ("province", False, None, None, 1, 1, 7, None),
            ("province", True, "Norte", None, None, 4, 21, 10),
            ("province", True, None, None, None, 1, 7, None),
            ("all", False, None, None, 1, 4, 22, 5),
            ("all", False, None, None, 2, 1, 6, 5),
            ("all", True, None, None, None, 5, 28, 10),
        ]
    )


def test_outdated_groups_per_device(result):
    assert sorted(result("outdated_share_by_device")) == [
        ("TV-A", 3, 1, 1 / 3, 1, 1),
        ("TV-B", 1, 1, 1.0, 1, 1),
    ]


def test_status_transitions_between_quarters(result):
    assert sorted(result("status_transitions")) == [
        ("Dos", 1, UPDATED, "absent", 1),
        ("Dos", 1, OUTDATED, "absent", 1),
        ("Uno", 1, UPDATED, OUTDATED, 1),
        ("Uno", 2, OUTDATED, "absent", 1),
    ]


def test_top_platforms_are_limited_to_five_per_province_despite_ties(result):
    actual = result(
        "top_platforms_by_province",
        dim_platform=[(n, name, "1") for n, name in enumerate("FEDCBA")],
        fact_usage=[(n, 1, 1, n % 6, 1, 2, 1) for n in range(7)]
        + [(9, 3, 4, 0, 1, 1, None)],
    )
    tied_rows = [("Norte", 1, name, 3, 2) for name in "ABCD"]
    assert sorted(actual) == [
        *tied_rows,
        ("Norte", 1, "F", 6, 1),
        ("Sur", 2, "F", None, 1),
    ]


def test_weekly_failure_rate_uses_calendar_day_window(result):
    attempts = make_log_rows(
        make_attempt(event_date="2024-01-01", success=0),
        *times(3, event_date="2024-1-7"),
        make_attempt(event_date="2024-01-08", success=0),
        make_attempt(event_date="2024-1-8"),
        make_attempt(event_date="2024-01-08", success=2),
    )
    assert sorted(result("daily_failure_rate", connection_log=attempts)) == [
        ("Uno", date(2024, 1, 1), 1, 1, 1.0, 1.0),
        ("Uno", date(2024, 1, 7), 3, 0, 0.0, 0.25),
        ("Uno", date(2024, 1, 8), 2, 1, 0.5, 0.2),
    ]


def test_outage_ends_at_first_day_below_threshold(result):
    attempts = make_log_rows(
        *times(5, event_date="2024-01-31", success=0),
        *times(6, event_date="2024-02-01", success=0, locality="Boca"),
        make_attempt(event_date="2024-02-01", locality="Cima"),
        *times(4, event_date="2024-02-02", success=0),
        *times(5, event_date="2024-02-03", success=0),
    )
    assert sorted(result("platform_outage_spells", connection_log=attempts)) == [
        ("Uno", date(2024, 1, 31), date(2024, 2, 1), 2, 1, 11, 2),
        ("Uno", date(2024, 2, 3), date(2024, 2, 3), 1, 0, 5, 1),
    ]


def test_streak_requires_five_failures_and_ignores_invalid_flags(result):
    flags = [0, 0, 2, 0, 0, 0, 1, 0, 0, 0, 0, 1, *[0] * 6]
    attempts = make_log_rows(*(make_attempt(success=flag) for flag in flags))
    assert sorted(result("failure_streaks", connection_log=attempts)) == [
        (1, 6, "Alba, Norte", "TV-A", "Uno", 5, 7),
        (13, 18, "Alba, Norte", "TV-A", "Uno", 6, None),
    ]


def test_arrival_delays_per_quarter(result):
    attempts = make_log_rows(
        *times(98),
        make_attempt(received_at=datetime(2024, 1, 8)),
        make_attempt(received_at=datetime(2024, 4, 1)),
        make_attempt(event_date="2024-04-01", received_at=datetime(2024, 3, 30)),
    )
    assert sorted(result("late_arrival_profile", connection_log=attempts)) == [
        (2024, 1, 100, 2, 1, 3, 87),
        (2024, 2, 1, 0, 0, -2, -2),
    ]


def test_reverting_to_previous_os_starts_new_validity_period(result):
    observations = [
        (1, "A"),
        (3, "B"),
        (3, "A"),
        (4, "B"),
        (4, "B"),
        (4, "A"),
        (9, "A"),
    ]
    attempts = make_log_rows(
        *(
            make_attempt(event_date=f"2024-{month}-9", os=os)
            for month, os in observations
        )
    )
    assert sorted(result("device_os_history", connection_log=attempts)) == [
        ("TV-A", date(2024, 1, 1), date(2024, 4, 1), "A", 2),
        ("TV-A", date(2024, 4, 1), date(2024, 9, 1), "B", 1),
        ("TV-A", date(2024, 9, 1), None, "A", 1),
    ]


def test_quarter_ranking_includes_year_over_year_comparison(result):
    attempts = make_log_rows(
        make_attempt(event_date="2022-04-01"),
        *times(2, event_date="2023-01-01", success=0),
        *times(3, event_date="2024-01-01"),
        *times(3, event_date="2024-04-01"),
    )
    assert sorted(result("quarter_ranking_by_year", connection_log=attempts)) == [
        (2022, 2, 1, 0, 1, None, None),
        (2023, 1, 2, 2, 1, None, None),
        (2024, 1, 3, 0, 1, 2, 1.5),
        (2024, 2, 3, 0, 1, None, None),
    ]


def test_reconciles_fact_table_with_log(result):
    attempts = make_log_rows(
        *times(6),
        *times(4, success=0),
        make_attempt(event_date="2024-05-05"),
        make_attempt(platform="Tres"),
    )
    assert sorted(result("reconcile_fact_with_log", connection_log=attempts)) == [
        ("TV-A", "Alba", "Norte", 1, "Tres", 1, 0, None, None, "only_log"),
        ("TV-A", "Alba", "Norte", 1, "Uno", 6, 4, 6, 4, "equal"),
        ("TV-A", "Alba", "Norte", 2, "Uno", 1, 0, 6, 5, "different"),
        ("TV-A", "Boca", "Norte", 1, "Dos", None, None, 9, 1, "only_stored"),
    ]


def test_failures_are_counted_when_group_has_success_in_any_file(result):
    attempts = make_log_rows(
        make_attempt(success=0),
        make_attempt(success=0, platform="Dos"),
        make_attempt(success=9),
        make_attempt(locality="Alba", platform="Dos"),
        make_attempt(locality="A, B, C", event_date=None),
        make_attempt(locality="A, B, C"),
        *times(2, file_id=2, event_date="2023-03-03"),
    )
    assert sorted(result("reconcile_by_cause", connection_log=attempts)) == [
        (1, "bad_date", 1, 1, 0),
        (1, "bad_locality", 1, 1, 0),
        (1, "counted", 1, 0, 1),
        (1, "failure_only", 1, 0, 1),
        (1, "missing_key", 1, 1, 0),
        (1, "odd_flag", 1, 0, 0),
        (2, "counted", 2, 2, 0),
    ]


def test_attempts_are_overwritten_only_by_success_in_later_file(result):
    attempts = make_log_rows(
        make_attempt(),
        *times(2, success=0),
        make_attempt(platform="Dos"),
        make_attempt(file_id=2),
        make_attempt(file_id=3, platform="Dos", success=0),
    )
    assert sorted(result("overwritten_attempts", connection_log=attempts)) == [
        (1, 2, 4, 1, 3),
        (2, 1, 1, 0, 0),
        (3, 0, 0, 0, 0),
    ]


def test_audit_compares_attributed_and_actual_os(result):
    attempts = make_log_rows(
        make_attempt(),
        make_attempt(os="OS-9", success=0),
        make_attempt(device_type="TV-B", os=None),
        make_attempt(device_type="TV-B"),
        make_attempt(device_type="TV-C"),
    )
    assert sorted(result("os_attribution_audit", connection_log=attempts), key=str) == [
        ("OS-1", "OS-1", 1, 0, False),
        ("OS-1", "OS-9", 0, 1, True),
        (None, "OS-1", 1, 0, True),
        (None, None, 1, 0, False),
    ]


def test_builds_reports_directly_from_log(result):
    attempts = make_log_rows(
        make_attempt(os="First", event_date=None),
        make_attempt(),
        make_attempt(success=0),
        make_attempt(platform="Dos", event_date="2024-12-01"),
        make_attempt(platform="Tres", success=0),
    )
    assert sorted(result("log_to_reports", connection_log=attempts)) == [
        ("failures_by_os", "First", 1, None),
        ("quarter_ranking", "1", 2, 1),
        ("quarter_ranking", "4", 1, 2),
        ("successes_by_os", "First", 2, None),
        ("top_platforms", "Dos", 1, 2),
        ("top_platforms", "Uno", 2, 1),
    ]


def test_profiles_log_columns(result):
    attempts = make_log_rows(
        *(
            make_attempt(platform=name, os=None)
            for name in ["b", "añ", "b", "añ", "", None]
        )
    )
    assert sorted(result("profile_log_columns", connection_log=attempts)) == [
        ("device_type", 0, 0, 1, 4, "TV-A", 6),
        ("event_date", 0, 0, 1, 10, "2024-01-05", 6),
        ("locality", 0, 0, 1, 11, "Alba, Norte", 6),
        ("os", 6, 0, 0, None, None, 0),
        ("platform", 1, 1, 3, 2, "añ", 2),
        ("success", 0, 0, 1, 1, "1", 6),
    ]


def test_missing_province_is_filled_only_when_unambiguous(result):
    locations = [("A", "X"), ("A", "X"), ("A", ""), ("A", None), ("B", "X"), ("B", "Y")]
    actual = result(
        "fill_missing_province",
        dim_location=[(n, *location) for n, location in enumerate(locations)],
        connection_log=make_log_rows(
            *(make_attempt(locality=name) for name in ["A", "B", "a", "A, Z", None])
        ),
    )
    assert sorted(actual) == [(1, "A", 1, "X"), (2, "B", 2, None), (3, "a", 0, None)]

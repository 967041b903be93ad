"""End-to-end load tests on a log small enough to verify by hand."""

import pytest

from starmart import LoadOptions, LogFiles, Warehouse, load_log, run_etl
from starmart.operators.constraints import ConstraintViolation
from starmart.plans import load
from starmart.plans.reports import STANDARD_REPORTS, platform_status
from starmart.sources.csv_export import get_current_export_path
from tests.helpers import (
    make_attempt,
    row_multiset,
    make_df,
    collect_tuples,
    make_log,
    star_contents,
    capture_plans,
    write_csv,
)

# The last value of each tuple is the number of times the attempt is repeated.
LOG = [
    row
    for *row, copies in [
        ("2023-01-15", "Paraná, Entre Ríos", "Alpha", 1, "TV-A", "OS-1", 6),
        ("2024-03-31", "Paraná, Entre Ríos", "Alpha", 0, "TV-A", "OS-2", 4),
        ("2023-04-01", "Paraná, Entre Ríos", "Beta", 1, "TV-A", "OS-1", 5),
        ("2023-07-01", "Colón, Entre Ríos", "Gamma", 0, "TV-B", "OS-2", 5),
        ("2023-09-30", "Colón, Entre Ríos", "Gamma", 1, "TV-B", "OS-2", 6),
        ("2023-10-01", "Colón, Buenos Aires", "Delta", 1, "TV-C", "OS-1", 3),
        ("2023-12-31", "Colón, Buenos Aires", "Epsilon", 1, "TV-C", "OS-1", 1),
        ("2023-12-31", "Colón, Buenos Aires", "Zeta", 1, "TV-C", "OS-1", 1),
        ("2024-02-29", "Rosario, Santa Fe", "Eta", 0, "TV-D", "OS-3", 2),
        ("2023-05-05", "Rosario", "Alpha", 1, "TV-A", "OS-1", 1),
        ("2023-01-15", "Paraná, Entre Ríos", "Alpha", 2, "TV-A", "OS-1", 1),
    ]
    for _ in range(copies)
]
FACT = [
    (1, 1, 1, 1, 1, 6, 4),
    (2, 3, 1, 2, 1, 5, 0),
    (3, 4, 2, 3, 2, 6, 5),
    (4, 6, 3, 4, 3, 3, 0),
    (5, 6, 3, 5, 3, 1, 0),
    (6, 6, 3, 6, 3, 1, 0),
]
NIGHTLY = LoadOptions(name="nightly")


def make_source(spark, rows):
    return LogFiles(make_log(spark, [(*make_attempt()[:2], *row) for row in rows]))


@pytest.fixture(scope="module")
def first(spark, tmp_path_factory):
    """Return the release from loading ``LOG`` along with two synthetic malformed files."""
    base_dir = tmp_path_factory.mktemp("load")
    write_csv(base_dir / "in" / "log-1.csv", LOG[:12])
    write_csv(base_dir / "in" / "log-10.csv", LOG[12:])
    write_csv(
        base_dir / "in" / "log-2.csv",
        [LOG[-2], ("2023-02-30", "A, B, C", "New", 1, "TV", "")],
    )
    write_csv(base_dir / "in" / "log-3.csv", [("1", "2")], header=["Fecha", "Otra"])
    return run_etl(spark, str(base_dir / "in"), str(base_dir / "warehouse"))


@pytest.fixture
def loaded(first, warehouse):
    """Return a per-test warehouse seeded with the tables from ``first``."""
    with warehouse.draft() as draft:
        for table_name in star_contents(first):
            draft.replace(table_name, first[table_name])
    return warehouse


def test_dimension_ids_and_attributes_follow_first_occurrence(first):
    assert sorted(collect_tuples(first["dim_location"])) == [
        (1, "Paraná", "Entre Ríos"),
        (2, "Colón", "Entre Ríos"),
        (3, "Colón", "Buenos Aires"),
        (4, "Rosario", "Santa Fe"),
        (5, "Rosario", None),
    ]
    assert sorted(collect_tuples(first["dim_platform"])) == [
        (1, "Alpha", "1"),
        (2, "Beta", "1"),
        (3, "Gamma", "0"),
        (4, "Delta", "1"),
        (5, "Epsilon", "1"),
        (6, "Zeta", "1"),
        (7, "Eta", "0"),
    ]
    assert sorted(collect_tuples(first["dim_device"])) == [
        (1, "TV-A", "OS-1"),
        (2, "TV-B", "OS-2"),
        (3, "TV-C", "OS-1"),
        (4, "TV-D", "OS-3"),
    ]
    time_rows = sorted(collect_tuples(first["dim_time"]))
    assert (len(time_rows), time_rows[1], time_rows[-1]) == (
        9,
        (2, 31, 3, 2024, 1),
        (9, 5, 5, 2023, 2),
    )


def test_fact_aggregates_across_years_and_drops_failure_only_groups(first):
    assert sorted(collect_tuples(first["fact_usage"])) == FACT


def test_reports(first):
    reports = {
        name: collect_tuples(report(first)) for name, report in STANDARD_REPORTS.items()
    }
    assert [row[-2:] for row in reports["platform_status"]] == [
        (10, "Actualizado"),
        *((total, "No actualizado") for total in (5, 11, 3, 1, 1)),
    ]
    assert reports["top_platforms"] == [
        ("Gamma", 11, 1),
        ("Alpha", 10, 2),
        ("Beta", 5, 3),
        ("Delta", 3, 4),
        ("Epsilon", 1, 5),
    ]
    assert reports["quarter_ranking"] == [(1, 11, 3), (2, 10, 1), (3, 5, 2), (3, 5, 4)]
    assert reports["successes_by_os"] == [("OS-1", 16), ("OS-2", 6)]
    assert reports["failures_by_os"] == [("OS-1", 4), ("OS-2", 5)]


def test_all_outputs_are_published_in_one_release(first):
    assert first.number == 1
    assert first["platform_status"].count() == len(FACT)
    assert collect_tuples(first[load.LOAD_TOTALS]) == [(23, 22, 1, 11, 9, 2)]
    export_path = get_current_export_path(first.spark, load.export_folder(first))
    exported_rows = sorted(
        collect_tuples(first.spark.read.csv(export_path, header=True, inferSchema=True))
    )
    assert len(exported_rows) == len(FACT)
    assert exported_rows[0] == (
        "TV-A",
        "Paraná",
        "Entre Ríos",
        1,
        "Alpha",
        6,
        4,
        1,
        1,
        1,
        1,
    )


def test_rejected_files_are_recorded_with_their_reasons(first):
    files = first[load.LOAD_FILES].collect()
    assert {f.file_name.rsplit("/")[-1]: (f.status, f.reasons) for f in files} == {
        "log-1.csv": ("loaded", []),
        "log-10.csv": ("loaded", []),
        "log-2.csv": ("rejected", ["bad_date", "bad_locality"]),
        "log-3.csv": ("rejected", ["missing_columns"]),
    }


@pytest.mark.parametrize("rows", [LOG, []], ids=["same log", "empty log"])
def test_reload_leaves_tables_unchanged(spark, first, loaded, rows):
    assert star_contents(load_log(loaded, make_source(spark, rows))) == star_contents(
        first
    )


def test_rerun_anti_joins_fact_once_without_rewriting_fact_or_view(
    spark, warehouse, monkeypatch
):
    # Synthetic rows with missing values.
    incomplete_rows = [
        make_attempt(locality=None),
        make_attempt(platform=None),
        make_attempt(locality="", success=None),
    ]
    source = LogFiles(
        make_log(spark, [make_attempt(), make_attempt(), *incomplete_rows])
    )
    first_release = load_log(warehouse, source, NIGHTLY)
    plans = []
    capture_plans(monkeypatch, plans.append)
    second_release = load_log(warehouse, source, NIGHTLY)

    assert (
        len([plan for plan in plans if "location_id#" in plan and "LeftAnti" in plan])
        == 1
    )
    for table_name in ("fact_usage", "platform_status"):
        assert second_release.tables[table_name] == first_release.tables[table_name]
    assert collect_tuples(second_release["fact_usage"]) == [(1, 1, 1, 1, 1, 2, 0)]


def test_rerun_repairs_fact_rows_modified_since_last_load(spark, loaded):
    load_log(loaded, make_source(spark, LOG), NIGHTLY)
    # Simulate corruption: a modified count, a deleted fact row, duplicate keys and a null ID.
    extra_rows = [
        (7, *FACT[1][1:5], 5, None),
        (8, *FACT[2][1:5], 1, 5),
        (9, None, 1, 1, 1, 3, 3),
    ]
    with loaded.draft() as draft:
        corrupted_rows = [(*FACT[0][:5], 99, 4), *FACT[1:5], *extra_rows]
        draft.replace("fact_usage", make_df(spark, corrupted_rows, "fact_usage"))
        load.store_status_view(draft)

    release = load_log(loaded, make_source(spark, LOG), NIGHTLY)
    repaired_rows = [
        (7, *FACT[1][1:]),
        (8, *FACT[2][1:]),
        extra_rows[2],
        (10, *FACT[5][1:]),
    ]
    assert row_multiset(release["fact_usage"]) == row_multiset(
        [*FACT[:5], *repaired_rows]
    )
    assert row_multiset(release["platform_status"]) == row_multiset(
        platform_status(release)
    )


def test_incremental_load_upserts_counts_and_preserves_existing_dimension_rows(
    spark, first, loaded
):
    new_rows = [
        ("2025-02-01", "Paraná, Entre Ríos", "Alpha", 1, "TV-A", "OS-9"),
        ("2024-02-29", "Rosario, Santa Fe", "Eta", 1, "TV-D", "OS-3"),
    ]
    expected = star_contents(first)
    expected["dim_time"][10, 1, 2, 2025, 1] = 1
    expected["fact_usage"] = row_multiset(
        [(1, 1, 1, 1, 1, 1, 0), *FACT[1:], (7, 1, 4, 7, 4, 1, 0)]
    )
    assert star_contents(load_log(loaded, make_source(spark, new_rows))) == expected


def test_failure_only_groups_can_be_kept(spark, loaded):
    release = load_log(
        loaded, make_source(spark, LOG), LoadOptions(keep_failure_only=True)
    )
    assert row_multiset(release["fact_usage"]) == row_multiset(
        [*FACT, (7, 1, 4, 7, 4, 0, 2)]
    )


def test_strict_load_publishes_nothing_if_a_file_is_rejected(spark, warehouse):
    source = LogFiles(
        make_log(spark, [make_attempt(), make_attempt(file_id=2, platform="x" * 256)])
    )
    with pytest.raises(ConstraintViolation, match="rejected file.*long_text"):
        load_log(warehouse, source, LoadOptions(strict=True))
    assert warehouse.current().number == 0


def test_crashed_load_publishes_nothing_and_resumes_after_dimension_step(
    spark, first, loaded, monkeypatch
):
    source = make_source(
        spark, [("2025-02-01", "Nueva, Sur", "Theta", 1, "TV-E", "OS-9")]
    )

    def simulate_crash(*_):
        raise ConnectionError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(load, "store_status_view", simulate_crash)
        load_log(loaded, source, NIGHTLY)
    reopened = Warehouse(spark, loaded.root.location)
    assert star_contents(reopened.current()) == star_contents(first)

    monkeypatch.setattr(load, "load_dimensions", simulate_crash)
    release = load_log(reopened, source, NIGHTLY)
    assert row_multiset(release["fact_usage"]) == row_multiset(
        [*FACT, (7, 1, 6, 8, 5, 1, 0)]
    )


def test_resumed_load_validates_late_arriving_files(spark, warehouse, tmp_path):
    initial_rows = [make_attempt()]
    # The invalid date is synthetic.
    late_rows = [
        make_attempt(file_id=2, event_date="never"),
        make_attempt(file_id=2),
        make_attempt(file_id=3, event_date="2024-07-01", locality="Nueva, Sur"),
    ]
    load.prepare_dimensions(warehouse, LogFiles(make_log(spark, initial_rows)), NIGHTLY)
    all_files = LogFiles(make_log(spark, initial_rows + late_rows))
    with pytest.raises(ConstraintViolation, match="bad_date"):
        load_log(warehouse, all_files, LoadOptions(NIGHTLY.name, strict=True))

    resumed = load_log(warehouse, all_files, NIGHTLY)
    uninterrupted = load_log(
        Warehouse(spark, str(tmp_path / "unbroken")), all_files, NIGHTLY
    )
    assert star_contents(resumed) == star_contents(uninterrupted)
    assert row_multiset(resumed[load.LOAD_FILES]) == row_multiset(
        uninterrupted[load.LOAD_FILES]
    )
    assert row_multiset(resumed["fact_usage"]) == row_multiset(
        [(1, 1, 1, 1, 1, 1, 0), (2, 2, 2, 1, 1, 1, 0)]
    )


def test_rerun_does_not_duplicate_groups_with_null_time_id(spark, warehouse):
    time_rows = [(1, 5, 1, 2024, None), (2, 5, 4, 2024, None)]
    with warehouse.draft() as draft:
        draft.replace("dim_time", make_df(spark, time_rows, "dim_time"))
        draft.replace(
            "fact_usage", make_df(spark, [(1, None, 1, 1, 1, 9, 9)], "fact_usage")
        )
    source = LogFiles(
        make_log(spark, [make_attempt(), *[make_attempt(event_date="2024-04-05")] * 2])
    )

    first_run, second_run = (
        star_contents(load_log(warehouse, source)) for _ in range(2)
    )
    assert first_run == second_run
    assert first_run["fact_usage"] == row_multiset(
        [(1, None, 1, 1, 1, 9, 9), (2, None, 1, 1, 1, 1, 0), (3, None, 1, 1, 1, 2, 0)]
    )


def test_foreign_key_violation_blocks_publishing(spark, loaded, monkeypatch):
    monkeypatch.setattr(load, "load_dimensions", lambda *_: None)
    source = make_source(
        spark, [("2025-02-01", "Nueva, Sur", "Alpha", 1, "TV-A", "OS-1")]
    )
    with pytest.raises(ConstraintViolation, match="foreign key.*Nueva"):
        load_log(loaded, source)
    assert loaded.current().number == 1


def test_duplicate_id_blocks_publishing(spark, loaded):
    with loaded.draft() as draft:
        draft.append("dim_device", make_df(spark, [(4, "TV-Z", None)], "dim_device"))
    with pytest.raises(ConstraintViolation, match="unique key.*dim_device id"):
        load_log(loaded, make_source(spark, LOG))

import random
import re
from itertools import combinations, product

import pytest

from starmart import LogFiles, Warehouse, load_backlog, load_log, read_csv_logs
from starmart.operators.dimensions import first_row_per_key
from starmart.plans.backlog import FILE_LEDGER, read_loaded_groups
from starmart.plans.repairs import merge_location_spellings
from tests.helpers import (
    make_attempt,
    row_multiset,
    executed_plan,
    make_df,
    collect_tuples,
    make_log,
    star_contents,
    capture_plans,
    write_csv,
)


@pytest.fixture(scope="module")
def log(spark):
    """Build a log of three files with interleaved rows, plus one with a synthetic invalid date."""
    rng = random.Random(3)
    rows = [
        make_attempt(
            file_id=rng.choice([30, 10, 20]),
            event_date=f"2024-{rng.randint(1, 6)}-{rng.randint(1, 3)}",
            locality=rng.choice(["A, X", "B, X", "A, Y", "C", None]),
            platform=rng.choice(["Uno", "Dos"]),
            success=rng.choice([1, 1, 0, None]),
            device_type=rng.choice(["TV-A", "TV-B"]),
            os=rng.choice(["OS-1", "OS-2", None]),
        )
        for _ in range(150)
    ]
    return make_log(
        spark, [make_attempt(file_id=15, event_date="never", platform="Tres"), *rows]
    )


def test_backlog_load_matches_sequential_loads_including_ids(
    spark, log, warehouse, tmp_path
):
    sequential_warehouse = Warehouse(spark, str(tmp_path / "one_by_one"))
    for file_id in (10, 20, 30):
        load_log(sequential_warehouse, LogFiles(log.filter(log.file_id == file_id)))

    release = load_backlog(warehouse, LogFiles(log))
    assert star_contents(release) == star_contents(sequential_warehouse.current())
    assert row_multiset(release[FILE_LEDGER].drop("file_name")) == row_multiset(
        [
            ([15], ["bad_date"], "rejected"),
            *(([file_id], [], "loaded") for file_id in (10, 20, 30)),
        ]
    )
    assert load_backlog(warehouse, LogFiles(log)).number == release.number


def test_merged_group_keeps_its_max_file_id(spark, warehouse):
    initial_rows = [
        make_attempt(file_id=5, platform="Dos"),
        *[make_attempt(file_id=9, locality="ALBA, Norte")] * 7,
    ]
    load_backlog(warehouse, LogFiles(make_log(spark, initial_rows)))
    merge_location_spellings(warehouse)
    release = load_backlog(
        warehouse, LogFiles(make_log(spark, [make_attempt(file_id=1)]))
    )
    assert collect_tuples(read_loaded_groups(release).filter("platform = 'Uno'")) == [
        ("TV-A", "Alba", "Norte", 1, "Uno", 7, 0, [1], [9], 2)
    ]


def test_rejected_file_is_loaded_after_correction(spark, warehouse, tmp_path):
    def run_backlog_load():
        return load_backlog(warehouse, read_csv_logs(spark, str(tmp_path / "in")))

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.csv").touch()
    run_backlog_load()
    write_csv(tmp_path / "in" / "1.csv", [make_attempt()[2:]])
    release = run_backlog_load()
    assert row_multiset(release[FILE_LEDGER].select("reasons")) == row_multiset(
        [(["empty_file"],), ([],)]
    )
    assert read_loaded_groups(release).count() == 1


def test_groups_are_aggregated_by_ids_and_sorted_without_file_numbers(
    spark, warehouse, monkeypatch
):
    # Synthetic null and empty values. Every row is duplicated with the same ``seq``.
    edge_rows = [
        make_attempt(**{name: None})
        for name in ("locality", "platform", "device_type", "success")
    ]
    edge_rows += [
        make_attempt(locality="Alba"),
        make_attempt(locality=", ", platform="", device_type=""),
    ]
    later_rows = [
        make_attempt(file_id=2),
        make_attempt(file_id=2, success=0),
        make_attempt(file_id=3, success=0),
    ]
    log_df = make_log(spark, [make_attempt(), *edge_rows, *later_rows])
    plans = []
    capture_plans(monkeypatch, plans.append)
    release = load_backlog(warehouse, LogFiles(log_df.union(log_df)))

    assert sorted(collect_tuples(read_loaded_groups(release))) == [
        ("", "", "", 1, "", 2, 0, [1], [1], 1),
        ("TV-A", "Alba", "Norte", 1, "Uno", 2, 2, [1], [2], 2),
    ]
    grouping_keys = re.findall(r"keys=\[([^\]]*locality#[^\]]*)\]", "".join(plans))
    assert grouping_keys and not [
        keys for keys in grouping_keys if "device_type#" in keys
    ]
    (numbering_plan,) = [plan for plan in plans if "Sort [first_file_id#" in plan]
    assert "first_file#" not in numbering_plan


def test_first_row_per_key_is_exact_and_does_not_shuffle_by_file_id(spark):
    min_long, max_long = -(2**63), 2**63 - 1
    positions = product(
        [min_long, 0, 1, max_long - 1, max_long, None],
        [min_long, -1, 0, max_long, None],
    )
    pairs = list(enumerate(combinations(positions, 2)))
    rows = [
        (key, *position) for key, pair in pairs for position in (*reversed(pair), *pair)
    ]
    input_df = make_df(spark, rows, "key int, file_id bigint, seq bigint")
    first_rows_df = first_row_per_key(input_df, ["key"], (), ["file_id", "seq"])

    # ``seq`` is only meaningful within a file, so it is null when ``file_id`` is null.
    expected = [
        (key, file_id, None if file_id is None else seq)
        for key, ((file_id, seq), _) in pairs
    ]
    assert row_multiset(first_rows_df) == row_multiset(expected)
    first_shuffle = re.findall(
        r"Exchange hashpartitioning\(.*", executed_plan(first_rows_df)
    )[-1]
    assert "file_id" not in first_shuffle

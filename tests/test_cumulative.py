from datetime import date

from starmart.plans import cumulative
from tests.helpers import (
    make_attempt,
    row_multiset,
    executed_plan,
    collect_tuples,
    make_log,
)


def test_accumulate_counts_each_file_exactly_once(spark, warehouse):
    file1_rows = [
        make_attempt(file_id=1),
        make_attempt(file_id=1, success=0, platform="Dos"),
    ]
    file2_rows = [make_attempt(file_id=2), make_attempt(file_id=2, success=0)]
    for batch in (file2_rows, file1_rows + file2_rows, file1_rows):
        totals_df = cumulative.accumulate(warehouse, make_log(spark, batch))

    assert row_multiset(
        totals_df.select("platform", "successes", "failures")
    ) == row_multiset([("Uno", 2, 1), ("Dos", 0, 1)])
    assert sorted(collect_tuples(warehouse.current()["accumulated_usage_files"])) == [
        (1,),
        (2,),
    ]


def test_late_arriving_attempt_rewrites_only_its_quarter_partition(spark, warehouse):
    days = ["2023-01-05", "2023-04-05", "2024-01-05"]
    initial_rows = [make_attempt(event_date=day) for day in days]
    before_df = cumulative.load_daily_fact(warehouse, make_log(spark, initial_rows))
    late_rows = [
        make_attempt(file_id=2, event_date="2023-1-5", success=0),
        make_attempt(file_id=2, event_date="2023-04-05", locality="No province"),
        make_attempt(file_id=1, event_date="2024-01-05"),
    ]
    after_df = cumulative.load_daily_fact(warehouse, make_log(spark, late_rows))

    assert row_multiset(
        after_df.select("event_day", "successes", "failures")
    ) == row_multiset(
        [(date(2023, 1, 5), 1, 1), (date(2023, 4, 5), 1, 0), (date(2024, 1, 5), 1, 0)]
    )
    changed_files = set(before_df.inputFiles()) ^ set(after_df.inputFiles())
    assert changed_files and all(
        "/year=2023/quarter=1/" in name for name in changed_files
    )
    assert "PartitionFilters: [isnotnull(year" in executed_plan(
        after_df.filter("year = 2024")
    )

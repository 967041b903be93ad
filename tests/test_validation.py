"""Tests for the side outputs and exactness of the validation checks."""

from pyspark.sql import functions as F

from starmart.plans import audits, staging
from starmart.queries.shared_sql import LOG
from starmart.queries.workspace import read_log
from tests.helpers import (
    make_attempt,
    row_multiset,
    fetch_duckdb_rows,
    collect_tuples,
    make_log,
)

INVALID_ROWS_SQL = """
SELECT {columns}, list_filter(
    [if(bad_date, 'bad_date', ''), if(bad_locality, 'bad_locality', ''),
     if(long_text, 'long_text', '')],
    lambda reason: reason != ''
) AS reasons
FROM parsed WHERE reasons != []
"""


def test_validation_quarantines_invalid_rows_and_keeps_accepted_files(
    spark, awkward_dir, warehouse
):
    log_df = read_log(spark, awkward_dir)
    staging.validate_files(warehouse, log_df)

    release = warehouse.current()
    columns = ", ".join(log_df.columns)
    invalid_rows = fetch_duckdb_rows(
        awkward_dir, f"WITH {LOG} {INVALID_ROWS_SQL.format(columns=columns)}"
    )
    accepted_rows = fetch_duckdb_rows(
        awkward_dir, f"WITH {LOG} SELECT {columns} FROM accepted"
    )
    assert row_multiset(release[staging.QUARANTINE_TABLE]) == row_multiset(invalid_rows)
    assert row_multiset(release[staging.ACCEPTED_LOG_TABLE]) == row_multiset(
        accepted_rows
    )


def test_every_log_row_is_either_staged_or_quarantined(spark, awkward_dir, warehouse):
    log_df = read_log(spark, awkward_dir)
    staged_df = staging.stage_with_quarantine(warehouse, log_df)
    quarantined_df = warehouse.current()[staging.QUARANTINE_TABLE]
    assert row_multiset(staged_df.select("seq")) + row_multiset(
        quarantined_df.select("seq")
    ) == row_multiset(log_df.select("seq"))


def test_duplicate_file_detection_is_exact_when_all_hashes_collide(spark):
    a = {"platform": None, "os": "x"}
    b = {"platform": "x", "os": None}
    rows_by_file = {
        1: [a, a, b],
        2: [a, b, b],
        3: [b, a, a],
        4: [b, b, a],
        5: [b, b, b],
        6: [a, b],
    }
    log_df = make_log(
        spark,
        [
            make_attempt(file_id=file_id, **row)
            for file_id, rows in rows_by_file.items()
            for row in rows
        ],
    )
    duplicates_df = audits.find_duplicate_files(log_df, row_hash=F.lit(0))
    assert sorted(collect_tuples(duplicates_df)) == [(3, 1, 3), (4, 2, 3)]

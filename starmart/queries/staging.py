"""Queries that read, validate and stage the log, end to end and as individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.functions import measures
from starmart.operators import columns
from starmart.plans import staging
from starmart.queries import shared_sql as sql
from starmart.queries.workspace import create_empty_warehouse, read, read_log
from starmart.sources.csv_logs import read_csv_logs
from starmart.sources.line_archive import restore_files
from starmart.sources.scratch import create_scratch_folder


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived CSV logs and read them into a typed table, recording malformed files."""
    folder = create_scratch_folder(spark, "csv") / "logs"
    restore_files(read(spark, data_dir, "csv_lines"), folder)
    logs = read_csv_logs(spark, folder)
    with create_empty_warehouse(spark).draft() as draft:
        draft.replace("malformed_files", logs.files.filter("array_size(reasons) > 0"))
    return logs.rows


CSV_SCAN_SQL = f"WITH {sql.CSV_ROWS} SELECT * FROM csv_rows"


def validate_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each log file, quarantining invalid rows and storing accepted files separately."""
    return staging.validate_files(
        create_empty_warehouse(spark), read_log(spark, data_dir)
    )


VALIDATE_LOG_FILES_SQL = f"""
WITH {sql.LOG}
SELECT file_id, count(*) AS row_count, count(*) FILTER (bad_date) AS bad_dates,
    count(*) FILTER (bad_locality) AS bad_localities, count(*) FILTER (long_text) AS long_texts,
    NOT bool_or(bad_date OR bad_locality OR long_text) AS accepted
FROM parsed GROUP BY file_id
"""


def stage_connection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid attempts and quarantine invalid ones."""
    return staging.stage_with_quarantine(
        create_empty_warehouse(spark), read_log(spark, data_dir)
    )


STAGE_CONNECTION_LOG_SQL = f"""
WITH {sql.LOG}
SELECT seq, day, month, year, quarter, city, province, platform, success,
    if(success = 0, 1, 0) AS failed, device_type, os
FROM parsed WHERE NOT (bad_date OR bad_locality OR long_text)
"""


def parse_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attempt's raw date string and its parsed date, which is null if invalid."""
    parsed_df = staging.with_event_day(read_log(spark, data_dir))
    return parsed_df.select("seq", "event_date", "event_day")


PARSE_EVENT_DATE_SQL = f"WITH {sql.LOG} SELECT seq, event_date, event_day FROM parsed"


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the day of month, month, year and quarter of each attempt."""
    date_parts_df = staging.with_calendar(read_log(spark, data_dir))
    return date_parts_df.select("seq", "day", "month", "year", "quarter")


CALENDAR_PARTS_SQL = f"WITH {sql.LOG} SELECT seq, day, month, year, quarter FROM parsed"


def split_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each attempt's locality into city and province, flagging values with extra parts."""
    location_df = staging.with_location(read_log(spark, data_dir))
    return location_df.select("seq", "city", "province", "extra_pieces")


SPLIT_LOCALITY_SQL = f"""
WITH {sql.LOG} SELECT seq, city, province, bad_locality AS extra_pieces FROM parsed
"""


def filter_successful(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successful connection attempts."""
    return read_log(spark, data_dir).filter(measures.SUCCEEDED)


FILTER_SUCCESSFUL_SQL = "SELECT * FROM connection_log WHERE success = 1"


def failure_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attempt's success value and its 0/1 failure flag."""
    failed = measures.failure_flag().alias("failed")
    return read_log(spark, data_dir).select("seq", "success", failed)


FAILURE_FLAG_SQL = (
    "SELECT seq, success, if(success = 0, 1, 0) AS failed FROM connection_log"
)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the platform dimension's source columns, renamed to match its schema."""
    column_mapping = {"seq": "seq", "platform": "platform", "success": "connection"}
    return columns.project_columns(read_log(spark, data_dir), column_mapping)


PROJECT_COLUMNS_SQL = "SELECT seq, platform, success AS connection FROM connection_log"

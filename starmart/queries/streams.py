"""Queries that backfill the streaming jobs in micro-batches and return their final results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.numbering import greatest_id
from starmart.plans.backlog import read_loaded_groups
from starmart.queries import shared_sql as sql
from starmart.queries.workspace import (
    create_empty_warehouse,
    read,
    read_log,
    create_working_copy,
)
from starmart.schema import DEVICE, FACT, FACT_ID, FACT_KEY, GRAIN, LOCATION, MEASURES
from starmart.streaming import counters, loads, sessions
from starmart.streaming.replay import replay_files, replay_rows
from starmart.streaming.sink import StreamTarget


def stream_csv_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV logs from a folder, with a restart; return each group and its last source file."""
    target = StreamTarget(create_empty_warehouse(spark))
    lines_df = read(spark, data_dir, "csv_lines")
    replay_files(lines_df, partial(loads.watch_csv_folder, target), restart=True)
    groups_df = read_loaded_groups(target.warehouse.current())
    return groups_df.selectExpr(*GRAIN, "last_file[0] AS file_id", *MEASURES)


STREAM_CSV_LOADS_SQL = f"""
WITH {sql.CSV_LOG}
SELECT * FROM (
    SELECT {sql.GRAIN_COLUMNS}, file_id, {sql.COUNTS} FROM accepted WHERE {sql.GRAIN_NOT_NULL}
    GROUP BY ALL HAVING successes > 0
) QUALIFY file_id = max(file_id) OVER (PARTITION BY {sql.GRAIN_COLUMNS})
"""


def stream_ingest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage or quarantine each attempt exactly once across a restart; summarize both tables."""
    target = StreamTarget(create_empty_warehouse(spark))
    log_df = read_log(spark, data_dir)
    replay_rows(log_df, partial(loads.ingest_log, target), restart=True)
    return loads.ingest_summary(target, log_df)


STREAM_INGEST_LOG_SQL = f"""
WITH {sql.LOG}
SELECT if(faulty, 'quarantine', 'staged') AS destination, if(faulty, NULL, year) AS year,
    if(faulty, NULL, quarter) AS quarter, count(*) AS row_count,
    min(seq) AS min_seq, max(seq) AS max_seq
FROM (SELECT *, bad_date OR bad_locality OR long_text AS faulty FROM parsed) GROUP BY ALL
"""


def stream_upsert_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed counts, with a restart; return each fact and the seq of its last update."""
    target = StreamTarget(create_working_copy(spark, data_dir, [FACT]))
    is_existing = F.col(FACT_ID) <= greatest_id(
        target.warehouse.current()[FACT], FACT_ID
    )
    counts_df = read(spark, data_dir, "usage_batches")
    replay_rows(counts_df, partial(loads.upsert_counts, target), restart=True)
    return target.warehouse.current()[FACT].select(
        F.when(is_existing, F.col(FACT_ID)).alias("stored_usage_id"),
        *FACT_KEY,
        *MEASURES,
        "last_seq",
    )


STREAM_UPSERT_FACT_SQL = f"""
WITH {sql.LATEST_COUNTS}
SELECT usage_id AS stored_usage_id, * EXCLUDE (usage_id) FROM kept
UNION ALL SELECT NULL, * EXCLUDE (first_seq) FROM unmatched
"""


def stream_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the location dimension from streamed attempts, with a restart; return new members."""
    target = StreamTarget(create_working_copy(spark, data_dir, [LOCATION.table]))
    attempts_df = read_log(spark, data_dir).select("seq", "locality")
    replay_rows(attempts_df, partial(loads.grow_locations, target), restart=True)
    return target.warehouse.current()[loads.LOCATION_ARRIVALS]


def stream_platform_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts and the update status for each group, with a restart."""
    target = StreamTarget(create_empty_warehouse(spark))
    attempts_df = read_log(spark, data_dir).drop("file_id", "received_at", "os")
    replay_rows(
        attempts_df, partial(counters.track_platform_status, target), restart=True
    )
    return target.warehouse.current()[counters.LIVE_STATUS]


STREAM_PLATFORM_STATUS_SQL = f"""
WITH {sql.LOG}, {sql.BATCH}
SELECT *, successes + failures AS total_attempts, {sql.STATUS} AS update_status FROM batch
"""


def stream_outcomes_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running success and failure counts per operating system in the device dimension."""
    target = StreamTarget(create_empty_warehouse(spark))
    devices_df = read(spark, data_dir, DEVICE.table)
    attempts_df = read_log(spark, data_dir).select("seq", "success", "device_type")
    replay_rows(
        attempts_df,
        partial(counters.track_outcomes_by_os, target, dim_device=devices_df),
    )
    return target.warehouse.current()[counters.OUTCOMES_BY_OS]


STREAM_OUTCOMES_BY_OS_SQL = f"""
WITH {sql.CREDITED_OS}
SELECT c.device_type IS NOT NULL AS known_device, credited_os AS os, {sql.COUNTS}
FROM connection_log l LEFT JOIN credited c ON c.device_type = l.device_type
WHERE success IN (0, 1) GROUP BY ALL
"""


def stream_top_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top five platforms by attempt count for each month."""
    target = StreamTarget(create_empty_warehouse(spark))
    attempts_df = read_log(spark, data_dir).select(
        "seq", "received_at", "platform", "success"
    )
    replay_rows(attempts_df, partial(counters.track_top_platforms, target))
    return target.warehouse.current()[counters.MONTHLY_TOP_PLATFORMS]


STREAM_TOP_PLATFORMS_SQL = """
SELECT *, rank() OVER (PARTITION BY month_start ORDER BY total_attempts DESC) AS platform_rank
FROM (
    SELECT date_trunc('month', received_at)::DATE AS month_start, platform,
        count(*) AS total_attempts
    FROM connection_log WHERE platform IS NOT NULL AND success IN (0, 1) GROUP BY ALL
) QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY total_attempts DESC, platform) <= 5
"""


def stream_daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes per platform and event day, counting attempts over a week late separately."""
    target = StreamTarget(create_empty_warehouse(spark))
    replay_rows(
        read_log(spark, data_dir), partial(counters.track_daily_outcomes, target)
    )
    return target.warehouse.current()[counters.DAILY_OUTCOMES]


STREAM_DAILY_OUTCOMES_SQL = f"""
WITH {sql.LOG}
SELECT platform, event_day, count(*) FILTER (success = 1 AND NOT late) AS successes,
    count(*) FILTER (success = 0 AND NOT late) AS failures, count(*) FILTER (late) AS late_attempts
FROM (SELECT *, received_at::DATE - event_day > 7 AS late FROM parsed)
WHERE platform IS NOT NULL AND success IN (0, 1) AND NOT bad_date GROUP BY ALL
"""


def stream_retry_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed retries, stored by week, and flag sessions that ended in a success."""
    target = StreamTarget(create_empty_warehouse(spark))
    attempts_df = read_log(spark, data_dir).drop("file_id", "event_date", "os")
    replay_rows(attempts_df, partial(sessions.track_sessions, target, period_days=7))
    return sessions.retry_bursts(target.warehouse.current())


STREAM_RETRY_SESSIONS_SQL = """
WITH paused AS (
    SELECT *, received_at > lag(received_at) OVER in_time + INTERVAL 600 SECOND AS after_pause
    FROM connection_log
    WHERE success IN (0, 1)
        AND locality IS NOT NULL AND device_type IS NOT NULL AND platform IS NOT NULL
    WINDOW in_time AS (PARTITION BY locality, device_type, platform ORDER BY received_at, seq)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER in_time AS session_no FROM paused
    WINDOW in_time AS (PARTITION BY locality, device_type, platform ORDER BY received_at, seq)
)
SELECT locality, device_type, platform, min(received_at) AS started_at,
    max(received_at) AS ended_at, count(*) AS attempts, count(*) FILTER (success = 0) AS failures,
    last(success ORDER BY received_at, seq) = 1 AS recovered
FROM numbered GROUP BY locality, device_type, platform, session_no HAVING failures > 0
"""

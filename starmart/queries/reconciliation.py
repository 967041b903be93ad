"""Reconciliation of attempts that are missing from the fact table or misattributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import reconciliation
from starmart.plans.facts import build_fact_groups
from starmart.queries import shared_sql as sql
from starmart.queries.workspace import read, read_log
from starmart.schema import DEVICE
from starmart.sources.tables import ParquetFolder


def grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total rows, successes and failures in the log."""
    return reconciliation.grand_totals(read_log(spark, data_dir))


GRAND_TOTALS_SQL = f"SELECT count(*) AS row_count, {sql.COUNTS} FROM connection_log"


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare success and failure totals between the log and its fact batch."""
    log = read_log(spark, data_dir)
    return reconciliation.reconcile_totals(log, build_fact_groups(log))


RECONCILE_TOTALS_SQL = f"""
WITH {sql.LOG}, {sql.BATCH}
SELECT count(*) FILTER (success = 1) AS source_successes,
    (SELECT coalesce(sum(successes), 0)::BIGINT FROM batch) AS batch_successes,
    count(*) FILTER (success = 1)
        - (SELECT coalesce(sum(successes), 0)::BIGINT FROM batch) AS lost_successes,
    count(*) FILTER (success = 0) AS source_failures,
    (SELECT coalesce(sum(failures), 0)::BIGINT FROM batch) AS batch_failures,
    count(*) FILTER (success = 0)
        - (SELECT coalesce(sum(failures), 0)::BIGINT FROM batch) AS lost_failures
FROM connection_log
"""


def reconcile_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's attempts by reason for inclusion in or exclusion from the fact batch."""
    return reconciliation.reconcile_by_cause(read_log(spark, data_dir))


RECONCILE_BY_CAUSE_SQL = f"""
WITH {sql.LOG}, {sql.BATCH}
SELECT file_id,
    CASE WHEN bad_date THEN 'bad_date'
         WHEN bad_locality THEN 'bad_locality'
         WHEN NOT ({sql.GRAIN_NOT_NULL}) THEN 'missing_key'
         WHEN success IS NULL OR success NOT IN (0, 1) THEN 'odd_flag'
         WHEN connected THEN 'counted' ELSE 'failure_only' END AS cause,
    count(*) AS row_count, {sql.COUNTS}
FROM parsed LEFT JOIN (SELECT {sql.GRAIN_COLUMNS}, true AS connected FROM batch) USING ({sql.GRAIN_COLUMNS})
GROUP BY ALL
"""


def reconcile_fact_with_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counts per group between the fact table and the log."""
    tables = ParquetFolder(spark, data_dir)
    return reconciliation.compare_fact_with_log(read_log(spark, data_dir), tables)


RECONCILE_FACT_WITH_LOG_SQL = f"""
WITH {sql.LOG}, {sql.BATCH}, stored AS (
    SELECT {sql.GRAIN_COLUMNS}, {sql.SUMS} FROM fact_usage {sql.JOIN_DIMENSIONS}
    WHERE {sql.GRAIN_NOT_NULL} GROUP BY ALL
)
SELECT {sql.GRAIN_COLUMNS}, b.successes AS log_successes, b.failures AS log_failures,
    s.successes AS stored_successes, s.failures AS stored_failures,
    CASE WHEN s.city IS NULL THEN 'only_log' WHEN b.city IS NULL THEN 'only_stored'
         WHEN b.successes = s.successes AND b.failures = s.failures THEN 'equal'
         ELSE 'different' END AS status
FROM batch b FULL JOIN stored s USING ({sql.GRAIN_COLUMNS})
"""


def overwritten_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts per file that later files would overwrite if each were loaded separately."""
    return reconciliation.overwritten_attempts(read_log(spark, data_dir))


OVERWRITTEN_ATTEMPTS_SQL = f"""
WITH {sql.LOG}, writes AS (
    SELECT file_id, successes + failures AS size,
        file_id < max(file_id) OVER (PARTITION BY {sql.GRAIN_COLUMNS}) AS overwritten
    FROM (SELECT file_id, {sql.GRAIN_COLUMNS}, {sql.COUNTS} FROM grouped GROUP BY ALL HAVING successes > 0)
)
SELECT file_id, count(size) AS groups_written, coalesce(sum(size), 0)::BIGINT AS attempts_written,
    count(*) FILTER (overwritten) AS groups_overwritten,
    coalesce(sum(size) FILTER (overwritten), 0)::BIGINT AS attempts_overwritten
FROM (SELECT DISTINCT file_id FROM connection_log) LEFT JOIN writes USING (file_id) GROUP BY file_id
"""


def os_attribution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts by the OS attributed in reports and the actual OS, flagging mismatches."""
    devices = read(spark, data_dir, DEVICE.table)
    return reconciliation.os_attribution(read_log(spark, data_dir), devices)


OS_ATTRIBUTION_AUDIT_SQL = f"""
WITH {sql.CREDITED_OS}
SELECT credited_os, os AS actual_os, {sql.COUNTS}, credited_os IS DISTINCT FROM os AS misattributed
FROM connection_log JOIN credited USING (device_type) WHERE success IN (0, 1) GROUP BY ALL
"""

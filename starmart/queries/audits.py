"""Constraint checks and profiling for stored and incoming data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import audits
from starmart.queries import shared_sql as sql
from starmart.queries.workspace import read, read_log
from starmart.schema import ATTEMPT_COLUMNS, DIMENSIONS, FACT
from starmart.sources.tables import ParquetFolder


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unique and primary key violations in the fact table and the two dimension feeds."""
    tables = ParquetFolder(spark, data_dir)
    return audits.find_duplicate_keys(
        tables[FACT], tables["location_feed"], tables["device_feed"]
    )


CHECK_UNIQUE_SQL = f"""
SELECT 'fact_key' AS check_name, time_id::VARCHAR AS key_1, location_id::VARCHAR AS key_2,
    platform_id::VARCHAR AS key_3, device_id::VARCHAR AS key_4, count(*) AS row_count
FROM fact_usage WHERE {sql.IDS_NOT_NULL} GROUP BY {sql.ID_COLUMNS} HAVING count(*) > 1
UNION ALL
SELECT 'location_key', city, province, NULL, NULL, count(*) FROM location_feed
WHERE city IS NOT NULL AND province IS NOT NULL GROUP BY city, province HAVING count(*) > 1
UNION ALL
SELECT 'device_key', device_type, NULL, NULL, NULL, count(*) FROM device_feed
WHERE device_type IS NOT NULL GROUP BY device_type HAVING count(*) > 1
UNION ALL
SELECT 'device_pk', device_id::VARCHAR, NULL, NULL, NULL, count(*) FROM device_feed
GROUP BY device_id HAVING count(*) > 1 OR device_id IS NULL
"""


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and orphaned foreign keys in the fact table and incoming batches."""
    tables = ParquetFolder(spark, data_dir)
    return audits.find_unresolved_ids(tables, tables["usage_batches"])


CHECK_FOREIGN_KEYS_SQL = f"""
WITH checked AS (
    SELECT 'fact_usage' AS table_name, usage_id AS row_id, {sql.ID_COLUMNS} FROM fact_usage
    UNION SELECT 'usage_batches', seq, {sql.ID_COLUMNS} FROM usage_batches
)""" + " UNION ALL ".join(
    f"""
    SELECT table_name, row_id, '{dim.id_column}' AS id_column, {dim.id_column} AS id_value,
        if({dim.id_column} IS NULL, 'null_id', 'orphan') AS problem
    FROM checked ANTI JOIN {dim.table} USING ({dim.id_column})""" for dim in DIMENSIONS
)


def check_column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming strings and counts that exceed the limits of the warehouse column types."""
    counts = read(spark, data_dir, "usage_batches")
    return audits.find_oversized_values(read_log(spark, data_dir), counts)


CHECK_COLUMN_DOMAINS_SQL = f"""
WITH {sql.LOG}
SELECT 'connection_log' AS table_name, seq, column_name, 'too_long' AS problem,
    length(cell) AS measured
FROM parsed UNPIVOT (cell FOR column_name IN (platform, device_type, os, city, province))
WHERE length(cell) > 255
UNION
SELECT 'usage_batches', seq, column_name, 'out_of_range', cell
FROM usage_batches UNPIVOT (cell FOR column_name IN (successes, failures))
WHERE cell NOT BETWEEN -2147483648 AND 2147483647
"""


def unused_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension members that no fact row references."""
    return audits.find_unused_members(ParquetFolder(spark, data_dir))


UNUSED_DIMENSION_MEMBERS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{dim.table}' AS table_name, {dim.id_column} AS member_id
    FROM {dim.table} ANTI JOIN fact_usage USING ({dim.id_column})"""
    for dim in DIMENSIONS
)


def profile_log_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the six source columns for missing values, cardinality, maximum length and skew."""
    return audits.profile_columns(read_log(spark, data_dir).select(*ATTEMPT_COLUMNS))


PROFILE_LOG_COLUMNS_SQL = " UNION ALL ".join(f"""(
    WITH cells AS (SELECT {column}::VARCHAR AS cell FROM connection_log),
    top AS (SELECT cell, count(cell) AS n FROM cells GROUP BY cell ORDER BY n DESC, cell LIMIT 1)
    SELECT '{column}' AS column_name, count(*) - count(cell) AS null_count,
        count(*) FILTER (cell = '') AS empty_count, count(DISTINCT cell) AS distinct_count,
        max(length(cell))::INT AS max_length, (SELECT cell FROM top) AS top_value,
        coalesce((SELECT n FROM top), 0) AS top_count
    FROM cells)""" for column in ATTEMPT_COLUMNS)


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log files that duplicate an earlier file."""
    return audits.find_duplicate_files(read_log(spark, data_dir))


FIND_RESENT_FILES_SQL = """
SELECT file_id, min(file_id) OVER (PARTITION BY content) AS original_file_id, row_count FROM (
    SELECT file_id, count(*) AS row_count,
        list_sort(list([event_date, locality, platform, success::VARCHAR, device_type, os]))
            AS content
    FROM connection_log GROUP BY file_id
) QUALIFY file_id > original_file_id
"""

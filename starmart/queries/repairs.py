"""Data repairs for the fact table and location data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import repairs
from starmart.queries import shared_sql as sql
from starmart.queries.workspace import read, read_log, create_working_copy
from starmart.schema import FACT, LOCATION, TIME


def compact_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rows split across a quarter's time ids or sharing a key and return the fact table."""
    return repairs.compact_fact(
        create_working_copy(spark, data_dir, [FACT, TIME.table])
    )


COMPACT_FACT_SQL = f"""
WITH anchors AS (
    SELECT time_id, min(time_id) OVER (PARTITION BY quarter) AS anchor_id
    FROM dim_time WHERE quarter IS NOT NULL
), moved AS (
    SELECT f.* REPLACE (coalesce(anchor_id, f.time_id) AS time_id)
    FROM fact_usage f LEFT JOIN anchors a ON a.time_id = f.time_id
)
SELECT min(usage_id) AS usage_id, {sql.ID_COLUMNS}, {sql.SUMS}, count(*) AS merged_rows
FROM moved GROUP BY {sql.ID_COLUMNS}, if({sql.IDS_NOT_NULL}, NULL, usage_id)
"""


def merge_location_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate locations that differ only in case, accents or leading and trailing spaces.

    Return the mapping from each member to its canonical location.
    """
    return repairs.merge_location_spellings(
        create_working_copy(spark, data_dir, [FACT, LOCATION.table])
    )


def fill_missing_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempts with a missing province, imputing it where the city matches exactly one."""
    locations = read(spark, data_dir, LOCATION.table)
    return repairs.fill_missing_province(read_log(spark, data_dir), locations)


FILL_MISSING_PROVINCE_SQL = """
SELECT seq, locality AS city, count(DISTINCT province) AS candidates,
    if(candidates = 1, min(province), NULL) AS province
FROM connection_log LEFT JOIN dim_location d ON d.city = locality AND province != ''
WHERE NOT contains(locality, ', ') GROUP BY seq, locality
"""


def cluster_location_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merge candidates by clustering locations transitively linked by one-character edits."""
    return repairs.cluster_typos(read(spark, data_dir, LOCATION.table))

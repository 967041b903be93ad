"""The status view, the standard reports and their drill-downs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.functions import measures
from starmart.operators import ranking
from starmart.plans import drilldowns, keyed_counts, reports
from starmart.queries import shared_sql as sql
from starmart.queries.workspace import read, read_log, create_working_copy
from starmart.schema import DEVICE, FACT, FACT_ID, FACT_KEY, MEASURES, STATUS_VIEW
from starmart.sources.tables import ParquetFolder
from starmart.sources.warehouse import Warehouse

_BY_TOTAL = "ORDER BY total_attempts DESC NULLS FIRST"
_TOTAL = "sum(successes + failures)::BIGINT AS total_attempts"


def platform_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the status view, register it for SQL and return it sorted by device type."""
    release = _with_stored_view(spark, data_dir).current()
    release.register_views([STATUS_VIEW])
    return reports.sort_by_device(release[STATUS_VIEW])


PLATFORM_STATUS_SQL = (
    f"WITH {sql.VIEW} SELECT * FROM status_view ORDER BY {sql.GRAIN_COLUMNS}"
)


def top_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five platforms by attempts from the materialized status view."""
    return reports.top_platforms(
        _with_stored_view(spark, data_dir).current()[STATUS_VIEW]
    )


TOP_PLATFORMS_SQL = f"""
WITH {sql.VIEW}
SELECT *, rank() OVER ({_BY_TOTAL}) AS platform_rank
FROM (SELECT platform, sum(total_attempts)::BIGINT AS total_attempts FROM status_view GROUP BY ALL)
ORDER BY platform_rank, platform LIMIT 5
"""


def quarter_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank calendar quarters by total attempts."""
    return reports.quarter_ranking(ParquetFolder(spark, data_dir))


QUARTER_RANKING_SQL = f"""
SELECT rank() OVER ({_BY_TOTAL}) AS quarter_rank, total_attempts, quarter
FROM (SELECT quarter, {_TOTAL} FROM fact_usage JOIN dim_time USING (time_id) GROUP BY ALL)
ORDER BY quarter_rank, quarter
"""


def successes_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum successful connections per operating system."""
    return reports.successes_by_os(ParquetFolder(spark, data_dir))


SUCCESSES_BY_OS_SQL = """
SELECT os, sum(successes)::BIGINT AS total_successes
FROM fact_usage JOIN dim_device USING (device_id) GROUP BY os ORDER BY os
"""


def failures_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum failed attempts per operating system."""
    return reports.failures_by_os(ParquetFolder(spark, data_dir))


FAILURES_BY_OS_SQL = """
SELECT os, sum(failures)::BIGINT AS total_failures
FROM fact_usage JOIN dim_device USING (device_id) GROUP BY os ORDER BY os
"""


def log_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four standard reports directly from the raw log."""
    return reports.reports_from_log(read_log(spark, data_dir))


LOG_TO_REPORTS_SQL = f"""
WITH {sql.LOG}, {sql.BATCH}, usage AS (
    SELECT * FROM batch NATURAL JOIN (
        SELECT device_type, first(os ORDER BY seq) AS os FROM connection_log GROUP BY ALL
    )
)
(SELECT 'top_platforms' AS report, platform AS label, sum(successes + failures)::BIGINT AS total,
    rank() OVER (ORDER BY total DESC) AS report_rank
 FROM usage GROUP BY platform ORDER BY report_rank, label LIMIT 5)
UNION ALL
SELECT 'quarter_ranking', quarter::VARCHAR, sum(successes + failures)::BIGINT AS total,
    rank() OVER (ORDER BY total DESC)
FROM usage GROUP BY quarter
UNION ALL SELECT 'successes_by_os', os, sum(successes)::BIGINT, NULL FROM usage GROUP BY os
UNION ALL SELECT 'failures_by_os', os, sum(failures)::BIGINT, NULL FROM usage GROUP BY os
"""


def refresh_platform_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming counts, refresh the materialized status view and return the changed rows."""
    counts = read(spark, data_dir, "usage_batches")
    return keyed_counts.upsert_and_refresh(_with_stored_view(spark, data_dir), counts)


REFRESH_PLATFORM_STATUS_SQL = f"""
WITH {sql.VIEW}, {sql.LATEST_COUNTS},
upserted AS (SELECT * FROM kept UNION ALL BY NAME SELECT * FROM unmatched),
changed AS ({sql.status_view_sql("upserted")} EXCEPT SELECT * FROM status_view)
SELECT n.* EXCLUDE (total_attempts, update_status), o.update_status IS NULL AS is_new,
    o.total_attempts AS old_total, o.update_status AS old_status, n.total_attempts, n.update_status
FROM changed n LEFT JOIN status_view o
    ON {" AND ".join(f"n.{name} IS NOT DISTINCT FROM o.{name}" for name in reports.VIEW_KEY)}
"""


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table and its four dimensions into one denormalized table."""
    return reports.star_join(ParquetFolder(spark, data_dir))


STAR_JOIN_SQL = f"""
SELECT usage_id, quarter, city, province, platform, device_type, os, successes, failures,
    successes + failures AS total_attempts
FROM fact_usage {sql.JOIN_DIMENSIONS}
"""


def rank_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and sort locations by total attempts."""
    return drilldowns.rank_locations(ParquetFolder(spark, data_dir))


RANK_LOCATIONS_SQL = f"""
SELECT *, rank() OVER ({_BY_TOTAL}) AS location_rank FROM (
    SELECT location_id, city, province, {_TOTAL}
    FROM fact_usage JOIN dim_location USING (location_id) GROUP BY ALL
) ORDER BY location_rank, location_id
"""


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up counts to city, province and overall levels, per quarter and across all quarters."""
    return drilldowns.usage_rollup(ParquetFolder(spark, data_dir))


USAGE_ROLLUP_SQL = f"""
SELECT ['city', 'province', 'all'][1 + grouping(city) + grouping(province)] AS area_level,
    grouping(quarter) = 1 AS all_quarters, province, city, quarter, count(*) AS facts, {sql.SUMS}
FROM fact_usage JOIN dim_location USING (location_id) JOIN dim_time USING (time_id)
GROUP BY ROLLUP (province, city), ROLLUP (quarter) HAVING count(*) > 0
"""


def top_platforms_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five platforms by attempts for each province and quarter."""
    view = reports.platform_status(ParquetFolder(spark, data_dir))
    return reports.top_platforms(view, per=["province", "quarter"])


TOP_PLATFORMS_BY_PROVINCE_SQL = f"""
WITH {sql.VIEW}
SELECT *, rank() OVER (PARTITION BY province, quarter {_BY_TOTAL}) AS platform_rank FROM (
    SELECT province, quarter, platform, sum(total_attempts)::BIGINT AS total_attempts
    FROM status_view GROUP BY ALL
) QUALIFY row_number() OVER (PARTITION BY province, quarter {_BY_TOTAL}, platform) <= 5
"""


def outdated_share_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank device types by the number of status view rows marked as outdated."""
    view = reports.platform_status(ParquetFolder(spark, data_dir))
    return drilldowns.outdated_share_by_device(view)


OUTDATED_SHARE_BY_DEVICE_SQL = f"""
WITH {sql.VIEW}
SELECT *, rank() OVER (ORDER BY outdated_groups DESC) AS device_rank FROM (
    SELECT device_type, count(*) AS group_count,
        count(*) FILTER (update_status = 'No actualizado') AS outdated_groups,
        outdated_groups / group_count AS outdated_share,
        count(DISTINCT [city, province]) FILTER (update_status = 'No actualizado')
            AS outdated_locations
    FROM status_view GROUP BY device_type
)
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarter-over-quarter update status transitions per platform."""
    return drilldowns.status_transitions(
        reports.platform_status(ParquetFolder(spark, data_dir))
    )


STATUS_TRANSITIONS_SQL = f"""
WITH {sql.VIEW}, followed AS (
    SELECT *, [city, province, platform, device_type] AS who FROM status_view
)
SELECT coalesce(a.platform, b.platform) AS platform,
    coalesce(a.quarter, b.quarter - 1) AS from_quarter,
    coalesce(a.update_status, 'absent') AS from_status,
    coalesce(b.update_status, 'absent') AS to_status, count(*) AS group_count
FROM (FROM followed WHERE quarter IN (1, 2, 3)) a
FULL JOIN (FROM followed WHERE quarter IN (2, 3, 4)) b
    ON a.who IS NOT DISTINCT FROM b.who AND a.quarter + 1 = b.quarter
GROUP BY ALL
"""


def join_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the fact table to the device dimension to add device type and OS."""
    tables = ParquetFolder(spark, data_dir)
    joined = reports.join_dimensions(tables[FACT], tables, [DEVICE])
    return joined.select(FACT_ID, "device_type", "os", *MEASURES)


JOIN_DIMENSION_SQL = """
SELECT usage_id, device_type, os, successes, failures
FROM fact_usage JOIN dim_device USING (device_id)
"""


def total_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total attempts (successes plus failures) for each fact row."""
    total = measures.total_attempts().alias("total_attempts")
    return read(spark, data_dir, FACT).select(FACT_ID, total)


TOTAL_ATTEMPTS_SQL = (
    "SELECT usage_id, successes + failures AS total_attempts FROM fact_usage"
)


def update_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the update status of each fact row, without aggregation."""
    status = measures.update_status().alias("update_status")
    return read(spark, data_dir, FACT).select(FACT_ID, *MEASURES, status)


UPDATE_STATUS_SQL = f"""
SELECT usage_id, successes, failures, {sql.STATUS} AS update_status FROM fact_usage
"""


def sum_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum successes and failures by platform id and device id, including rows with null ids."""
    fact = read(spark, data_dir, FACT)
    return ranking.sum_by(
        fact, ["platform_id", "device_id"], **{name: name for name in MEASURES}
    )


SUM_BY_SQL = f"SELECT platform_id, device_id, {sql.SUMS} FROM fact_usage GROUP BY ALL"


def rank_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank fact rows by total attempts."""
    return ranking.rank_by_total(
        total_attempts(spark, data_dir), "total_attempts", "usage_rank"
    )


RANK_BY_TOTAL_SQL = (
    f"SELECT *, rank() OVER ({_BY_TOTAL}) AS usage_rank FROM ({TOTAL_ATTEMPTS_SQL})"
)


def order_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the fact table by key, nulls last, so rows with duplicate keys are adjacent."""
    return ranking.order_by(read(spark, data_dir, FACT), [*FACT_KEY, FACT_ID])


ORDER_BY_SQL = f"SELECT * FROM fact_usage ORDER BY {sql.ID_COLUMNS}, usage_id"


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five location ids by successful connections."""
    successful_facts = read(spark, data_dir, FACT).filter(
        "location_id IS NOT NULL AND successes > 0"
    )
    totals = ranking.sum_by(
        successful_facts, ["location_id"], total_successes="successes"
    )
    top_locations = ranking.top_k(
        totals, "total_successes", "location_id", "location_rank", k=5
    )
    return ranking.order_by(top_locations, ["location_rank", "location_id"])


TOP_K_SQL = """
SELECT location_id, sum(successes)::BIGINT AS total_successes,
    rank() OVER (ORDER BY total_successes DESC) AS location_rank
FROM fact_usage WHERE location_id IS NOT NULL AND successes > 0
GROUP BY location_id ORDER BY location_rank, location_id LIMIT 5
"""


def _with_stored_view(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_working_copy(spark, data_dir)
    with warehouse.draft() as draft:
        reports.store_status_view(draft)
    return warehouse

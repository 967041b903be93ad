"""Daily, monthly and yearly trend queries over the connection log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import trends
from starmart.queries import shared_sql as sql
from starmart.queries.workspace import read_log

_PLATFORM_DAYS = f"""{sql.LOG}, days AS (
    SELECT platform, event_day, count(*) AS attempts, count(*) FILTER (success = 0) AS failures
    FROM parsed WHERE platform IS NOT NULL AND success IN (0, 1) AND NOT bad_date GROUP BY ALL
)"""


def daily_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and trailing seven-day failure rates per platform."""
    return trends.daily_failure_rate(read_log(spark, data_dir))


DAILY_FAILURE_RATE_SQL = f"""
WITH {_PLATFORM_DAYS}
SELECT *, failures / attempts AS failure_rate, (
    SELECT sum(failures) / sum(attempts) FROM days w
    WHERE w.platform = d.platform AND d.event_day - w.event_day BETWEEN 0 AND 6
) AS failure_rate_7d
FROM days d
"""


def platform_outage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive days when most of a platform's attempts failed; count affected localities."""
    return trends.outage_periods(read_log(spark, data_dir))


PLATFORM_OUTAGE_SPELLS_SQL = f"""
WITH {_PLATFORM_DAYS}, spells AS (
    SELECT platform, min(event_day) AS first_day, max(event_day) AS last_day, count(*) AS day_count,
        sum(attempts - failures)::BIGINT AS successes, sum(failures)::BIGINT AS failures
    FROM (
        SELECT *, event_day - (rank() OVER (PARTITION BY platform ORDER BY event_day))::INT AS run
        FROM days WHERE failures >= 5 AND failures > attempts - failures
    ) GROUP BY platform, run
)
SELECT *, (
    SELECT count(DISTINCT locality) FROM parsed p
    WHERE p.platform = s.platform AND success = 0 AND event_day BETWEEN first_day AND last_day
) AS localities
FROM spells s
"""


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of five or more consecutive failures per locality, device type and platform."""
    return trends.failure_streaks(read_log(spark, data_dir))


FAILURE_STREAKS_SQL = """
SELECT min(seq) AS first_seq, max(seq) AS last_seq, locality, device_type, platform,
    count(*) AS failures, recovered_seq
FROM (
    SELECT *, min(if(success = 1, seq, NULL))
        OVER (PARTITION BY locality, device_type, platform ORDER BY seq DESC) AS recovered_seq
    FROM connection_log
    WHERE locality IS NOT NULL AND device_type IS NOT NULL AND platform IS NOT NULL
) WHERE success = 0 GROUP BY ALL HAVING failures >= 5
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the arrival delay of attempts by year and quarter."""
    return trends.late_arrival_profile(read_log(spark, data_dir))


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH {sql.LOG}
SELECT year, quarter, count(*) AS attempts, count(*) FILTER (delay > 0) AS late_attempts,
    count(*) FILTER (received_at >= date_trunc('quarter', event_day) + INTERVAL 3 MONTH)
        AS after_quarter_end,
    list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay, max(delay) AS max_delay
FROM (SELECT *, (received_at::DATE - event_day)::INT AS delay FROM parsed WHERE NOT bad_date)
GROUP BY year, quarter
"""


def device_os_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device type's most common operating system over time."""
    return trends.device_os_history(read_log(spark, data_dir))


DEVICE_OS_HISTORY_SQL = f"""
WITH {sql.LOG}, prevailing AS (
    SELECT device_type, date_trunc('month', event_day)::DATE AS month_start, os FROM parsed
    WHERE device_type IS NOT NULL AND os IS NOT NULL AND NOT bad_date
    GROUP BY device_type, month_start, os
    QUALIFY row_number() OVER (PARTITION BY device_type, month_start ORDER BY count(*) DESC, os) = 1
), periods AS (
    SELECT device_type, os, min(month_start) AS valid_from, count(*) AS months FROM (
        SELECT *, rank() OVER (PARTITION BY device_type ORDER BY month_start)
            - rank() OVER (PARTITION BY device_type, os ORDER BY month_start) AS period
        FROM prevailing
    ) GROUP BY device_type, os, period
)
SELECT device_type, valid_from,
    lead(valid_from) OVER (PARTITION BY device_type ORDER BY valid_from) AS valid_to, os, months
FROM periods
"""


def quarter_ranking_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank quarters by attempt count within each year and compare them year over year."""
    return trends.quarter_ranking_by_year(read_log(spark, data_dir))


QUARTER_RANKING_BY_YEAR_SQL = f"""
WITH {sql.LOG}, totals AS (
    SELECT year, quarter, count(*) AS total_attempts, count(*) FILTER (success = 0) AS failures
    FROM parsed WHERE success IN (0, 1) AND NOT bad_date GROUP BY ALL
)
SELECT t.*, rank() OVER (PARTITION BY t.year ORDER BY t.total_attempts DESC) AS quarter_rank,
    p.total_attempts AS previous_year_attempts, t.total_attempts / p.total_attempts AS yearly_ratio
FROM totals t LEFT JOIN totals p ON p.year = t.year - 1 AND p.quarter = t.quarter
"""

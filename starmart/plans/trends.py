"""Time series analyses, computed from the log because the fact table keeps neither days nor years.

Rows are pre-aggregated by date string, so few dates are parsed and each downstream window partition
holds at most one row per calendar day or month, regardless of log size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import extract_date_parts
from starmart.functions.measures import FAILED, HAS_OUTCOME
from starmart.operators.joins import all_not_null
from starmart.operators.ranking import rank_within_groups, sum_by
from starmart.operators.sequences import runs
from starmart.operators.sketches import quantile_boundaries
from starmart.plans.staging import with_event_day
from starmart.schema import VIEWER_KEY
from starmart.sources.scratch import materialize


def count_by_date(log: DataFrame, keys: Sequence[Column | str] = ()) -> DataFrame:
    """Count ``attempts`` and ``failures`` per key and valid date string, adding ``event_day``."""
    counts = log.groupBy(*keys, "event_date").agg(
        F.expr("count(*) AS attempts"), F.expr(f"count_if({FAILED}) AS failures")
    )
    return with_event_day(counts).filter("event_day IS NOT NULL")


def count_by_platform_day(log: DataFrame) -> DataFrame:
    """Count ``attempts`` and ``failures`` per platform and event day."""
    counts = count_by_date(
        log.filter(f"{HAS_OUTCOME} AND platform IS NOT NULL"), ["platform"]
    )
    return sum_by(
        counts, ["platform", "event_day"], attempts="attempts", failures="failures"
    )


def daily_failure_rate(log: DataFrame) -> DataFrame:
    """Return each platform's daily failure rate and its trailing rate over seven calendar days."""
    window_7d = (
        Window.partitionBy("platform")
        .orderBy(F.unix_date("event_day"))
        .rangeBetween(-6, 0)
    )
    return count_by_platform_day(log).withColumns(
        {
            "failure_rate": F.expr("failures / attempts"),
            "failure_rate_7d": F.sum("failures").over(window_7d)
            / F.sum("attempts").over(window_7d),
        }
    )


def outage_periods(log: DataFrame, min_failures: int = 5) -> DataFrame:
    """Find consecutive days when a platform mostly failed, and count the affected ``localities``.

    Outage days are rare, so they are identified first and only their failures are shuffled.
    """
    outage_days = count_by_platform_day(log).filter(
        f"failures >= {min_failures:d} AND failures * 2 > attempts"
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    row_number = "row_number() OVER (PARTITION BY platform ORDER BY event_day)"
    run_window = "OVER (PARTITION BY platform, run)"
    days = outage_days.withColumn(
        "run", F.expr(f"unix_date(event_day) - {row_number}")
    ).selectExpr(
        "platform",
        "event_day",
        f"min(event_day) {run_window} AS first_day",
        f"max(event_day) {run_window} AS last_day",
        f"count(*) {run_window} AS day_count",
        f"sum(attempts - failures) {run_window} AS successes",
        f"sum(failures) {run_window} AS failures",
    )
    return (
        with_event_day(log.filter(FAILED))
        .join(materialize(days), ["platform", "event_day"])
        .groupBy(*days.drop("event_day").columns)
        .agg(F.count_distinct("locality").alias("localities"))
    )


def failure_streaks(log: DataFrame, min_length: int = 5) -> DataFrame:
    """Find failure streaks per locality, device type and platform, with the success ending each."""
    attempts = log.filter(f"{HAS_OUTCOME} AND {all_not_null(VIEWER_KEY)}")
    streaks = runs(
        attempts,
        VIEWER_KEY,
        "seq",
        F.expr(FAILED),
        min_length,
        quantile_boundaries(log, "seq"),
    )
    return streaks.selectExpr(
        "first AS first_seq",
        "last AS last_seq",
        *VIEWER_KEY,
        "length AS failures",
        "ended_by AS recovered_seq",
    )


def late_arrival_profile(log: DataFrame) -> DataFrame:
    """Summarize the arrival delay of attempts, in days, per event year and quarter.

    The 99th percentile is exact: it is computed from the histogram of delays.
    """
    counts = count_by_date(log, [F.to_date("received_at").alias("received_day")])
    delays = counts.withColumns(extract_date_parts("event_day")).selectExpr(
        "*",
        "datediff(received_day, event_day) AS delay",
        "year(received_day) * 4 + quarter(received_day) > year * 4 + quarter AS quarter_over",
    )
    histogram = sum_by(
        delays,
        ["year", "quarter", "delay"],
        attempts="attempts",
        after_end=F.expr("IF(quarter_over, attempts, 0)"),
    )
    quarter_partition = "PARTITION BY year, quarter"
    running_total = f"sum(attempts) OVER ({quarter_partition} ORDER BY delay)"
    reaches_p99 = (
        f"{running_total} * 100 >= sum(attempts) OVER ({quarter_partition}) * 99"
    )
    return (
        histogram.withColumn("covers_99", F.expr(reaches_p99))
        .groupBy("year", "quarter")
        .agg(
            F.expr("sum(attempts) AS attempts"),
            F.expr("sum(IF(delay > 0, attempts, 0)) AS late_attempts"),
            F.expr("sum(after_end) AS after_quarter_end"),
            F.expr("min(IF(covers_99, delay, NULL)) AS p99_delay"),
            F.expr("max(delay) AS max_delay"),
        )
    )


def device_os_history(log: DataFrame) -> DataFrame:
    """Return the validity periods, in whole months, of each device type's most frequent OS."""
    counts = count_by_date(
        log.filter(all_not_null(["device_type", "os"])), ["device_type", "os"]
    )
    monthly = counts.withColumn("month", F.trunc("event_day", "month"))
    most_frequent_os = (
        sum_by(monthly, ["device_type", "month", "os"], attempts="attempts")
        .groupBy("device_type", "month")
        .agg(F.expr("min_by(os, struct(-attempts, os)) AS os"))
    )
    device_window = "OVER (PARTITION BY device_type ORDER BY month)"
    period_starts = most_frequent_os.selectExpr(
        "*",
        f"os IS DISTINCT FROM lag(os) {device_window} AS changed",
        f"row_number() {device_window} AS month_no",
        "count(*) OVER (PARTITION BY device_type) AS month_count",
    ).filter("changed")
    return period_starts.selectExpr(
        "device_type",
        "month AS valid_from",
        f"lead(month) {device_window} AS valid_to",
        "os",
        f"coalesce(lead(month_no) {device_window}, month_count + 1) - month_no AS months",
    )


def quarter_ranking_by_year(log: DataFrame) -> DataFrame:
    """Rank quarters by total attempts within each year, with a year-over-year comparison."""
    days = count_by_date(log.filter(HAS_OUTCOME)).withColumns(
        extract_date_parts("event_day")
    )
    totals = sum_by(
        days, ["year", "quarter"], total_attempts="attempts", failures="failures"
    )
    previous_year_window = (
        Window.partitionBy("quarter").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        rank_within_groups(totals, "total_attempts", "quarter_rank", per=["year"])
        .withColumn(
            "previous_year_attempts", F.sum("total_attempts").over(previous_year_window)
        )
        .withColumn("yearly_ratio", F.expr("total_attempts / previous_year_attempts"))
    )

"""Forecast daily attempts per platform for the coming weeks.

A forecast is the product of the recent overall traffic level, weekday seasonality and the
platform's recent share. Per-platform daily counts are too noisy to estimate level or seasonality,
so both are pooled across platforms. Only the slowly changing share is estimated per platform.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.ranking import sum_by
from starmart.sources.scratch import checkpoint

_LEVEL_HALF_LIFE_DAYS = 7
_SHARE_HALF_LIFE_DAYS = 90


def forecast_attempts(log: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Return ``forecast_attempts`` for ``days`` days from ``start``, fitted on earlier days.

    Attempts are dated by ``received_at``. ``actual_attempts`` is the logged count for each day.
    """
    day_offset = F.datediff(F.to_date("received_at"), F.lit(start)).alias("ahead")
    daily = checkpoint(
        log.filter("platform IS NOT NULL").groupBy("platform", day_offset).count()
    )
    history = daily.filter("ahead < 0")

    decayed_count = F.expr(f"count * pow(2, ahead / {_SHARE_HALF_LIFE_DAYS})")
    share = F.try_divide("weight", history.select(F.sum(decayed_count)).scalar())
    weekday_total = F.lit(_forecast_weekday_totals(history))[F.col("ahead") % 7]
    return (
        sum_by(history, ["platform"], weight=decayed_count)
        .withColumn("ahead", F.expr(f"explode(sequence(0, {days - 1:d}))"))
        .join(daily, ["platform", "ahead"], "left")
        .select(
            "platform",
            F.date_add(F.lit(start), "ahead").alias("forecast_day"),
            F.expr("coalesce(count, 0) AS actual_attempts"),
            F.round(F.coalesce(share * weekday_total, F.lit(0.0)), 6).alias(
                "forecast_attempts"
            ),
        )
    )


def _forecast_weekday_totals(history: DataFrame) -> list[float]:
    """Forecast total attempts across platforms for the next seven days from the full history."""
    per_weekday = history.groupBy(F.expr("pmod(ahead, 7) AS weekday")).agg(
        F.expr("sum(count) AS attempts"),
        F.expr(
            f"sum(count * pow(2, ahead / {_LEVEL_HALF_LIFE_DAYS})) AS recent_attempts"
        ),
        F.expr("min(ahead) AS first_day"),
    )
    if not (totals := sorted(per_weekday.collect())):
        return [0.0] * 7
    observed_weekdays, attempts, recent_attempts, first_days = zip(*totals, strict=True)
    day_offsets = np.arange(min(first_days), 0)
    weekday = day_offsets % 7
    # Smooth with one average day per weekday so that a short history cannot yield a zero weight.
    sums = np.bincount(observed_weekdays, attempts, minlength=7) + sum(attempts) / len(
        day_offsets
    )
    seasonality = sums / (np.bincount(weekday, minlength=7) + 1)
    level = sum(recent_attempts) / (
        2.0 ** (day_offsets / _LEVEL_HALF_LIFE_DAYS) @ seasonality[weekday]
    )
    return (level * seasonality).tolist()

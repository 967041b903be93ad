"""Multiplicative failure-rate factors for each platform, device and location.

A fact row's expected failures are the product of its attempts, the overall failure rate and one
factor for each of its three dimension members. Factors are estimated by iterative proportional
fitting: each dimension is updated in turn so that every member's expected failures match its
observed failures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import total_attempts
from starmart.operators.columns import union_all
from starmart.operators.joins import all_not_null, broadcast_if_small
from starmart.operators.ranking import sum_by
from starmart.session import overridden
from starmart.sources.scratch import checkpoint

_MEMBER_KINDS = ("platform", "device", "location")
_PLATFORM_DEVICE_KEY = ["platform_id", "device_id"]
_CACHED_PLAN_AQE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def fit_failure_factors(fact: DataFrame, num_sweeps: int = 10) -> DataFrame:
    """Return ``member_kind``, ``member_id``, ``attempts``, ``failures`` and ``factor`` per member.

    Facts are aggregated into one cell per platform, device and location, then partitioned by
    location and cached. Skew is bounded because a location has at most one cell per platform-device
    pair. Location factors are computed within partitions, so a sweep shuffles only per-pair sums.
    """
    if num_sweeps < 1:
        raise ValueError("at least one sweep is needed")
    id_cols = [*_PLATFORM_DEVICE_KEY, "location_id"]
    valid_facts = fact.filter(
        f"{all_not_null(id_cols)} AND successes >= 0 AND failures >= 0"
    )
    cells = sum_by(valid_facts, id_cols, attempts=total_attempts(), failures="failures")
    with overridden(fact.sparkSession, _CACHED_PLAN_AQE_CONF):
        cells = (
            cells.repartition("location_id")
            .sortWithinPartitions("location_id")
            .persist()
        )
    try:
        base_rate, pair_count = cells.selectExpr(
            "coalesce(try_divide(sum(failures), sum(attempts)), 0)",
            "count(DISTINCT platform_id, device_id)",
        ).first()
        baseline = cells.withColumn("expected", F.col("attempts") * base_rate)
        fitted = baseline.selectExpr(
            "*", "1D AS location_factor", "1D AS device_factor"
        )
        for _ in range(num_sweeps):
            pairs = fitted.groupBy(*_PLATFORM_DEVICE_KEY).agg(
                F.expr("sum(failures) AS failures"),
                F.expr("sum(expected * location_factor) AS expected"),
                F.expr("max(device_factor) AS device_factor"),
            )
            pairs = _refit(pairs, "platform", "expected * device_factor")
            pairs = _refit(pairs, "device", "expected * platform_factor")
            factors = checkpoint(
                pairs.select(*_PLATFORM_DEVICE_KEY, "platform_factor", "device_factor")
            )
            joined = baseline.join(
                broadcast_if_small(factors, pair_count), _PLATFORM_DEVICE_KEY
            )
            fitted = _refit(
                joined, "location", "expected * platform_factor * device_factor"
            )
        return checkpoint(
            union_all(
                _aggregate_by_member(fitted, dimension) for dimension in _MEMBER_KINDS
            )
        )
    finally:
        cells.unpersist()


def _refit(df: DataFrame, dimension: str, expected_without_factor: str) -> DataFrame:
    window = f"OVER (PARTITION BY {dimension}_id)"
    factor = f"coalesce(try_divide(sum(failures) {window}, sum({expected_without_factor}) {window}), 1D)"
    return df.withColumn(f"{dimension}_factor", F.expr(factor))


def _aggregate_by_member(fitted: DataFrame, dimension: str) -> DataFrame:
    group_cols = [
        F.lit(dimension).alias("member_kind"),
        F.col(f"{dimension}_id").alias("member_id"),
    ]
    return fitted.groupBy(*group_cols).agg(
        F.expr("sum(attempts) AS attempts"),
        F.expr("sum(failures) AS failures"),
        F.expr(f"max({dimension}_factor) AS factor"),
    )

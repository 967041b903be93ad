"""Estimates from mergeable sketches, using one scan and a shuffle independent of input size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import SUCCEEDED, total_attempts
from starmart.functions.text import is_city_and_province
from starmart.operators.joins import all_not_null
from starmart.operators.sketches import distinct_sketch, coalesce_for_sketching
from starmart.plans.facts import RAW_GRAIN
from starmart.plans.staging import with_calendar
from starmart.schema import DEVICE, FACT, LOCATION, MEASURES, PLATFORM, TIME
from starmart.sources.warehouse import Warehouse

REACH_SKETCHES = "platform_reach_sketches"

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# With this many counters, a frequent value's count error is under 0.04% of the total row count.
_MAX_TRACKED_ITEMS = 10_000


def estimate_dimension_sizes(log_df: DataFrame) -> DataFrame:
    """Estimate each ``target`` table's row count after loading the log into an empty warehouse."""
    sketches = {
        LOCATION.table: distinct_sketch("locality"),
        PLATFORM.table: distinct_sketch("platform"),
        DEVICE.table: distinct_sketch("device_type"),
        TIME.table: distinct_sketch("event_day"),
        FACT: distinct_sketch(
            *RAW_GRAIN, where=F.expr(SUCCEEDED) & is_city_and_province()
        ),
    }
    estimates = (
        F.hll_sketch_estimate(sketch).alias(table) for table, sketch in sketches.items()
    )
    return (
        with_calendar(coalesce_for_sketching(log_df))
        .agg(*estimates)
        .unpivot([], None, "target", "approx_rows")
    )


def update_reach_sketches(warehouse: Warehouse, log_df: DataFrame) -> DataFrame:
    """Merge new successful attempts into the stored locality sketches per platform and quarter."""
    successful_df = (
        coalesce_for_sketching(log_df)
        .filter(SUCCEEDED)
        .filter(all_not_null(["platform", "locality"]))
    )
    # Pivot the quarters: sketches fall back to sort-based aggregation above 128 groups per task.
    quarter_aggregates = (
        F.struct(
            F.lit(quarter).alias("quarter"),
            F.expr(f"count_if(quarter = {quarter}) AS successes"),
            distinct_sketch("locality", where=F.col("quarter") == quarter).alias(
                "localities"
            ),
        )
        for quarter in (1, 2, 3, 4)
    )
    sketches_df = (
        with_calendar(successful_df)
        .groupBy("platform")
        .agg(F.array(*quarter_aggregates).alias("quarters"))
        .selectExpr("platform", "inline(quarters)")
        .filter("successes > 0")
    )
    with warehouse.draft() as draft:
        if REACH_SKETCHES in draft:
            combined_df = sketches_df.unionByName(draft[REACH_SKETCHES])
            sketches_df = combined_df.groupBy("platform", "quarter").agg(
                *_sketch_merge_aggregates()
            )
        return draft.replace(REACH_SKETCHES, sketches_df)


def estimate_platform_reach(sketches_df: DataFrame) -> DataFrame:
    """Return successes and approximate distinct localities per platform and ``period``.

    ``period`` is "Q1" to "Q4", or "all".
    """
    periods = F.expr("explode(array(concat('Q', quarter), 'all'))")
    return (
        sketches_df.withColumn("period", periods)
        .groupBy("platform", "period")
        .agg(*_sketch_merge_aggregates())
        .withColumn("approx_localities", F.hll_sketch_estimate("localities"))
        .drop("localities")
    )


def attempt_quantiles(fact_df: DataFrame) -> DataFrame:
    """Return the fact count and approximate p50, p90 and p99 of attempts per platform id."""
    quantiles = F.percentile_approx(
        total_attempts(), [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return (
        coalesce_for_sketching(fact_df)
        .filter(all_not_null(["platform_id", *MEASURES]))
        .groupBy("platform_id")
        .agg(F.expr("count(*) AS facts"), quantiles.alias("q"))
        .selectExpr("platform_id", "facts", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def find_frequent_localities(log_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy-hitter localities using approximate counts.

    Includes every locality with at least ``min_share`` of the rows, and none with under half that.
    """
    threshold = 0.75 * min_share
    num_counters = max(_MAX_TRACKED_ITEMS, int(100 / min_share))
    return (
        coalesce_for_sketching(log_df)
        .filter("locality IS NOT NULL")
        .selectExpr(
            f"approx_top_k(locality, {int(2 / min_share)}, {num_counters}) AS leaders",
            "count(*) AS total_rows",
        )
        .selectExpr("inline(leaders) AS (locality, approx_attempts)", "total_rows")
        .filter(F.col("approx_attempts") >= threshold * F.col("total_rows"))
    )


def _sketch_merge_aggregates() -> list[Column]:
    return [
        F.expr("sum(successes) AS successes"),
        F.expr("hll_union_agg(localities) AS localities"),
    ]

"""Drill-down reports on the warehouse by location, province, device and quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import (
    NOT_UPDATED,
    UPDATED,
    outcome_sums,
    total_attempts,
)
from starmart.operators.ranking import rank_by_total, sum_by
from starmart.plans.reports import join_dimensions
from starmart.schema import FACT, LOCATION, TIME
from starmart.sources.scratch import checkpoint
from starmart.sources.tables import Tables


def rank_locations(tables: Tables) -> DataFrame:
    """Rank and sort the locations in the fact table by total attempts."""
    totals_df = sum_by(tables[FACT], ["location_id"], total_attempts=total_attempts())
    enriched_df = checkpoint(join_dimensions(totals_df, tables, [LOCATION]))
    return (
        rank_by_total(enriched_df, "total_attempts", "location_rank")
        .select("location_id", *LOCATION.key, "total_attempts", "location_rank")
        .orderBy("location_rank", "location_id")
    )


def usage_rollup(tables: Tables) -> DataFrame:
    """Roll up fact and outcome counts by city, province and overall, per quarter and in total.

    ``area_level`` and ``all_quarters`` distinguish subtotals from groups with null keys. Facts are
    pre-aggregated by location and quarter before being expanded into the six grouping sets.
    """
    per_location_df = (
        join_dimensions(tables[FACT], tables, [TIME])
        .groupBy("location_id", "quarter")
        .agg(F.expr("count(*) AS facts"), *outcome_sums())
    )
    areas = [["province", "city"], ["province"], []]
    grouping_sets = [area + period for area in areas for period in (["quarter"], [])]
    area_level = """CASE WHEN grouping(city) = 0 THEN 'city'
                         WHEN grouping(province) = 0 THEN 'province' ELSE 'all' END"""
    return (
        join_dimensions(per_location_df, tables, [LOCATION])
        .groupingSets(grouping_sets, "province", "city", "quarter")
        .agg(
            F.expr(f"{area_level} AS area_level"),
            F.expr("grouping(quarter) = 1 AS all_quarters"),
            F.expr("sum(facts) AS facts"),
            *outcome_sums(),
        )
        .select(
            "area_level",
            "all_quarters",
            "province",
            "city",
            "quarter",
            "facts",
            "successes",
            "failures",
        )
    )


def outdated_share_by_device(status_df: DataFrame) -> DataFrame:
    """Rank device types by the number of groups that the status view marks as not updated."""
    per_location_df = status_df.groupBy("device_type", *LOCATION.key).agg(
        F.expr("count(*) AS groups"),
        F.count_if(F.col("update_status") == NOT_UPDATED).alias("outdated"),
    )
    per_device_df = per_location_df.groupBy("device_type").agg(
        F.expr("sum(groups) AS group_count"),
        F.expr("sum(outdated) AS outdated_groups"),
        F.expr("sum(outdated) / sum(groups) AS outdated_share"),
        F.expr("count_if(outdated > 0) AS outdated_locations"),
    )
    return rank_by_total(checkpoint(per_device_df), "outdated_groups", "device_rank")


def status_transitions(status_df: DataFrame) -> DataFrame:
    """Count groups per platform and status transition between consecutive quarters.

    A group is "absent" in a quarter without facts. Years are merged, so Q4 has no next quarter.
    """

    def build_status_expr(quarter: int) -> str:
        flag = f"updated_{quarter}"
        return f"IF({flag} IS NULL, 'absent', IF({flag}, '{UPDATED}', '{NOT_UPDATED}'))"

    updated_flags = (
        F.expr(
            f"max(IF(quarter = {q}, update_status = '{UPDATED}', NULL)) AS updated_{q}"
        )
        for q in (1, 2, 3, 4)
    )
    transitions = ", ".join(
        f"{q}, {build_status_expr(q)}, {build_status_expr(q + 1)}" for q in (1, 2, 3)
    )
    return (
        status_df.groupBy(*LOCATION.key, "platform", "device_type")
        .agg(*updated_flags)
        .selectExpr(
            "platform",
            f"stack(3, {transitions}) AS (from_quarter, from_status, to_status)",
        )
        .filter("from_status != 'absent' OR to_status != 'absent'")
        .groupBy("platform", "from_quarter", "from_status", "to_status")
        .agg(F.expr("count(*) AS group_count"))
    )

"""The status view and the four standard reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.measures import outcome_sums, total_attempts, update_status
from starmart.operators.columns import union_labelled
from starmart.operators.dimensions import first_row_per_key
from starmart.operators.joins import (
    join_skew_aware,
    join_null_safe,
    lookup,
    semi_join_null_safe,
)
from starmart.operators.ranking import order_by, rank_within_groups, sum_by, top_k
from starmart.plans.facts import build_fact_groups
from starmart.schema import (
    DEVICE,
    DIMENSIONS,
    FACT,
    FACT_ID,
    FACT_KEY,
    GRAIN,
    LOCATION,
    MEASURES,
    STAR_TABLES,
    STATUS_VIEW,
    TIME,
    Dimension,
)
from starmart.sources.scratch import checkpoint, materialize
from starmart.sources.tables import Tables
from starmart.sources.warehouse import Draft, Release

VIEW_KEY = ("quarter", "city", "province", "platform", "device_type")
TOP_PLATFORMS = 5


def join_dimensions(
    facts: DataFrame,
    star: Tables,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    how: str = "inner",
) -> DataFrame:
    """Join dimensions to ``facts``. A null or unmatched id drops the row unless ``how`` is "left".

    If a dimension is too large to broadcast, skewed keys are salted using the fact's other ids.
    """
    id_columns = [name for name in FACT_KEY if name in facts.columns]
    for dimension in dimensions:
        dim_df = star[dimension.table]
        facts = join_skew_aware(
            facts, dim_df, [dimension.id_column], how, spread_by=id_columns
        )
    return facts


def star_join(star: Tables) -> DataFrame:
    """Denormalize each fact, omitting day, month and year because its time id means a quarter."""
    return join_dimensions(star[FACT], star).select(
        FACT_ID, *VIEW_KEY, "os", *MEASURES, total_attempts().alias("total_attempts")
    )


def with_update_status(groups: DataFrame) -> DataFrame:
    """Add ``total_attempts`` and ``update_status``, derived from each group's two measures."""
    derived_columns = {
        "total_attempts": total_attempts(),
        "update_status": update_status(),
    }
    return groups.withColumns(derived_columns)


def platform_status(star: Tables) -> DataFrame:
    """Return attempts and update status per quarter, location, platform and device type.

    Each measure is summed before the two are added, so a fact with one null measure still
    contributes the other. The quarter ranking adds them row by row instead.

    The location join already co-locates each group's facts, so they are aggregated without another
    shuffle. Only facts of locations with duplicate names are shuffled again.
    """
    facts = join_dimensions(star[FACT], star, [d for d in DIMENSIONS if d != LOCATION])
    has_duplicate_name = F.count("*").over(Window.partitionBy(*LOCATION.key)) > 1
    joined = join_skew_aware(
        facts,
        star[LOCATION.table].withColumn("has_namesake", has_duplicate_name),
        [LOCATION.id_column],
        spread_by=[name for name in VIEW_KEY if name not in LOCATION.key],
        keep_share=True,
    )
    partition_columns = [
        name for name in (LOCATION.id_column, "_share") if name in joined.columns
    ]
    unique_name_status = _aggregate_status(
        joined.filter("NOT has_namesake"), partition_columns
    )
    return unique_name_status.unionByName(
        _aggregate_status(joined.filter("has_namesake"))
    )


def store_status_view(draft: Draft) -> DataFrame:
    """Materialize ``platform_status`` from the draft's tables and return the stored view."""
    return draft.materialize_view(STATUS_VIEW, platform_status(draft), STAR_TABLES)


def refresh_status_view(draft: Draft, changed_keys: DataFrame) -> DataFrame:
    """Incrementally refresh the view, assuming the only change is an upsert of ``changed_keys``.

    Only the affected groups are recomputed; all other rows are copied. Returns the new and changed
    rows, with ``is_new``, ``old_total`` and ``old_status``.
    """
    old_view = status_view(draft.base)
    keys = materialize(changed_keys.distinct())
    groups = materialize(join_dimensions(keys, draft).select(*VIEW_KEY).distinct())
    # Dimension rows with the same name share a group, so look the locations up again by name.
    locations = materialize(
        semi_join_null_safe(draft[LOCATION.table], groups, LOCATION.key)
    )
    dim_tables = {dimension.table: draft[dimension.table] for dimension in DIMENSIONS}
    join_order = sorted(DIMENSIONS, key=lambda dimension: dimension != LOCATION)
    candidates = join_dimensions(
        draft[FACT], dim_tables | {LOCATION.table: locations}, join_order
    )
    facts = join_null_safe(candidates, groups, VIEW_KEY, "left_semi")
    recomputed = materialize(_aggregate_status(facts))
    unaffected = join_null_safe(old_view, groups, VIEW_KEY, "left_anti")
    draft.materialize_view(STATUS_VIEW, unaffected.unionByName(recomputed), STAR_TABLES)

    old_rows = join_null_safe(old_view, groups, VIEW_KEY, "left_semi").selectExpr(
        *VIEW_KEY, "total_attempts AS old_total", "update_status AS old_status"
    )
    return (
        join_null_safe(recomputed, old_rows, VIEW_KEY, "left")
        .filter("NOT (old_total <=> total_attempts AND old_status <=> update_status)")
        .withColumn("is_new", F.isnull("old_status"))
        .select(
            *VIEW_KEY,
            "is_new",
            "old_total",
            "old_status",
            "total_attempts",
            "update_status",
        )
    )


def status_view(release: Release) -> DataFrame:
    """Return the materialized view, or recompute it if its base tables have since changed."""
    return release[STATUS_VIEW] if STATUS_VIEW in release else platform_status(release)


def sort_by_device(view: DataFrame) -> DataFrame:
    """Sort the view by device type, then by the other keys to avoid skew on common devices."""
    return order_by(view, GRAIN)


def top_platforms(
    view: DataFrame, k: int = TOP_PLATFORMS, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` platforms by ``total_attempts``, overall or in each ``per`` group."""
    totals = sum_by(view, [*per, "platform"], total_attempts="total_attempts")
    top_ranked = top_k(totals, "total_attempts", "platform", "platform_rank", k, per)
    return top_ranked if per else order_by(top_ranked, ["platform_rank", "platform"])


def quarter_ranking(star: Tables) -> DataFrame:
    """Rank calendar quarters by total attempts across all years, in descending order."""
    return _rank_quarters(join_dimensions(star[FACT], star, [TIME]))


def successes_by_os(star: Tables) -> DataFrame:
    """Sum successful connections by the operating system stored in the device dimension."""
    facts = join_dimensions(star[FACT], star, [DEVICE])
    return order_by(sum_by(facts, ["os"], total_successes="successes"), ["os"])


def failures_by_os(star: Tables) -> DataFrame:
    """Sum failed attempts by the operating system stored in the device dimension."""
    facts = join_dimensions(star[FACT], star, [DEVICE])
    return order_by(sum_by(facts, ["os"], total_failures="failures"), ["os"])


def reports_from_log(log: DataFrame) -> DataFrame:
    """Build the four reports from the log as ``report``, ``label``, ``total`` and ``report_rank``.

    The warehouse rules still apply: groups with no successes are excluded, and each device is
    attributed to its first-seen OS. The log is aggregated once, to the columns all four need.
    """
    rollup = (
        build_fact_groups(log)
        .groupBy("device_type", "quarter", "platform")
        .agg(*outcome_sums())
    )
    os_by_device = first_row_per_key(log, DEVICE.key, DEVICE.attributes, ["seq"]).drop(
        "seq"
    )
    usage = checkpoint(lookup(rollup, os_by_device, DEVICE.key))
    platforms = top_platforms(usage.withColumn("total_attempts", total_attempts()))
    quarters = _rank_quarters(usage).selectExpr(
        "string(quarter)", "total_attempts", "quarter_rank"
    )
    reports = {
        "top_platforms": platforms.toDF("label", "total", "report_rank"),
        "quarter_ranking": quarters.toDF("label", "total", "report_rank"),
        "successes_by_os": sum_by(usage, ["os"], total="successes").toDF(
            "label", "total"
        ),
        "failures_by_os": sum_by(usage, ["os"], total="failures").toDF(
            "label", "total"
        ),
    }
    return union_labelled(reports, "report")


def _aggregate_status(
    facts: DataFrame, partition_columns: Sequence[str] = ()
) -> DataFrame:
    totals = facts.groupBy(*partition_columns, *VIEW_KEY).agg(*outcome_sums())
    return with_update_status(totals).drop(*partition_columns, *MEASURES)


def _rank_quarters(facts: DataFrame) -> DataFrame:
    totals = sum_by(facts, ["quarter"], total_attempts=total_attempts())
    ranked = rank_within_groups(totals, "total_attempts", "quarter_rank")
    ordered = order_by(ranked, ["quarter_rank", "quarter"])
    return ordered.select("quarter_rank", "total_attempts", "quarter")


STANDARD_REPORTS: dict[str, Callable[[Release], DataFrame]] = {
    "platform_status": lambda release: sort_by_device(status_view(release)),
    "top_platforms": lambda release: top_platforms(status_view(release)),
    "quarter_ranking": quarter_ranking,
    "successes_by_os": successes_by_os,
    "failures_by_os": failures_by_os,
}

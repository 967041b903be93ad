"""Reconcile the log with the fact table. Discrepancies are reported, not raised as errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import (
    FAILED,
    HAS_OUTCOME,
    SUCCEEDED,
    outcome_counts,
    outcome_sums,
)
from starmart.functions.text import has_extra_locality_parts
from starmart.operators.columns import union_all, union_labelled
from starmart.operators.dimensions import first_row_per_key
from starmart.operators.joins import all_not_null, join_skew_aware, lookup
from starmart.operators.ranking import sum_by
from starmart.plans.facts import RAW_GRAIN, build_fact_groups
from starmart.plans.reports import join_dimensions
from starmart.plans.staging import with_calendar
from starmart.schema import DEVICE, FACT, GRAIN, MEASURES
from starmart.sources.scratch import materialize
from starmart.sources.tables import Tables


def grand_totals(log: DataFrame) -> DataFrame:
    """Return one row of ``row_count``, ``successes`` and ``failures``; all 0 for an empty log."""
    return log.agg(F.expr("count(*) AS row_count"), *outcome_counts())


def reconcile_totals(log: DataFrame, batch: DataFrame) -> DataFrame:
    """Return one row with each measure's ``source`` and ``batch`` totals and the number ``lost``."""
    return compare_totals(grand_totals(log), batch)


def compare_totals(source_counts: DataFrame, batch: DataFrame) -> DataFrame:
    """Like ``reconcile_totals``, but for pre-aggregated ``successes`` and ``failures``."""
    counts = {
        "source": source_counts.select(*MEASURES),
        "batch": batch.select(*MEASURES),
    }
    combined = union_labelled(counts, "side")
    columns = []
    for measure in MEASURES:
        source_total, batch_total = (
            f"coalesce(sum({measure}) FILTER (WHERE side = '{side}'), 0)"
            for side in ("source", "batch")
        )
        columns += [
            f"{source_total} AS source_{measure}",
            f"{batch_total} AS batch_{measure}",
            f"{source_total} - {batch_total} AS lost_{measure}",
        ]
    return combined.selectExpr(*columns)


def reconcile_by_cause(log: DataFrame) -> DataFrame:
    """Count each file's rows by the first ``cause`` excluding them from the batch, or "counted".

    The log is scanned once and aggregated by file, cause and group. Only failures depend on other
    rows for their classification, so only the failure counts are joined to their groups.
    """
    row_cause = (
        F.when(F.expr("event_day IS NULL"), "bad_date")
        .when(has_extra_locality_parts(), "bad_locality")
        .when(
            F.expr(f"NOT ({all_not_null(RAW_GRAIN)} AND contains(locality, ', '))"),
            "missing_key",
        )
        .when(F.expr(SUCCEEDED), "counted")
        .when(F.expr(FAILED), "failure_only")
        .otherwise("odd_flag")
    )
    counts = materialize(
        with_calendar(log)
        .groupBy("file_id", row_cause.alias("cause"), *RAW_GRAIN)
        .agg(F.expr("count(*) AS row_count"), *outcome_counts())
    )
    successful_groups = (
        counts.filter("cause = 'counted'")
        .selectExpr(*RAW_GRAIN, "cause AS fate")
        .distinct()
    )
    failures = join_skew_aware(
        counts.filter("cause = 'failure_only'"),
        successful_groups,
        RAW_GRAIN,
        "left",
        spread_by=["file_id"],
    )
    return (
        union_all([failures, counts.filter("cause != 'failure_only'")])
        .groupBy("file_id", F.coalesce("fate", "cause").alias("cause"))
        .agg(F.expr("sum(row_count) AS row_count"), *outcome_sums())
    )


def read_stored_groups(star: Tables) -> DataFrame:
    """Return the stored facts' grain columns and measures, excluding rows with a null grain value."""
    return (
        join_dimensions(star[FACT], star)
        .filter(all_not_null(GRAIN))
        .select(*GRAIN, *MEASURES)
    )


def compare_fact_with_log(log: DataFrame, star: Tables) -> DataFrame:
    """Return each group's counts in the log and in the fact table, with a comparison ``status``.

    Uses a union and a single aggregation instead of a full outer join.
    """
    count_columns = [
        f"{side}_{measure}" for side in ("log", "stored") for measure in MEASURES
    ]
    combined = union_all(
        [
            build_fact_groups(log).toDF(*GRAIN, *count_columns[:2]),
            read_stored_groups(star)
            .toDF(*GRAIN, *count_columns[2:])
            .withColumn("facts", F.lit(1)),
        ]
    )
    return sum_by(
        combined, GRAIN, facts="facts", **{name: name for name in count_columns}
    ).selectExpr(
        *GRAIN,
        *count_columns,
        """CASE WHEN facts IS NULL THEN 'only_log'
                WHEN log_successes IS NULL THEN 'only_stored'
                WHEN log_successes = stored_successes AND log_failures = stored_failures
                THEN 'equal'
                ELSE 'different' END AS status""",
    )


def overwritten_attempts(log: DataFrame) -> DataFrame:
    """Count each file's written and overwritten groups and attempts, as if loaded sequentially.

    The last write of a group wins, so the overwritten count is all writes minus the latest ones.
    """
    writes = build_fact_groups(log, per=["file_id"]).withColumn(
        "size", F.expr("successes + failures")
    )
    latest_writes = writes.groupBy(*GRAIN).agg(
        F.max("file_id").alias("file_id"), F.max_by("size", "file_id").alias("kept")
    )
    parts = [
        log.select("file_id"),
        writes.select("file_id", "size"),
        latest_writes.drop(*GRAIN),
    ]
    return (
        union_all(parts)
        .groupBy("file_id")
        .agg(
            F.expr("count(size) AS groups_written"),
            F.expr("coalesce(sum(size), 0) AS attempts_written"),
            F.expr("count(size) - count(kept) AS groups_overwritten"),
            F.expr(
                "coalesce(sum(size), 0) - coalesce(sum(kept), 0) AS attempts_overwritten"
            ),
        )
    )


def attributed_os_by_device(dim_device: DataFrame) -> DataFrame:
    """Return each ``device_type`` with the ``os`` of the dimension row a load would match it to."""
    deduplicated = first_row_per_key(
        dim_device, DEVICE.key, DEVICE.attributes, [DEVICE.id_column]
    )
    return deduplicated.drop(DEVICE.id_column)


def os_attribution(log: DataFrame, dim_device: DataFrame) -> DataFrame:
    """Count outcomes by the OS the reports attribute them to and the actual OS in the log."""
    actual_counts = (
        log.filter(HAS_OUTCOME)
        .groupBy("device_type", F.col("os").alias("actual_os"))
        .agg(*outcome_counts())
    )
    return (
        lookup(actual_counts, attributed_os_by_device(dim_device), DEVICE.key, "inner")
        .groupBy(F.col("os").alias("credited_os"), "actual_os")
        .agg(*outcome_sums())
        .withColumn("misattributed", F.expr("credited_os IS DISTINCT FROM actual_os"))
    )

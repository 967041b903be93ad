"""Cumulative tables, where new files add to the counts that the standard load would overwrite.

Addition is not idempotent, so each table is published together with ``<table>_files``, the ids of
the files already applied. Resubmitted files are skipped. Groups with only failures are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.functions.measures import FAILED, HAS_OUTCOME, SUCCEEDED, outcome_sums
from starmart.functions.text import is_city_and_province
from starmart.operators.joins import (
    all_not_null,
    semi_join_null_safe,
    anti_join_null_safe,
)
from starmart.plans.facts import build_fact_groups
from starmart.plans.reconciliation import read_stored_groups
from starmart.plans.staging import filter_valid_locations, with_calendar
from starmart.schema import FACT, GRAIN, MEASURES, VIEWER_KEY
from starmart.sources.warehouse import Draft, Warehouse

ACCUMULATED = "accumulated_usage"
DAILY_FACT = "daily_usage"
DAILY_GRAIN = ("event_day", "city", "province", "platform", "device_type")

_PERIOD = {"year": "year", "quarter": "quarter"}


def accumulate(warehouse: Warehouse, log_df: DataFrame) -> DataFrame:
    """Add counts from new files to ``accumulated_usage``, which is seeded from the fact table."""
    with warehouse.draft() as draft:
        counts_df = build_fact_groups(
            _register_new_files(draft, ACCUMULATED, log_df), keep_failure_only=True
        )
        if ACCUMULATED in draft:
            counts_df = counts_df.unionByName(draft[ACCUMULATED])
        elif FACT in draft:
            counts_df = counts_df.unionByName(
                read_stored_groups(draft).fillna(0, list(MEASURES))
            )
        return draft.replace(
            ACCUMULATED, counts_df.groupBy(*GRAIN).agg(*outcome_sums())
        )


def load_daily_fact(warehouse: Warehouse, log_df: DataFrame) -> DataFrame:
    """Add counts from new files to ``daily_usage``, which is partitioned by year and quarter.

    Late-arriving attempts count towards their event day. Only the affected partitions are read and
    rewritten.
    """
    with warehouse.draft() as draft:
        incoming_df = _register_new_files(draft, DAILY_FACT, log_df)
        attempts_df = incoming_df.filter(
            f"{HAS_OUTCOME} AND {all_not_null(VIEWER_KEY)}"
        )
        counts_df = _as_daily_counts(attempts_df)
        draft.create(DAILY_FACT, counts_df.schema)

        def merge_counts(existing_df: DataFrame) -> DataFrame:
            return (
                counts_df.unionByName(existing_df)
                .groupBy(*DAILY_GRAIN, *_PERIOD)
                .agg(*outcome_sums())
            )

        draft.rewrite_partitions(
            DAILY_FACT, _PERIOD, _affected_days(attempts_df), merge_counts
        )
    return warehouse.current()[DAILY_FACT]


def _register_new_files(draft: Draft, table: str, log_df: DataFrame) -> DataFrame:
    """Mark the files not yet loaded into ``table`` as applied, and return their rows."""
    files_table = f"{table}_files"
    draft.create(files_table, "file_id bigint")
    new_files_df = anti_join_null_safe(
        log_df.select("file_id").distinct(), draft[files_table], ["file_id"]
    )
    return semi_join_null_safe(
        log_df, draft.append(files_table, new_files_df), ["file_id"]
    )


def _as_daily_counts(attempts_df: DataFrame) -> DataFrame:
    """Project attempts with a valid date and location onto the daily fact schema.

    Rows are left unaggregated so that new and existing counts are summed in a single shuffle.
    """
    return filter_valid_locations(
        with_calendar(attempts_df).filter("event_day IS NOT NULL")
    ).selectExpr(
        *DAILY_GRAIN,
        *_PERIOD,
        f"bigint({SUCCEEDED}) AS successes",
        f"bigint({FAILED}) AS failures",
    )


def _affected_days(attempts_df: DataFrame) -> DataFrame:
    """Return the days with new counts. Date strings are deduplicated before parsing."""
    dates_df = (
        attempts_df.filter(is_city_and_province()).select("event_date").distinct()
    )
    return with_calendar(dates_df).filter("event_day IS NOT NULL")

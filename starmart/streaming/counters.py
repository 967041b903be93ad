"""Running counts over a stream of attempts, kept in Spark's state store.

No watermark is set: attempts can arrive months late, clocks can be skewed by years, and every row
must be counted. The state therefore holds one row per group, like the output table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.measures import (
    FAILED,
    HAS_OUTCOME,
    SUCCEEDED,
    outcome_counts,
    outcome_sums,
)
from starmart.operators.joins import all_not_null, join_null_safe, lookup
from starmart.plans.facts import build_fact_groups
from starmart.plans.reconciliation import attributed_os_by_device
from starmart.plans.reports import top_platforms, with_update_status
from starmart.plans.staging import with_event_day
from starmart.schema import DEVICE, GRAIN
from starmart.session import overridden, get_shuffle_partitions
from starmart.sources.scratch import materialize
from starmart.sources.warehouse import Draft, hash_buckets
from starmart.streaming.sink import StreamTarget

LIVE_STATUS = "live_platform_status"
OUTCOMES_BY_OS = "live_outcomes_by_os"
MONTHLY_TOP_PLATFORMS = "monthly_top_platforms"
DAILY_OUTCOMES = "daily_outcomes"
LATE_ATTEMPTS = "late_attempts"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def track_platform_status(target: StreamTarget, attempts: DataFrame) -> StreamingQuery:
    """Maintain ``live_platform_status``.

    A group appears after its first successful connection, with its earlier failures included.
    """
    status_df = with_update_status(build_fact_groups(attempts))
    with _configure_large_state(attempts.sparkSession):
        return _upsert_changed_groups(target, LIVE_STATUS, status_df, GRAIN)


def track_outcomes_by_os(
    target: StreamTarget, attempts: DataFrame, dim_device: DataFrame
) -> StreamingQuery:
    """Maintain ``live_outcomes_by_os``: outcomes by ``known_device`` and the device's stored OS.

    Attempts are aggregated by device type first, so only the counts are joined to the dimension.
    """
    device_os_df = attributed_os_by_device(dim_device).withColumn("known", F.lit(True))

    def aggregate_by_os(device_counts_df: DataFrame) -> DataFrame:
        joined_df = lookup(device_counts_df, device_os_df, DEVICE.key)
        known_device = F.isnotnull("known").alias("known_device")
        return joined_df.groupBy(known_device, "os").agg(*outcome_sums())

    counts_df = attempts.filter(HAS_OUTCOME).groupBy(*DEVICE.key).agg(*outcome_counts())
    return _replace_report(target, OUTCOMES_BY_OS, counts_df, aggregate_by_os)


def track_top_platforms(target: StreamTarget, attempts: DataFrame) -> StreamingQuery:
    """Maintain ``monthly_top_platforms``: the top five platforms by attempts received per month."""
    counts_df = (
        attempts.filter(f"{HAS_OUTCOME} AND platform IS NOT NULL")
        .groupBy(
            F.trunc(F.to_date("received_at"), "month").alias("month_start"), "platform"
        )
        .agg(F.expr("count(*) AS total_attempts"))
    )
    return _replace_report(
        target,
        MONTHLY_TOP_PLATFORMS,
        counts_df,
        lambda df: top_platforms(df, per=["month_start"]),
    )


def track_daily_outcomes(
    target: StreamTarget, attempts: DataFrame, days_open: int = 7
) -> list[StreamingQuery]:
    """Maintain ``daily_outcomes`` per platform and event day, and append to ``late_attempts``.

    An attempt is late if it was received more than ``days_open`` days after its event day. This
    depends only on the row itself, so arrival order and clock skew in other rows cannot affect it.
    """
    dated_df = (
        with_event_day(attempts.filter(HAS_OUTCOME))
        .filter(all_not_null(["platform", "event_day"]))
        .withColumn(
            "late", F.datediff(F.to_date("received_at"), "event_day") > days_open
        )
    )
    counts_df = dated_df.groupBy("platform", "event_day").agg(
        F.expr(f"count_if({SUCCEEDED} AND NOT late) AS successes"),
        F.expr(f"count_if({FAILED} AND NOT late) AS failures"),
        F.expr("count_if(late) AS late_attempts"),
    )
    late_df = dated_df.filter("late").select(*attempts.columns)
    with _configure_small_state(target, attempts.sparkSession):
        query = _upsert_changed_groups(
            target, DAILY_OUTCOMES, counts_df, ["platform", "event_day"]
        )
    return [query, target.append_rows(LATE_ATTEMPTS, late_df)]


def _configure_large_state(spark: SparkSession) -> AbstractContextManager:
    """Use RocksDB to keep fact-table-sized state off-heap, unless a provider is already set."""
    settings = {
        f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    }
    configured_provider = spark.conf.get(f"{_STATE_STORE_PREFIX}.providerClass", None)
    return overridden(spark, {} if configured_provider else settings)


def _configure_small_state(
    target: StreamTarget, spark: SparkSession
) -> AbstractContextManager:
    """Cap shuffle partitions for small state, as each state partition commits a file per batch."""
    num_partitions = min(get_shuffle_partitions(spark), target.small_state_partitions)
    return overridden(spark, {"spark.sql.shuffle.partitions": str(num_partitions)})


def _upsert_changed_groups(
    target: StreamTarget, table: str, agg_df: DataFrame, key: Sequence[str]
) -> StreamingQuery:
    """Upsert each micro-batch into ``table``, rewriting only the buckets with changed groups."""
    with target.warehouse.draft() as draft:
        draft.create(table, agg_df.schema)

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        changes_df = materialize(batch_df)
        draft.rewrite_partitions(
            table,
            hash_buckets(key, target.buckets),
            changes_df,
            lambda df: join_null_safe(df, changes_df, key, "left_anti").unionByName(
                changes_df
            ),
        )

    return target.publish_batches(table, agg_df, upsert_batch, "update")


def _replace_report(
    target: StreamTarget,
    table: str,
    agg_df: DataFrame,
    report_fn: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Overwrite ``table`` on each micro-batch with ``report_fn`` applied to all groups.

    Intended for low-cardinality aggregations.
    """
    with target.warehouse.draft() as draft:
        draft.create(table, report_fn(agg_df).schema)
    with _configure_small_state(target, agg_df.sparkSession):
        return target.publish_batches(
            table,
            agg_df,
            lambda draft, df: draft.replace(table, report_fn(df)),
            "complete",
        )

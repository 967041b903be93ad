"""Sessionize attempts per viewer (locality, device type and platform) to find retry bursts.

Spark's session windows either drop rows behind the watermark or emit every session after every
batch, so the stored table serves as the state instead. It is partitioned by period (one day by
default), and sessions are split into fragments at period boundaries. A batch therefore rewrites
only the periods of its own attempts, however late they arrive, and readers merge the few fragments
near the boundaries. Within a period, complete sessions with no failures are flagged ``uneventful``
and stored in a separate partition, which retry queries prune.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.measures import FAILED, HAS_OUTCOME
from starmart.operators.columns import sort_prefix_hash, union_all
from starmart.operators.joins import all_not_null, has_hot_key
from starmart.schema import VIEWER_KEY
from starmart.sources.warehouse import Draft, Release
from starmart.streaming.sink import StreamTarget

SESSIONS = "attempt_sessions"

_COLUMNS = (
    *VIEWER_KEY,
    "started_at",
    "ended_at",
    "attempts",
    "failures",
    "last_attempt",
)


def track_sessions(
    target: StreamTarget,
    attempts: DataFrame,
    max_pause_seconds: int = 600,
    period_days: int = 1,
) -> StreamingQuery:
    """Maintain ``attempt_sessions``. A gap of over ``max_pause_seconds`` starts a new session."""
    valid_df = attempts.filter(f"{HAS_OUTCOME} AND {all_not_null(VIEWER_KEY)}").select(
        *VIEWER_KEY, "received_at", "seq", "success"
    )
    gap = f"INTERVAL {max_pause_seconds:d} SECONDS"
    layout = {"period": _period("started_at", period_days), "uneventful": "uneventful"}
    uneventful_flag = F.expr(
        f"IF(failures = 0 AND {_period_interior_sql(gap, period_days)}, 1, 0)"
    )
    with target.warehouse.draft() as draft:
        draft.create(
            SESSIONS, _aggregate_time_slots(valid_df, max_pause_seconds).schema
        )
        draft.add_columns(SESSIONS, "uneventful int")
        if draft.notes.setdefault(SESSIONS, [gap, period_days]) != [gap, period_days]:
            raise ValueError(
                f"the stored sessions have the pause and days {draft.notes[SESSIONS]}"
            )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        # Unlike isEmpty(), this stops at the first non-empty split.
        if not batch.select().take(1):
            return
        is_hot_key, partitions_df = _find_hot_keys_and_partitions(batch, period_days)
        slots_df = _aggregate_time_slots(batch.filter(is_hot_key), max_pause_seconds)

        def merge_batch(existing_df: DataFrame) -> DataFrame:
            fragments_df = _dealt(
                union_all([existing_df, slots_df]),
                batch.filter(~is_hot_key),
                period_days,
            )
            return _merge_sessions(fragments_df, gap, "period").withColumn(
                "uneventful", uneventful_flag
            )

        draft.rewrite_partitions(
            SESSIONS, layout, partitions_df, merge_batch, rebalance=False
        )

    return target.publish_batches(SESSIONS, valid_df, process_batch)


def retry_bursts(release: Release) -> DataFrame:
    """Return complete sessions with failures; ``recovered`` means the last attempt succeeded."""
    fragments_df, (gap, days) = release[SESSIONS], release.notes[SESSIONS]
    if "uneventful" in release.tables[SESSIONS].layout:
        fragments_df = fragments_df.filter("uneventful = 0")
    fragments_df = fragments_df.select(*_COLUMNS)
    is_interior = _period_interior_sql(gap, days)
    return (
        fragments_df.filter(is_interior)
        .unionByName(_merge_sessions(fragments_df.filter(f"NOT ({is_interior})"), gap))
        .filter("failures > 0")
        .withColumn("recovered", F.expr("last_attempt.success = 1"))
        .drop("last_attempt")
    )


def _period(timestamp_sql: str, days: int) -> str:
    return f"floor(unix_date(date({timestamp_sql})) / {days:d})"


def _period_interior_sql(gap: str, days: int) -> str:
    """Return a SQL predicate for fragments too far from a period boundary to continue across it."""
    return (
        f"{_period(f'started_at - {gap}', days)} = {_period(f'ended_at + {gap}', days)}"
    )


def _find_hot_keys_and_partitions(
    batch: DataFrame, period_days: int
) -> tuple[Column, DataFrame]:
    """Scan a non-empty batch once; return a hot-key predicate and a row per affected partition."""
    period_sql = _period("received_at", period_days)
    observation = Observation()
    # collect_set drops nulls, so wrap the period in a struct to keep them.
    observed_df = batch.observe(
        observation, F.expr(f"collect_set(struct({period_sql})) AS periods")
    )
    is_hot_key = has_hot_key(observed_df, [*VIEWER_KEY, period_sql])
    periods = F.lit([period for (period,) in observation.get["periods"]]).cast(
        "array<int>"
    )
    partitions_df = (
        batch.sparkSession.range(2, numPartitions=1)
        .select(F.col("id").alias("uneventful"), F.explode(periods).alias("period"))
        .withColumn("started_at", F.date_from_unix_date(F.col("period") * period_days))
    )
    return is_hot_key, partitions_df


def _aggregate_time_slots(attempts: DataFrame, seconds: int) -> DataFrame:
    """Pre-aggregate attempts into time slots too short to contain a session gap.

    Even the hottest key is reduced to at most one row per slot (144 a day for ten-minute slots),
    which keeps the downstream window partitions small.
    """
    slot = F.expr(
        f"bigint(received_at - TIMESTAMP_NTZ '0001-01-01 00:00:00') DIV {seconds:d}"
    )
    return (
        attempts.groupBy(sort_prefix_hash(*VIEWER_KEY, slot), *VIEWER_KEY, slot)
        .agg(
            F.expr("min(received_at) AS started_at"),
            F.expr("max(received_at) AS ended_at"),
            F.expr("count(*) AS attempts"),
            F.expr(f"count_if({FAILED}) AS failures"),
            F.expr("max(struct(received_at, seq, success)) AS last_attempt"),
        )
        .select(*_COLUMNS)
    )


def _dealt(pieces: DataFrame, attempts: DataFrame, period_days: int) -> DataFrame:
    """Union ``pieces`` with one fragment per attempt, range-partitioned by ``period`` and viewer.

    One shuffle serves both the session merge and the write. Each fragment is shuffled as its last
    attempt plus a ``sums`` struct, which is null for individual attempts.
    """
    packed_df = pieces.selectExpr(
        *VIEWER_KEY, "last_attempt.*", "struct(started_at, attempts, failures) AS sums"
    )
    start_sql = "coalesce(sums.started_at, received_at)"
    return (
        union_all([packed_df, attempts])
        .selectExpr(f"{_period(start_sql, period_days)} AS period", "*")
        .repartitionByRange("period", "platform", "device_type", "locality")
        .selectExpr(
            "period",
            *VIEWER_KEY,
            f"{start_sql} AS started_at",
            "received_at AS ended_at",
            "coalesce(sums.attempts, 1) AS attempts",
            f"coalesce(sums.failures, bigint({FAILED})) AS failures",
            "struct(received_at, seq, success) AS last_attempt",
        )
    )


def _merge_sessions(pieces: DataFrame, gap: str, period: str = "0") -> DataFrame:
    """Merge session fragments that are at most ``gap`` apart, per viewer and ``period``."""
    group_cols = ["viewer", *VIEWER_KEY, "period"]
    window = Window.partitionBy(*group_cols).orderBy("started_at")
    max_prior_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = f"IF(started_at <= reached + {gap}, NULL, started_at)"
    return (
        pieces.withColumn("period", F.expr(period))
        .withColumn("viewer", sort_prefix_hash(*VIEWER_KEY, "period"))
        .withColumn("reached", max_prior_end)
        .withColumn("session_start", F.expr(f"max({new_session_start})").over(window))
        .groupBy(*group_cols, "session_start")
        .agg(
            F.expr("max(ended_at) AS ended_at"),
            F.expr("sum(attempts) AS attempts"),
            F.expr("sum(failures) AS failures"),
            F.expr("max(last_attempt) AS last_attempt"),
        )
        .withColumnRenamed("session_start", "started_at")
        .select(*_COLUMNS)
    )

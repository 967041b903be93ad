"""Streaming loads into the warehouse tables. Each micro-batch rewrites only the affected data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.columns import union_all
from starmart.operators.joins import all_not_null, join_null_safe, anti_join_null_safe
from starmart.operators.numbering import assign_surrogate_keys
from starmart.operators.upsert import Upsert
from starmart.plans import backlog
from starmart.plans.dimensions import seen_locations
from starmart.plans.fact_writes import upsert_fact
from starmart.plans.keyed_counts import newest_counts
from starmart.plans.staging import get_invalid_rows, stage
from starmart.schema import (
    FACT,
    FACT_ID,
    FACT_KEY,
    LOCATION,
    LOCATION_ARRIVALS,
    MEASURES,
)
from starmart.session import run_concurrently
from starmart.sources.csv_logs import CsvFormat, read_file_lines, parse_lines
from starmart.sources.scratch import materialize
from starmart.sources.warehouse import Draft, hash_buckets
from starmart.streaming.sink import StreamTarget

STAGED_ATTEMPTS = "staged_attempts"
REJECTED_ATTEMPTS = "refused_attempts"
REJECTED_COUNTS = "refused_counts"

_VERSIONED_COLUMNS = (*MEASURES, "last_seq")
_UPSERT_LATEST_BY_SEQ = Upsert(
    FACT_ID,
    FACT_KEY,
    _VERSIONED_COLUMNS,
    {
        name: f"IF(last_seq >= incoming.last_seq, {name}, incoming.{name})"
        for name in _VERSIONED_COLUMNS
    },
)


def watch_csv_folder(
    target: StreamTarget, folder: str, dialect: CsvFormat = CsvFormat()
) -> StreamingQuery:
    """Ingest each new CSV log under ``folder`` as a separate load.

    Files must be moved in atomically and have a unique number in their name. The highest-numbered
    file determines a group's counts, regardless of arrival order. Every file is recorded in the
    load ledger; files that Spark skips, such as hidden files, are recorded with the next batch.
    """
    with target.warehouse.draft() as draft:
        backlog.create_tables(draft)

    def process_batch(draft: Draft, lines_df: DataFrame) -> None:
        backlog.load_new_files(
            draft, parse_lines(lines_df, folder, dialect), target.buckets
        )

    stream_df = read_file_lines(target.warehouse.spark.readStream, folder)
    return target.publish_batches("csv_loads", stream_df, process_batch)


def ingest_log(target: StreamTarget, attempts: DataFrame) -> list[StreamingQuery]:
    """Append each attempt exactly once to ``staged_attempts``, or as is to ``refused_attempts``."""
    return [
        target.append_rows(STAGED_ATTEMPTS, stage(attempts)),
        target.append_rows(REJECTED_ATTEMPTS, get_invalid_rows(attempts)),
    ]


def ingest_summary(target: StreamTarget, template_df: DataFrame) -> DataFrame:
    """Return the row count and ``seq`` range per destination and, for staged rows, per quarter."""
    staged_df = target.appended_rows(STAGED_ATTEMPTS, stage(template_df))
    rejected_df = target.appended_rows(REJECTED_ATTEMPTS, template_df)
    labeled_dfs = [
        staged_df.selectExpr("'staged' AS destination", "year", "quarter", "seq"),
        rejected_df.selectExpr("'quarantine' AS destination", "seq"),
    ]
    return (
        union_all(labeled_dfs)
        .groupBy("destination", "year", "quarter")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(seq) AS min_seq"),
            F.expr("max(seq) AS max_seq"),
        )
    )


def upsert_counts(target: StreamTarget, counts: DataFrame) -> StreamingQuery:
    """Upsert counts into the fact table, keeping the highest ``seq`` regardless of arrival order.

    Each fact row stores the ``last_seq`` that set its counts. Rows with a null key column go to
    ``refused_counts``.
    """
    with target.warehouse.draft() as draft:
        draft.create_star_schema()
        draft.add_columns(FACT, "last_seq bigint")

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        has_complete_key = F.expr(all_not_null(FACT_KEY))
        latest_df, _ = run_concurrently(
            draft.spark,
            lambda: materialize(newest_counts(batch_df.filter(has_complete_key))),
            lambda: draft.append(REJECTED_COUNTS, batch_df.filter(~has_complete_key)),
        )
        upsert_fact(
            draft, latest_df, ["first_seq"], _UPSERT_LATEST_BY_SEQ, target.buckets
        )

    return target.publish_batches("upsert_counts", counts, process_batch)


def grow_locations(target: StreamTarget, attempts: DataFrame) -> StreamingQuery:
    """Insert the stream's new locations into the dimension, each with a stable surrogate key.

    ``location_arrivals`` records their ``first_seq``, which a late-arriving row can still lower.
    """
    with target.warehouse.draft() as draft:
        draft.create_star_schema()
        draft.create(
            LOCATION_ARRIVALS,
            "city string, province string, first_seq bigint, location_id bigint",
        )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        incoming_df = materialize(seen_locations(batch_df, ["seq"]))
        dimension_df = draft[LOCATION.table]
        matched_df = join_null_safe(
            dimension_df, incoming_df, LOCATION.key, "left_semi"
        )
        unmatched_df = anti_join_null_safe(incoming_df, matched_df, LOCATION.key)
        new_df = assign_surrogate_keys(
            unmatched_df, dimension_df, LOCATION.id_column, ["seq"]
        )

        def merge_arrivals(existing_df: DataFrame) -> DataFrame:
            merged_df = union_all(
                [join_null_safe(existing_df, incoming_df, LOCATION.key, "left"), new_df]
            )
            return merged_df.withColumn("first_seq", F.least("first_seq", "seq")).drop(
                "seq"
            )

        layout = hash_buckets(LOCATION.key, target.buckets)
        run_concurrently(
            draft.spark,
            lambda: draft.append(LOCATION.table, new_df.drop("seq")),
            lambda: draft.rewrite_partitions(
                LOCATION_ARRIVALS, layout, incoming_df, merge_arrivals
            ),
        )

    return target.publish_batches(
        "grow_locations", attempts.select("seq", "locality"), process_batch
    )

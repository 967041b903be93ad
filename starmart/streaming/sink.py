"""Exactly-once streaming sink that publishes each micro-batch as one warehouse release."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starmart.sources.scratch import scratch_scope
from starmart.sources.warehouse import DEFAULT_BUCKETS, Draft, Warehouse


@dataclass(frozen=True)
class StreamTarget:
    """The target warehouse and ``trigger`` (such as ``availableNow``) for streaming queries.

    Each stream checkpoints to ``streams/<name>`` in the warehouse folder, so a restarted stream
    resumes where it stopped. A warehouse supports a single writer, so streams that publish
    concurrently need separate warehouses.

    Mutable tables are hash-partitioned by key into ``buckets`` partitions, and a batch rewrites
    only the affected ones. Low-cardinality counters use at most ``small_state_partitions`` state
    partitions, because each state partition commits a file per batch.
    """

    warehouse: Warehouse
    trigger: Mapping[str, Any] = field(
        default_factory=lambda: {"processingTime": "0 seconds"}
    )
    buckets: int = DEFAULT_BUCKETS
    small_state_partitions: int = 8

    def publish_batches(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[Draft, DataFrame], Any],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that writes each batch to a draft with ``process_batch`` and publishes it.

        The release also records the batch id, which makes writes idempotent: when Spark replays
        its last batch after a crash, the batch is skipped if it was already published.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            sc = batch_df.sparkSession.sparkContext
            progress_key = f"stream:{sc.getLocalProperty('sql.streaming.queryId')}"
            with scratch_scope(), self.warehouse.draft() as draft:
                if batch_id > draft.notes.get(progress_key, -1):
                    process_batch(draft, batch_df)
                    draft.notes[progress_key] = batch_id
                else:
                    # A stateful query commits its state only when the batch is fully consumed.
                    batch_df.write.format("noop").mode("append").save()

        return (
            self._writer(name, stream_df)
            .outputMode(output_mode)
            .foreachBatch(commit_batch)
            .start()
        )

    def append_rows(self, name: str, stream_df: DataFrame) -> StreamingQuery:
        """Stream to an append-only table using Spark's exactly-once Parquet sink."""
        return (
            self._writer(name, stream_df)
            .format("parquet")
            .start(self.warehouse.root / name)
        )

    def appended_rows(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read the rows committed so far by ``append_rows``, with the schema of ``template_df``."""
        return self.warehouse.spark.read.schema(template_df.schema).parquet(
            self.warehouse.root / name
        )

    def _writer(self, name: str, stream_df: DataFrame) -> DataStreamWriter:
        checkpoint_dir = self.warehouse.root / f"streams/{name}"
        return stream_df.writeStream.trigger(**self.trigger).option(
            "checkpointLocation", checkpoint_dir
        )

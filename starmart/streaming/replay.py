"""Backfill a streaming job by replaying stored data in several batches (deliveries)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.sequences import with_block
from starmart.operators.sketches import quantile_boundaries
from starmart.session import overridden
from starmart.sources.files import Folder
from starmart.sources.line_archive import restore_files
from starmart.sources.scratch import create_scratch_folder, scratch_scope

StartedQueries = StreamingQuery | Sequence[StreamingQuery]

DELIVERIES = 3

# Tasks read whole row groups, so small row groups use all cores even if a batch has few files.
_ROW_GROUP_ROWS = 100_000


def replay_rows(
    df: DataFrame,
    start_job: Callable[[DataFrame], StartedQueries],
    order: str = "seq",
    deliveries: int = DELIVERIES,
    restart: bool = False,
) -> None:
    """Split ``df`` into batches by ``order`` and stream them to the job started by ``start_job``.

    If ``restart`` is set, the job is stopped halfway and resumed from its checkpoint.
    """
    spark = df.sparkSession
    with scratch_scope():
        folder = create_scratch_folder(spark, "replay")
        batched_df = _with_delivery(df, order, deliveries)
        writer = batched_df.write.option(
            "parquet.block.row.count.limit", _ROW_GROUP_ROWS
        )
        # One concurrent writer per batch avoids a sort on the partition column.
        with overridden(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": str(deliveries + 1)}
        ):
            writer.partitionBy("delivery").parquet(folder / "held")
        reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
        _replay_batches(
            folder, lambda input_dir: start_job(reader.parquet(input_dir)), restart
        )


def replay_files(
    lines_df: DataFrame,
    start_job: Callable[[str], StartedQueries],
    deliveries: int = DELIVERIES,
    restart: bool = False,
) -> None:
    """Replay the whole files archived in ``lines_df`` into the folder ``start_job`` watches."""
    with scratch_scope():
        folder = create_scratch_folder(lines_df.sparkSession, "replay")
        restore_files(
            _with_delivery(lines_df, "file_id", deliveries),
            folder / "held",
            ["delivery"],
        )
        _replay_batches(folder, start_job, restart)


def _with_delivery(df: DataFrame, order: str, deliveries: int) -> DataFrame:
    return with_block(df, order, quantile_boundaries(df, order, deliveries), "delivery")


def _replay_batches(
    folder: Folder, start_job: Callable[[str], StartedQueries], restart: bool
) -> None:
    batch_dirs = folder.glob("held/delivery=*")
    midpoint = (len(batch_dirs) + 1) // 2
    folder.create("inbox")
    for run_dirs in (
        [batch_dirs[:midpoint], batch_dirs[midpoint:]] if restart else [batch_dirs]
    ):
        started = start_job(folder / "inbox")
        queries = [started] if isinstance(started, StreamingQuery) else started
        try:
            for batch_dir in run_dirs:
                folder.move(batch_dir, batch_dir.replace("held/", "inbox/"))
                for query in queries:
                    query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()

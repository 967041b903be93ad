"""Restore log files that were archived as a table of lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def restore_files(
    lines_df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    min_piece_lines: int = 50_000,
) -> None:
    """Rebuild the original files from rows of ``file_id``, ``line_no`` and ``line``.

    Each file is written to a ``file_id=<id>/`` directory in ``folder``, nested under the
    ``partition_by`` columns. Large files are split into part files so that no single task has to
    write an entire file.
    """
    chunk_id = F.expr(f"line_no DIV {min_piece_lines:d}")
    (
        lines_df.repartitionByRange("file_id", chunk_id)
        .sortWithinPartitions(*partition_by, "file_id", "line_no")
        .select(*partition_by, "file_id", "line")
        .write.partitionBy(*partition_by, "file_id")
        .text(folder)
    )

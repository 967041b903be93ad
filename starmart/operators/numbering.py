"""Gapless row numbers and surrogate keys, computed in parallel."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.columns import quoted
from starmart.session import run_concurrently
from starmart.sources.scratch import checkpoint

# monotonically_increasing_id() holds a row's position within its partition in the low 33 bits.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    output_column: str,
    weight: str | None = None,
) -> DataFrame:
    """Add ``output_column``: 1 plus the count, or total ``weight``, of the preceding rows.

    The rows are range-sorted and checkpointed, so that losing an executor cannot renumber them. A
    row's number is its position in its partition plus the sizes of the preceding partitions; only
    these sizes are collected. Ties are broken by input partition, so that heavily duplicated rows
    do not skew a single task.
    """
    return number_rows_after(df, order, output_column, 0, weight)[0]


def number_rows_after(
    df: DataFrame,
    order: Sequence[Column | str],
    output_column: str,
    offset: int,
    weight: str | None = None,
) -> tuple[DataFrame, int]:
    """Like ``number_rows``, but start at ``offset + 1`` and also return the last number used."""
    sorted_df = checkpoint(
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
        .withColumn("_slot", F.monotonically_increasing_id())
    )
    partition_id = f"int(shiftright(_slot, {_POSITION_BITS}))"
    if weight:
        size = f"sum({quoted(weight)})"
        position = f"{size} OVER (PARTITION BY {partition_id} ORDER BY _slot) - {quoted(weight)}"
    else:
        size = "count(*)"
        position = f"(_slot & {2**_POSITION_BITS - 1})"
    sizes = dict(sorted_df.groupBy(F.expr(partition_id)).agg(F.expr(size)).collect())
    starts = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=offset + 1
    )
    partition_start = (
        f"array({', '.join(f'{start}L' for start in starts)})[{partition_id}]"
    )
    numbered_df = sorted_df.withColumn(
        output_column, F.expr(f"{partition_start} + {position}")
    ).drop("_slot")
    return numbered_df, offset + sum(sizes.values())


def greatest_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum id, or 0 for an empty table."""
    return df.agg(F.max(id_column)).first()[0] or 0


def assign_surrogate_keys(
    new_df: DataFrame, existing_df: DataFrame, id_column: str, order: Sequence[str]
) -> DataFrame:
    """Assign consecutive ids to ``new_df``, starting after the maximum id in ``existing_df``."""
    numbered_df, max_id = run_concurrently(
        new_df.sparkSession,
        lambda: number_rows(new_df, order, id_column),
        lambda: greatest_id(existing_df, id_column),
    )
    return numbered_df.withColumn(id_column, F.col(id_column) + max_id)

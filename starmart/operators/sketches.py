"""Mergeable sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import all_not_null
from starmart.session import get_shuffle_partitions

# 2**14 HyperLogLog registers: 16 kB at most, and a standard error of 0.8%.
_REGISTER_BITS = 14
_TASKS_PER_CORE = 4


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to a few partitions per core, or the shuffle partition count if greater.

    Every task sends its sketch to a single merge task, so the task count should scale with the
    cluster rather than the table. Coalescing avoids a shuffle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return df.coalesce(max(_TASKS_PER_CORE * cores, get_shuffle_partitions(spark)))


def distinct_sketch(*columns: str, where: Column | None = None) -> Column:
    """Build a HyperLogLog sketch of ``columns``, skipping rows where any of them is null.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    not_null = F.expr(all_not_null(columns))
    condition = not_null if where is None else not_null & where
    return F.hll_sketch_agg(F.when(condition, F.xxhash64(*columns)), _REGISTER_BITS)


def quantile_boundaries(
    df: DataFrame, column: str, num_blocks: int | None = None
) -> list[float]:
    """Return quantiles that split a numeric column into ``num_blocks`` blocks of about equal size.

    By default there is one block per shuffle partition.
    """
    num_blocks = num_blocks or max(2, get_shuffle_partitions(df.sparkSession))
    probabilities = [i / num_blocks for i in range(1, num_blocks)]
    return sorted(
        set(
            coalesce_for_sketching(df).approxQuantile(
                column, probabilities, 0.1 / num_blocks
            )
        )
    )

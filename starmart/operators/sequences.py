"""Ordered window operations that scale to skewed keys.

A plain window sends all rows of a key to one task. Here the order column is first split into
blocks of about equal size. Each block of a key is processed independently, and a second pass
combines only the boundary rows across the key's blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.operators.columns import sort_prefix_hash


def with_block(
    df: DataFrame, order: str, boundaries: Sequence[float], output_column: str
) -> DataFrame:
    """Add a block index: the number of ``boundaries`` at or below ``order``.

    A null ``order`` gives a null index. With no boundaries, every row is in block 0.
    """
    if not boundaries:
        return df.withColumn(output_column, F.lit(0))
    splits = [float("-inf"), *boundaries, float("inf")]
    bucketized_df = Bucketizer(
        splits=splits, inputCol=order, outputCol=output_column
    ).transform(df)
    return bucketized_df.withColumn(output_column, F.col(output_column).cast("int"))


def with_lag_and_lead(
    df: DataFrame,
    key: Sequence[str],
    order: str,
    value: Column,
    boundaries: Sequence[float],
) -> DataFrame:
    """Add ``previous`` (the lag of ``value``) and ``next`` (the lead of ``order``) per key.

    ``order`` must be unique within a key; a null sorts first. ``value`` must not be null, so wrap
    nullable values in a struct.
    """

    def fill_lag_and_lead(
        input_df: DataFrame, partition_column: Column | str
    ) -> DataFrame:
        window = Window.partitionBy(*key, partition_column).orderBy(order)
        return input_df.withColumns(
            {
                "previous": F.coalesce("previous", F.lag(value).over(window)),
                "next": F.coalesce("next", F.lead(order).over(window)),
            }
        )

    bucketized_df = with_block(df, order, boundaries, "_block")
    partial_df = fill_lag_and_lead(
        bucketized_df.selectExpr("*", "NULL AS previous", "NULL AS next"), "_block"
    )
    resolved_key = F.when(
        F.expr("previous IS NOT NULL AND next IS NOT NULL"), F.col(order)
    )
    return fill_lag_and_lead(
        partial_df.withColumn("_block", resolved_key), "_block"
    ).drop("_block")


def runs(
    df: DataFrame,
    key: Sequence[str],
    order: str,
    condition: Column,
    min_length: int,
    boundaries: Sequence[float],
) -> DataFrame:
    """Find maximal runs of at least ``min_length`` consecutive rows that satisfy ``condition``.

    Returns the key, ``first``, ``last``, ``length`` and ``ended_by``, the ``order`` of the row that
    ended the run, or null if it is still open. ``order`` must be unique within a key, and
    ``condition`` must not be null.
    """

    def descending_window(partition_column: str) -> WindowSpec:
        return Window.partitionBy("_hash", *key, partition_column).orderBy(
            F.desc("_at")
        )

    def merge_segments(input_df: DataFrame, partition_column: str) -> DataFrame:
        return input_df.groupBy("_hash", *key, partition_column, "ended_by").agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
            F.min("_at").alias("_at"),
            F.max("_opens_block").alias("_opens_block"),
        )

    flagged_df = df.select(*key, F.col(order).alias("_at"), condition.alias("_hit"))
    # Keep a non-matching row only if it starts a block, where it may end an earlier block's run.
    row_segments_df = (
        with_block(flagged_df, "_at", boundaries, "_block")
        .withColumn("_hash", sort_prefix_hash(*key, "_block"))
        .withColumns(
            {
                "ended_by": F.expr("min(IF(_hit, NULL, _at))").over(
                    descending_window("_block")
                ),
                "_opens_block": F.lead("_at")
                .over(descending_window("_block"))
                .isNull(),
            }
        )
        .filter("_hit OR _opens_block")
        .selectExpr(
            "*",
            "IF(_hit, _at, NULL) AS first",
            "IF(_hit, _at, NULL) AS last",
            "int(_hit) AS length",
        )
    )
    meets_min_length = F.col("length") >= max(min_length, 1)
    block_segments_df = (
        merge_segments(row_segments_df, "_block")
        .withColumn("_settled", F.expr("IF(_opens_block, NULL, ended_by)"))
        .filter(F.col("_settled").isNull() | meets_min_length)
        .withColumn("_hash", sort_prefix_hash(*key))
        .withColumn("ended_by", F.min("ended_by").over(descending_window("_settled")))
    )
    runs_df = merge_segments(block_segments_df, "_settled").filter(meets_min_length)
    return runs_df.select(*key, "first", "last", "length", "ended_by")

"""Aggregation, ranking and sorting for reports.

Ranks are by descending total; ties share a rank and leave a gap. As in most relational
databases, and unlike Spark's default, a null sorts as greater than any value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import broadcast_if_small, join_null_safe
from starmart.operators.numbering import number_rows


def sum_by(df: DataFrame, keys: Sequence[str], **measures: Column | str) -> DataFrame:
    """Group by ``keys``, including null keys, and sum each named measure."""
    return df.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )


def order_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last, comparing strings in binary order."""
    return df.orderBy(*map(F.asc_nulls_last, columns))


def rank_within_groups(
    df: DataFrame, total_column: str, rank_column: str, per: Sequence[str] = ()
) -> DataFrame:
    """Rank rows by ``total_column`` within each ``per`` group. Each group must be small."""
    window = Window.partitionBy(*per).orderBy(F.desc_nulls_first(total_column))
    return df.withColumn(rank_column, F.rank().over(window).cast("long"))


def rank_by_total(df: DataFrame, total_column: str, rank_column: str) -> DataFrame:
    """Add a global rank by ``total_column`` to a DataFrame of any size. Reads ``df`` twice.

    Only the distinct totals are sorted, each weighted by its row count.
    """
    totals_df = df.groupBy(total_column).agg(F.count("*").alias("_tied"))
    ranks_df = number_rows(
        totals_df, [F.desc_nulls_first(total_column)], rank_column, weight="_tied"
    ).drop("_tied")
    return join_null_safe(
        df, broadcast_if_small(ranks_df, ranks_df.count()), [total_column], "left"
    )


def top_k(
    df: DataFrame,
    total_column: str,
    tiebreaker: str,
    rank_column: str,
    k: int,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows of each ``per`` group by ``total_column``, with their rank.

    Ties at the cutoff are broken by ``tiebreaker``, so a group never exceeds ``k`` rows. A rank
    depends only on the preceding rows, so each task keeps its local top ``k`` before ranking.
    """
    order = [F.desc_nulls_first(total_column), F.asc_nulls_last(tiebreaker)]
    if per:
        row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
        top_df = (
            df.withColumn("_place", row_number)
            .filter(F.col("_place") <= k)
            .drop("_place")
        )
    else:
        top_df = df.orderBy(*order).limit(k)
    return rank_within_groups(top_df, total_column, rank_column, per)

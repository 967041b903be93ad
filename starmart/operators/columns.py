"""Helpers for selecting, renaming and deriving columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def project_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``mapping``, in mapping order."""
    return df.selectExpr(
        *(f"{quoted(old)} AS {quoted(new)}" for old, new in mapping.items())
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each once per row at this point in the plan.

    Spark would otherwise inline the expression into every downstream filter on it and push that
    filter down to the scan, even past an aggregate meant to reduce the number of values to parse.
    Emitting the columns from a generator blocks this predicate pushdown.
    """
    passthrough_cols = [quoted(name) for name in df.columns if name not in columns]
    fields = ", ".join(map(quoted, columns))
    return df.withColumns(columns).selectExpr(
        *passthrough_cols, f"inline(array(struct({fields})))"
    )


def sort_prefix_hash(*columns: Column | str) -> Column:
    """Return a hash to place before string ``columns`` in a sort-based aggregation or window.

    Spark cheaply compares an eight-byte prefix of the first column and compares full rows only on
    a tie. Names often share a prefix, so leading with a hash avoids most ties.
    """
    return F.xxhash64(*columns)


def sort_for_compression(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and sort each partition by them. List low-cardinality columns first.

    Adjacent rows then differ by only a few bytes, so files and later shuffles compress well.
    """
    return df.select(*columns).sortWithinPartitions(*columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Apply ``union_all`` to ``dfs``, adding each one's label as a leading column ``name``."""
    return union_all(
        df.select(F.lit(label).alias(name), "*") for label, df in dfs.items()
    )

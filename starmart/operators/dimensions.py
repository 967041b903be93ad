"""Insert-only dimension loading. Existing members are never updated."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from starmart.operators.columns import quoted
from starmart.operators.joins import all_not_null, join_null_safe, anti_join_null_safe
from starmart.operators.numbering import assign_surrogate_keys
from starmart.sources.scratch import materialize

_SORT_KEY = "_sort_key"


def with_sort_key(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Combine two integer ``order_cols`` into the sort key used by ``first_row_per_key``.

    The ordering is exact among rows whose second values have the same sign, as such bigints are
    less than 10**19 apart. Call this before a fan-out to compute the key only once per input row.
    """
    if len(order_cols) == 1 or _SORT_KEY in df.columns:
        return df
    major, minor = map(quoted, order_cols)
    sort_key_expr = f"CAST({major} AS DECIMAL(19, 0)) * {10**19} + coalesce({minor}, 0)"
    return df.withColumn(_SORT_KEY, F.expr(sort_key_expr))


def first_row_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    attributes: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Deduplicate by key, keeping the ``attributes`` and ``order_cols`` of the first row.

    ``order_cols`` is one numeric column or two integer columns, such as a file and a position in
    it. Selecting a string requires a sort aggregate, so hash aggregates first reduce the data to
    one row per combination of values. This happens before the first shuffle, regardless of how
    many files contain a combination.
    """
    *major_cols, minor = order_cols
    if major_cols:
        (major,) = major_cols
        by_sign = with_sort_key(df, order_cols).groupBy(
            *key_cols, *attributes, F.col(minor) < 0
        )
        df = by_sign.agg(
            F.min(major).alias(major), F.min_by(minor, _SORT_KEY).alias(minor)
        )
    earliest = df.groupBy(*key_cols, *attributes, *major_cols).agg(
        F.min(minor).alias(minor)
    )
    if major_cols:
        earliest = earliest.groupBy(*key_cols, *attributes).agg(
            F.min(major).alias(major), F.min_by(minor, major).alias(minor)
        )
    if not attributes:
        return earliest
    first_row = F.min(F.struct(*order_cols, *attributes)).alias("_first")
    return earliest.groupBy(*key_cols).agg(first_row).select(*key_cols, "_first.*")


def build_new_members(
    existing: DataFrame,
    candidates: DataFrame,
    key_cols: Sequence[str],
    id_column: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Return the ``candidates`` missing from ``existing``, with surrogate keys assigned.

    ``candidates`` must have one row per key. Key comparison is null-safe.
    """
    new_rows = anti_join_null_safe(candidates, existing, key_cols)
    return assign_surrogate_keys(new_rows, existing, id_column, order_cols).select(
        *existing.columns
    )


def insert_if_absent(
    existing: DataFrame,
    incoming: DataFrame,
    key_cols: Sequence[str],
    id_column: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Return the dimension with the first ``incoming`` row for each new key appended."""
    attributes = [
        name for name in existing.columns if name not in (*key_cols, id_column)
    ]
    candidates = first_row_per_key(incoming, key_cols, attributes, order_cols)
    return existing.unionByName(
        build_new_members(existing, candidates, key_cols, id_column, order_cols)
    )


def find_new_rows(
    incoming: DataFrame,
    existing: DataFrame,
    columns: Sequence[str],
    order_col: str | None = None,
) -> DataFrame:
    """Return the distinct new values of ``columns``, with their minimum ``order_col`` if given."""
    deduplicated = (
        first_row_per_key(incoming, columns, (), [order_col])
        if order_col
        else incoming.select(*columns).distinct()
    )
    return anti_join_null_safe(deduplicated, existing, columns)


def find_new_rows_by_value(
    incoming: DataFrame, existing: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose ``columns`` contain only new values, preserving duplicates.

    A value is new if it is not null and does not appear in any column of ``existing``.
    Numbers are compared by value across numeric types and never match strings.
    """
    cols_by_type = defaultdict(list)
    for field in existing.schema:
        cols_by_type[_type_family(field.dataType)].append(field.name)
    new_rows = incoming.filter(all_not_null(columns))
    for name in columns:
        if comparable_cols := cols_by_type[
            _type_family(incoming.schema[name].dataType)
        ]:
            existing_values = existing.select(
                F.explode(F.array(*comparable_cols)).alias(name)
            )
            new_rows = anti_join_null_safe(new_rows, existing_values, [name])
    return new_rows


def find_new_rows_by_key(
    incoming: DataFrame, existing: DataFrame, id_column: str
) -> DataFrame:
    """Return incoming rows whose ID is not in ``existing``, with a rejection ``reason``, if any.

    The reason is ``null_id``, ``repeated_id`` for every row with a duplicated ID, or null for a
    row that can be inserted.
    """
    new_rows = anti_join_null_safe(incoming, existing, [id_column])
    is_null_id = F.col(id_column).isNull()
    rejected_ids = (
        incoming.groupBy(id_column)
        .agg(F.count("*").alias("_rows"))
        .filter(is_null_id | (F.col("_rows") > 1))
        .select(
            id_column,
            F.when(is_null_id, "null_id").otherwise("repeated_id").alias("reason"),
        )
    )
    return join_null_safe(new_rows, materialize(rejected_ids), [id_column], "left")


def _type_family(dtype: DataType) -> str:
    return "number" if isinstance(dtype, NumericType) else dtype.simpleString()

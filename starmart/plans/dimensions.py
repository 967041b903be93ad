"""Incremental loads of the four warehouse dimensions from the log, and of others from feeds.

Each job appends only the new members; existing rows are neither updated nor rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import any_exceeds_max_length
from starmart.operators.columns import sort_prefix_hash, union_all, union_labelled
from starmart.operators.constraints import require_no_violations
from starmart.operators.dimensions import (
    first_row_per_key,
    build_new_members,
    find_new_rows,
    find_new_rows_by_key,
    find_new_rows_by_value,
    with_sort_key,
)
from starmart.operators.joins import anti_join_null_safe
from starmart.operators.numbering import assign_surrogate_keys, number_rows
from starmart.plans.staging import with_calendar, with_location
from starmart.schema import (
    ATTEMPT_COLUMNS,
    DEVICE,
    DIMENSIONS,
    LOCATION,
    PLATFORM,
    TIME,
    Dimension,
)
from starmart.session import run_concurrently
from starmart.sources.database import Database
from starmart.sources.scratch import materialize
from starmart.sources.warehouse import Draft, Warehouse


def seen_locations(log: DataFrame, order: Sequence[str]) -> DataFrame:
    """Extract valid city and province pairs. Localities are deduplicated before splitting."""
    locations_df = with_location(first_row_per_key(log, ["locality"], (), order))
    valid_df = locations_df.filter(
        ~F.col("extra_pieces") & ~any_exceeds_max_length(*LOCATION.key)
    )
    return valid_df.select(*LOCATION.key, *order)


def seen_platforms(log: DataFrame, order: Sequence[str]) -> DataFrame:
    """Extract each valid platform, with its first success flag as the string ``connection``."""
    platforms_df = first_row_per_key(
        log.filter(~any_exceeds_max_length("platform")),
        PLATFORM.key,
        ["success"],
        order,
    )
    return platforms_df.withColumn("connection", F.col("success").cast("string"))


def seen_devices(log: DataFrame, order: Sequence[str]) -> DataFrame:
    """Extract each device type, with the operating system from its first valid row."""
    valid_df = log.filter(~any_exceeds_max_length("device_type", "os"))
    return first_row_per_key(valid_df, DEVICE.key, DEVICE.attributes, order)


def seen_days(log: DataFrame, order: Sequence[str]) -> DataFrame:
    """Extract distinct days across date formats. Date strings are deduplicated before parsing."""
    days_df = with_calendar(first_row_per_key(log, ["event_date"], (), order)).filter(
        "event_day IS NOT NULL"
    )
    return first_row_per_key(days_df, [*TIME.key, *TIME.attributes], (), order)


_MEMBER_EXTRACTORS = {
    TIME: seen_days,
    LOCATION: seen_locations,
    PLATFORM: seen_platforms,
    DEVICE: seen_devices,
}

# The log column that supplies each dimension's natural key, then its attribute column, if any.
_SOURCE_COLUMNS = {
    TIME: ("event_date",),
    LOCATION: ("locality",),
    PLATFORM: ("platform", "success"),
    DEVICE: ("device_type", "os"),
}
_MEMBER_KEY = ("table", *(name for dimension in DIMENSIONS for name in dimension.key))


def load_dimension(
    draft: Draft, dimension: Dimension, log: DataFrame, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Append and return the log's new members, with ids in order of first occurrence."""
    candidates_df = _MEMBER_EXTRACTORS[dimension](log, order)
    new_df = build_new_members(
        draft[dimension.table], candidates_df, dimension.key, dimension.id_column, order
    )
    return draft.append(dimension.table, new_df)


def load_dimensions(draft: Draft, log: DataFrame, order: Sequence[str]) -> None:
    """Load all four dimensions in one pass over a validated log, assigning ids in one sort."""
    dimension_dfs = {
        d.table: draft[d.table].withColumnRenamed(d.id_column, "id") for d in DIMENSIONS
    }
    existing_df = union_labelled(dimension_dfs, "table")
    new_df = anti_join_null_safe(_extract_members(log, order), existing_df, _MEMBER_KEY)
    numbered_df = number_rows(new_df, ["table", *order], "place")
    offsets_df = (
        union_all(
            [numbered_df.select("table", "place"), existing_df.select("table", "id")]
        )
        .groupBy("table")
        .agg(F.expr("coalesce(max(id), 0) + 1 - min(place) AS shift"))
    )
    id_offsets = dict(offsets_df.filter("shift IS NOT NULL").collect())

    def append_members(dimension: Dimension) -> None:
        surrogate_key = (F.col("place") + id_offsets[dimension.table]).alias(
            dimension.id_column
        )
        members_df = numbered_df.filter(F.col("table") == dimension.table)
        draft.append(
            dimension.table,
            members_df.select(surrogate_key, *dimension.key, *dimension.attributes),
        )

    run_concurrently(
        draft.spark,
        *(partial(append_members, d) for d in DIMENSIONS if d.table in id_offsets),
    )


def _extract_members(log: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return each member's first occurrence per ``table``. Other dimensions' columns are null."""
    stack_args = (
        f"'{dimension.table}', {name}, string({attribute[0] if attribute else 'NULL'})"
        for dimension, (name, *attribute) in _SOURCE_COLUMNS.items()
    )
    stack_expr = f"stack({len(_SOURCE_COLUMNS)}, {', '.join(stack_args)}) AS (table, value_0, value_1)"
    unpivoted_df = with_sort_key(
        log.select(*ATTEMPT_COLUMNS, *order), order
    ).selectExpr(stack_expr, "*")
    distinct_df = first_row_per_key(
        unpivoted_df, ["table", "value_0", "value_1"], (), order
    )
    column_exprs = (
        f"IF(table = '{dimension.table}', value_{i}, NULL) AS {name}"
        for dimension, names in _SOURCE_COLUMNS.items()
        for i, name in enumerate(names)
    )
    attributes = [name for dimension in DIMENSIONS for name in dimension.attributes]
    return (
        with_location(
            with_calendar(distinct_df.selectExpr("table", *column_exprs, *order))
        )
        .withColumnRenamed("success", "connection")
        .groupBy(sort_prefix_hash(*_MEMBER_KEY), *_MEMBER_KEY)
        .agg(F.min(F.struct(*order, *attributes)).alias("first"))
        .select(*_MEMBER_KEY, "first.*")
    )


def update_dimension(
    warehouse: Warehouse,
    table: str,
    incoming_df: DataFrame,
    id_column: str = "id",
    match: Literal["row", "value"] = "row",
    order: str | None = None,
) -> DataFrame:
    """Append new rows to a dimension with surrogate keys, and return the full table.

    With ``match="row"``, a row is new unless it equals an existing row, and new rows are
    deduplicated. With ``match="value"``, a row is new only if none of its values appear in the
    table, and duplicates are kept. Ids follow the ``order`` column of ``incoming_df`` if given,
    and the rows' values otherwise.
    """
    with warehouse.draft() as draft:
        existing_df = draft[table]
        columns = [
            name for name in incoming_df.columns if name not in (id_column, order)
        ]
        new_df = _select_new_rows(
            incoming_df, existing_df.drop(id_column), columns, match, order
        )
        numbered_df = assign_surrogate_keys(
            new_df, existing_df, id_column, [order] if order else columns
        )
        draft.append(table, numbered_df.select(id_column, *columns))
    return warehouse.current()[table]


def update_dimension_by_key(
    warehouse: Warehouse,
    table: str,
    incoming_df: DataFrame,
    id_column: str = "id",
    strict: bool = False,
) -> DataFrame:
    """Append rows with new ids to a dimension with source-assigned keys, and return the full table.

    Rows with an existing id are ignored. Primary key violations are written to
    ``<table>_quarantine`` with a reason, or fail the whole call if ``strict`` is set.
    """
    with warehouse.draft() as draft:
        new_df = find_new_rows_by_key(incoming_df, draft[table], id_column)
        rejected_df = new_df.filter("reason IS NOT NULL")
        if strict:
            require_no_violations({f"primary key of {table}": rejected_df})
        run_concurrently(
            draft.spark,
            lambda: draft.append(table, new_df.filter("reason IS NULL").drop("reason")),
            lambda: draft.append_unlisted(f"{table}_quarantine", rejected_df),
        )
    return warehouse.current()[table]


def update_database_dimension(
    database: Database,
    table: str,
    incoming_df: DataFrame,
    id_column: str = "id",
    match: Literal["row", "value"] = "row",
) -> DataFrame:
    """Like ``update_dimension``, but append atomically to a database table that generates its ids.

    Rows are compared in Spark, so string matching is exact regardless of the database's collation.
    """
    columns = [name for name in incoming_df.columns if name != id_column]
    existing_df = database.read(table, id_column).drop(id_column)
    database.append(
        table,
        _select_new_rows(incoming_df, existing_df, columns, match).select(*columns),
    )
    return database.read(table, id_column)


def update_database_dimension_by_key(
    database: Database, table: str, incoming_df: DataFrame, id_column: str = "id"
) -> tuple[DataFrame, DataFrame]:
    """Like ``update_dimension_by_key``, but for a database table.

    Returns the full table and the rejected rows.
    """
    new_df = materialize(
        find_new_rows_by_key(incoming_df, database.read(table, id_column), id_column)
    )
    database.append(table, new_df.filter("reason IS NULL").drop("reason"))
    return database.read(table, id_column), new_df.filter("reason IS NOT NULL")


def _select_new_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    columns: Sequence[str],
    match: str,
    order: str | None = None,
) -> DataFrame:
    if match == "row":
        return find_new_rows(incoming_df, existing_df, columns, order)
    if match == "value":
        return find_new_rows_by_value(incoming_df, existing_df, columns)
    raise ValueError(f"match must be 'row' or 'value', not {match!r}")

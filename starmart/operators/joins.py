"""Join helpers that avoid row fan-out and handle key skew on the left side.

Adaptive query execution (AQE) splits a skewed partition of a shuffle join, but only if both sides
come directly from a shuffle. A right side that was just grouped by the join key does not: the join
would reuse the aggregate's partitioning and leave the hot key in one task. Comparing with ``<=>``
gives the join its own partitioning, so these joins use it and first filter null keys from the right
side where nulls must not match.

AQE detects skew by size in bytes, so it can miss repetitive rows that compress well. Where a hot
key is expected, ``join_skew_aware`` counts rows and salts the key explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.columns import quoted
from starmart.session import estimate_size_bytes, get_shuffle_partitions, get_sql_conf

MAX_BROADCAST_ROWS = 1_000_000

# Number of hash slots for counting keys. Bounds what hot-key detection collects to the driver.
_KEY_SLOTS = 1 << 14


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping the key columns of ``left``."""
    key_aliases = {name: f"_key_{position}" for position, name in enumerate(on)}
    condition = " AND ".join(
        f"{quoted(name)} <=> {alias}" for name, alias in key_aliases.items()
    )
    aliased_right = right.toDF(*(key_aliases.get(name, name) for name in right.columns))
    return left.join(aliased_right, F.expr(condition), how).drop(*key_aliases.values())


def lookup(
    df: DataFrame, lookup_table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``lookup_table`` (one row per key). Null keys never match."""
    return join_null_safe(df, lookup_table.filter(all_not_null(on)), on, how)


def join_skew_aware(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    row_count: int | None = None,
    spread_by: Sequence[str] = (),
    keep_share: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``left``.

    Salting is skipped if either side is small enough to broadcast, based on its estimated size or
    the ``row_count`` of ``right``. Otherwise the keys of ``left`` are counted first. Hot keys are
    salted by the ``spread_by`` columns, or by input partition if none are given, and their rows in
    ``right`` are replicated for each salt value. Null keys never match.

    With ``keep_share``, a salted join retains its salt column, ``_share``. Grouping by that column
    and the join key then avoids a second shuffle.
    """
    join_keys = list(on)
    if row_count is not None and row_count <= MAX_BROADCAST_ROWS:
        return left.join(F.broadcast(right), join_keys, how)
    threshold = get_sql_conf(left.sparkSession).autoBroadcastJoinThreshold()
    if (
        estimate_size_bytes(right) <= threshold
        or estimate_size_bytes(left) <= threshold
    ):
        return left.join(right, join_keys, how)
    cast_keys = ", ".join(
        f"CAST({quoted(name)} AS {left.schema[name].dataType.simpleString()})"
        for name in join_keys
    )
    slot_expr = f"xxhash64({cast_keys}) & {_KEY_SLOTS - 1}"
    split_counts = _hot_slot_split_counts(left, slot_expr)
    if not split_counts:
        return left.join(right, join_keys, how)
    num_salts = f"CASE {slot_expr} {' '.join(f'WHEN {s} THEN {n}' for s, n in split_counts.items())} ELSE 1 END"
    salt_source = F.hash(*spread_by) if spread_by else F.spark_partition_id()
    salted = left.withColumn("_share", F.pmod(salt_source, F.expr(num_salts)))
    replicated = right.withColumn(
        "_share", F.expr(f"explode(sequence(0, {num_salts} - 1))")
    )
    joined = salted.join(replicated, [*join_keys, "_share"], how)
    return joined if keep_share else joined.drop("_share")


def has_hot_key(df: DataFrame, key_exprs: Sequence[str]) -> Column:
    """Flag rows whose SQL ``key_exprs`` form a hot key. Hash collisions cause false positives."""
    slot_expr = f"xxhash64({', '.join(key_exprs)}) & {_KEY_SLOTS - 1}"
    hot_slots = list(_hot_slot_split_counts(df, slot_expr))
    return F.expr(slot_expr).isin(hot_slots) if hot_slots else F.lit(False)


def _hot_slot_split_counts(df: DataFrame, slot_expr: str) -> dict[int, int]:
    """Return the split count per hot slot, targeting at most a quarter of a task's rows each."""
    slot_counts = (
        df.groupBy(F.expr(slot_expr).alias("slot")).count().toArrow().to_pydict()
    )
    target_splits = min(4 * get_shuffle_partitions(df.sparkSession), _KEY_SLOTS // 4)
    max_split_rows = sum(slot_counts["count"]) // target_splits + 1
    sizes = zip(slot_counts["slot"], slot_counts["count"], strict=True)
    return {
        slot: -(-size // max_split_rows)
        for slot, size in sizes
        if size > max_split_rows
    }


def lookup_surrogate_key(
    df: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    id_column: str,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add the minimum ``id_column`` of the matching ``dimension`` rows, or null if none match.

    For unaggregated input, pass ``spread_by`` to use ``join_skew_aware``.
    """
    min_ids = dimension.groupBy(*on).agg(F.min(id_column).alias(id_column))
    if not spread_by:
        return lookup(df, min_ids, on)
    joined = join_skew_aware(df, min_ids, on, "left", spread_by=spread_by)
    return joined.select(*df.columns, id_column)


def semi_join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the ``left`` rows whose key exists in ``right``, using null-safe equality."""
    return join_null_safe(left, _distinct_keys(right, on), on, "left_semi")


def anti_join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the ``left`` rows whose key does not exist in ``right``, using null-safe equality."""
    return join_null_safe(left, _distinct_keys(right, on), on, "left_anti")


def all_not_null(columns: Sequence[str]) -> str:
    """Build a SQL predicate requiring all ``columns`` to be non-null."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``row_count`` is within the broadcast limit."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def _distinct_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    return df.selectExpr(*map(quoted, on)).distinct()

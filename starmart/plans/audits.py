"""Data quality checks for warehouse tables and incoming data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import any_exceeds_max_length
from starmart.operators.columns import union_all, union_labelled
from starmart.operators.constraints import (
    check_column_domains,
    check_foreign_keys,
    check_unique,
)
from starmart.operators.joins import join_null_safe, lookup, lookup_surrogate_key
from starmart.plans.staging import with_location
from starmart.schema import (
    ATTEMPT_COLUMNS,
    DEVICE,
    DIMENSIONS,
    FACT,
    FACT_ID,
    FACT_KEY,
    LOCATION,
    MEASURES,
)
from starmart.sources.scratch import checkpoint, materialize
from starmart.sources.tables import Tables


def find_duplicate_keys(
    fact_df: DataFrame, location_feed_df: DataFrame, device_feed_df: DataFrame
) -> DataFrame:
    """Return key constraint violations as ``check_name``, ``key_1`` to ``key_4``, ``row_count``."""
    checks = {
        "fact_key": check_unique(fact_df, FACT_KEY),
        "location_key": check_unique(location_feed_df, LOCATION.key),
        "device_key": check_unique(device_feed_df, DEVICE.key),
        "device_pk": check_unique(device_feed_df, [DEVICE.id_column], primary=True),
    }
    return union_all(
        violations_df.selectExpr(
            f"'{name}' AS check_name",
            *(
                f"string({column}) AS key_{n}"
                for n, column in enumerate(violations_df.columns[:-1], 1)
            ),
            "row_count",
        )
        for name, violations_df in checks.items()
    )


def find_unresolved_ids(tables: Tables, batches_df: DataFrame) -> DataFrame:
    """Find null and orphaned foreign keys in the fact table and incoming usage batches."""
    dimension_dfs = {
        dimension.id_column: tables[dimension.table] for dimension in DIMENSIONS
    }

    def find_violations(table_name: str, df: DataFrame, id_column: str) -> DataFrame:
        labelled_df = df.withColumns(
            {"table_name": F.lit(table_name), "row_id": F.col(id_column)}
        )
        return check_foreign_keys(labelled_df, dimension_dfs, ["table_name", "row_id"])

    batch_violations_df = find_violations("usage_batches", batches_df, "seq").distinct()
    return find_violations(FACT, tables[FACT], FACT_ID).unionByName(batch_violations_df)


def find_oversized_values(log_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Find log strings and incoming counts that do not fit the warehouse's column types."""
    text_columns = ["platform", "device_type", "os"]
    candidates_df = with_location(
        log_df.filter(any_exceeds_max_length("locality", *text_columns))
    )
    violations = {
        "connection_log": check_column_domains(
            candidates_df, ["seq"], [*text_columns, *LOCATION.key]
        ),
        "usage_batches": check_column_domains(
            batches_df, ["seq"], counts=MEASURES
        ).distinct(),
    }
    return union_labelled(violations, "table_name")


def find_unused_members(tables: Tables) -> DataFrame:
    """Return ``table_name`` and ``member_id`` of each dimension member that no fact references."""
    fact_df = tables[FACT]
    return union_all(
        tables[d.table]
        .join(fact_df.select(d.id_column).distinct(), d.id_column, "left_anti")
        .selectExpr(f"'{d.table}' AS table_name", f"{d.id_column} AS member_id")
        for d in DIMENSIONS
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column as a string: null, empty and distinct counts, max length and mode."""
    strings_df = df.select(*(F.col(name).cast("string") for name in df.columns))
    counts_df = (
        strings_df.unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Seed a null count of zero so that each column gets a row even if the table is empty.
    zero_counts_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("count")
    )
    return (
        union_all([counts_df, zero_counts_df])
        .groupBy("column_name")
        .agg(
            F.expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            F.expr("sum(IF(value = '', count, 0)) AS empty_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("max(length(value)) AS max_length"),
            F.expr("min_by(value, struct(value IS NULL, -count, value)) AS top_value"),
            F.expr("max(IF(value IS NULL, 0, count)) AS top_count"),
        )
    )


def attempt_hash() -> Column:
    """Return a 64-bit hash of an attempt, including null flags because xxhash64 skips nulls."""
    null_flags = ", ".join(f"{name} IS NULL" for name in ATTEMPT_COLUMNS)
    return F.expr(f"xxhash64({', '.join(ATTEMPT_COLUMNS)}, {null_flags})")


def find_duplicate_files(
    log_df: DataFrame, row_hash: Column | None = None
) -> DataFrame:
    """Find files with the same multiset of attempts as an earlier file, ``original_file_id``.

    Candidates are grouped by a sum of row hashes, which avoids shuffling the rows. Each is then
    compared row by row with the first file in its group. Any that differ are compared again among
    themselves, so the result is exact even if ``row_hash`` has collisions.
    """
    decimal_hash = (attempt_hash() if row_hash is None else row_hash).cast(
        "decimal(20, 0)"
    )
    pending_df = checkpoint(
        log_df.groupBy("file_id").agg(
            F.expr("count(*) AS row_count"), F.sum(decimal_hash).alias("digest")
        )
    )
    duplicate_dfs = []
    while True:
        originals_df = pending_df.withColumnRenamed("file_id", "original_file_id")
        paired_df = lookup_surrogate_key(
            pending_df, originals_df, ["row_count", "digest"], "original_file_id"
        )
        candidates_df = materialize(paired_df.filter("file_id != original_file_id"))
        false_positives_df = checkpoint(_find_false_duplicates(log_df, candidates_df))
        duplicate_dfs.append(
            candidates_df.join(false_positives_df, "file_id", "left_anti")
        )
        if false_positives_df.isEmpty():
            return union_all(duplicate_dfs).select(
                "file_id", "original_file_id", "row_count"
            )
        pending_df = candidates_df.join(false_positives_df, "file_id").drop(
            "original_file_id"
        )


def _find_false_duplicates(log_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return the ids of candidate files that differ from their original.

    Both files have the same row count, so an anti join in one direction is sufficient.
    """
    files_df = candidates_df.selectExpr(
        "explode(array(file_id, original_file_id)) AS file_id", "original_file_id"
    ).distinct()
    counts_df = (
        lookup(log_df, files_df, ["file_id"], "inner")
        .groupBy("file_id", "original_file_id", *ATTEMPT_COLUMNS)
        .count()
    )
    originals_df = counts_df.filter("file_id = original_file_id").drop("file_id")
    copies_df = counts_df.filter("file_id != original_file_id")
    unmatched_df = join_null_safe(
        copies_df, originals_df, originals_df.columns, "left_anti"
    )
    return unmatched_df.select("file_id").distinct()

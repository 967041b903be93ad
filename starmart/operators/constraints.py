"""Queries that return database constraint violations, since Parquet enforces no constraints."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.columns import quoted, union_labelled
from starmart.operators.joins import all_not_null
from starmart.schema import MAX_COUNT, MAX_TEXT_LENGTH, MIN_COUNT

_MAX_VIOLATION_EXAMPLES = 5


class ConstraintViolation(ValueError):
    """Raised when rows about to be published violate a constraint."""


def reasons(conditions: Mapping[str, str]) -> Column:
    """Build a ``reasons`` array column with the names of the SQL ``conditions`` that are true."""
    reason_exprs = (
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return F.expr(f"array_compact(array({', '.join(reason_exprs)})) AS reasons")


def check_unique(
    df: DataFrame, key_cols: Sequence[str], primary: bool = False
) -> DataFrame:
    """Return duplicate keys with their ``row_count``.

    A key containing a null is exempt from a unique constraint but always violates a ``primary``
    key constraint.
    """
    key_counts = df.groupBy(*key_cols).agg(F.expr("count(*) AS row_count"))
    if primary:
        return key_counts.filter(f"row_count > 1 OR NOT ({all_not_null(key_cols)})")
    return key_counts.filter(f"row_count > 1 AND {all_not_null(key_cols)}")


def check_all_unique(
    key_tables: Mapping[str, DataFrame], primary: Collection[str] = ()
) -> DataFrame:
    """Apply the ``check_unique`` rules to several named, key-only tables in one aggregation."""
    aligned_keys = {
        name: (
            df if name in primary else df.filter(all_not_null(df.columns))
        ).selectExpr(
            *(
                f"{quoted(column)} AS {quoted(f'key_{n}_{dtype}')}"
                for n, (column, dtype) in enumerate(df.dtypes, 1)
            ),
            f"{all_not_null(df.columns)} AS filled",
        )
        for name, df in key_tables.items()
    }
    all_keys = union_labelled(aligned_keys, "key_of")
    key_counts = all_keys.groupBy(*all_keys.columns).agg(
        F.expr("count(*) AS row_count")
    )
    return key_counts.filter("row_count > 1 OR NOT filled").drop("filled")


def flag_foreign_key_violations(
    df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``<id>_problem`` for each ID column in ``dimensions``: "null_id", "orphan" or null."""
    for id_column, dimension in dimensions.items():
        name = quoted(id_column)
        dimension_keys = dimension.selectExpr(f"{name} AS _member")
        problem = f"CASE WHEN {name} IS NULL THEN 'null_id' WHEN _member IS NULL THEN 'orphan' END"
        df = (
            df.join(dimension_keys, F.expr(f"{name} = _member"), "left")
            .withColumn(f"{id_column}_problem", F.expr(problem))
            .drop("_member")
        )
    return df


def check_foreign_keys(
    df: DataFrame, dimensions: Mapping[str, DataFrame], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one row per null or orphaned foreign key.

    The output has ``passthrough_cols``, ``id_column``, ``id_value`` and ``problem``.
    ``dimensions`` maps each ID column to the table that has it as its primary key.
    """
    problem_cols = {name: quoted(f"{name}_problem") for name in dimensions}
    violation_structs = [
        F.struct(
            F.lit(name).alias("id_column"),
            F.expr(f"{quoted(name)} AS id_value"),
            F.expr(f"{problem} AS problem"),
        )
        for name, problem in problem_cols.items()
    ]
    return (
        flag_foreign_key_violations(df, dimensions)
        .filter(f"coalesce({', '.join(problem_cols.values())}) IS NOT NULL")
        .select(*passthrough_cols, F.inline(F.array(*violation_structs)))
        .filter("problem IS NOT NULL")
    )


def check_column_domains(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    text_cols: Sequence[str] = (),
    counts: Sequence[str] = (),
) -> DataFrame:
    """Return one row per value that violates its column's length or range limit.

    The output has ``passthrough_cols``, ``column_name``, ``problem`` and ``measured``. Text columns
    report "too_long" with the character count; count columns report "out_of_range" with the value.
    """
    rules = [
        (n, "too_long", f"length({quoted(n)})", 0, MAX_TEXT_LENGTH) for n in text_cols
    ]
    rules += [(n, "out_of_range", quoted(n), MIN_COUNT, MAX_COUNT) for n in counts]
    conditions, violation_structs = [], []
    for name, problem, value_expr, min_value, max_value in rules:
        conditions.append(f"({value_expr} < {min_value} OR {value_expr} > {max_value})")
        violation_structs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.expr(f"IF({conditions[-1]}, '{problem}', NULL) AS problem"),
                F.expr(f"bigint({value_expr}) AS measured"),
            )
        )
    violations = df.filter(" OR ".join(conditions))
    return violations.select(
        *passthrough_cols, F.inline(F.array(*violation_structs))
    ).filter("problem IS NOT NULL")


def require_no_violations(checks: Mapping[str, DataFrame]) -> None:
    """Run all named checks as one query and raise ``ConstraintViolation`` if any returns rows."""
    serialized = {
        name: df.selectExpr("to_json(struct(*)) AS offender")
        for name, df in checks.items()
    }
    violations = union_labelled(serialized, "check")
    # Without the sort, take() would scan successively more partitions looking for violations.
    if examples := violations.orderBy("check").take(_MAX_VIOLATION_EXAMPLES):
        raise ConstraintViolation(
            "; ".join(f"{check}: {row}" for check, row in examples)
        )

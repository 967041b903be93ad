from __future__ import annotations

import csv
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.schema import SCHEMAS, STAR_TABLES
from starmart.sources.csv_logs import HEADERS


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from ``rows``; ``schema`` is a StructType, DDL or an input table name."""
    if isinstance(schema, str):
        schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_attempt(**overrides) -> tuple:
    """Build a connection log row without ``seq``, defaulting to a successful attempt."""
    defaults = {
        "file_id": 1,
        "received_at": datetime(2024, 1, 5, 12),
        "event_date": "2024-01-05",
        "locality": "Alba, Norte",
        "platform": "Uno",
        "success": 1,
        "device_type": "TV-A",
        "os": "OS-1",
    }
    assert overrides.keys() <= defaults.keys()
    return tuple((defaults | overrides).values())


def make_log(
    spark: SparkSession, attempts: Iterable[tuple], first_seq: int = 1
) -> DataFrame:
    return make_df(
        spark,
        [(seq, *row) for seq, row in enumerate(attempts, first_seq)],
        "connection_log",
    )


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count each row's occurrences, for comparisons that ignore order and floating-point noise."""
    local_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in local_rows)


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def star_contents(tables) -> dict[str, Counter]:
    return {
        name: row_multiset(tables[name].select(*SCHEMAS[name].names))
        for name in STAR_TABLES
    }


def query_duckdb(data_dir: str, sql: str):
    """Return the DuckDB relation for ``sql`` over the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(sql)


def fetch_duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    return query_duckdb(data_dir, sql).fetchall()


def write_csv(
    path: Path, rows: Iterable[tuple], header: Iterable[str] = HEADERS.values()
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_plans(
    monkeypatch,
    on_plan: Callable[[str], None],
    predicate: Callable[[DataFrame], bool] = lambda _: True,
) -> None:
    """Pass ``on_plan`` the physical plan of each write or checkpoint matching ``predicate``."""

    def patch_action(cls: type, method_name: str) -> None:
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            df = self._df if cls is DataFrameWriter else self
            if predicate(df):
                on_plan(df._jdf.queryExecution().sparkPlan().toString())
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    patch_action(ClassicDataFrame, "checkpoint")
    for method_name in ("parquet", "csv", "text", "jdbc"):
        patch_action(DataFrameWriter, method_name)


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    return tuple(value) if isinstance(value, list) else value

"""Named input tables for jobs."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.schema import SCHEMAS


class Tables(Protocol):
    """Table lookup by name, such as a dict, a ``ParquetFolder`` or a warehouse release."""

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetFolder:
    """A folder that stores each table as a file or directory named ``<name>.parquet``."""

    spark: SparkSession
    location: str

    def path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(self.path(name))


@dataclass(frozen=True)
class LogFiles:
    """Incoming connection logs, ready to load.

    ``rows`` holds ``file_id``, the six attempt columns and the ``order`` columns, which define
    first-seen order. File-based sources also list every file, read or not, in ``files``:
    ``file_id``, ``file_name``, the ``numbers`` parsed from that name, and rejection ``reasons``,
    which are empty unless the file is malformed.
    """

    rows: DataFrame
    order: tuple[str, ...] = ("seq",)
    files: DataFrame | None = None


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.sql("SELECT 1 WHERE false").to(schema)

"""Input table readers, and scratch warehouses for queries that write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.schema import STAR_TABLES
from starmart.sources.scratch import create_scratch_folder
from starmart.sources.tables import ParquetFolder
from starmart.sources.warehouse import Warehouse


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return ParquetFolder(spark, data_dir)[table]


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the connection log."""
    return read(spark, data_dir, "connection_log")


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty scratch warehouse that exists for the lifetime of the application."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse").location)


def create_working_copy(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = STAR_TABLES
) -> Warehouse:
    """Create a scratch warehouse as a shallow clone of ``tables``, without copying their files."""
    warehouse = create_empty_warehouse(spark)
    with warehouse.draft() as draft:
        draft.adopt(ParquetFolder(spark, data_dir), tables)
    return warehouse

"""A star-schema warehouse for connection logs, built on native Spark operators."""

from starmart.plans.backlog import load_backlog
from starmart.plans.dimensions import (
    update_database_dimension,
    update_database_dimension_by_key,
    update_dimension,
    update_dimension_by_key,
)
from starmart.plans.load import LoadOptions, load_log, run_etl
from starmart.session import build_session
from starmart.sources.csv_logs import CsvFormat, read_csv_logs
from starmart.sources.database import Database
from starmart.sources.tables import LogFiles, ParquetFolder
from starmart.sources.warehouse import Warehouse

__all__ = [
    "CsvFormat",
    "Database",
    "LoadOptions",
    "LogFiles",
    "ParquetFolder",
    "Warehouse",
    "build_session",
    "load_backlog",
    "load_log",
    "read_csv_logs",
    "run_etl",
    "update_database_dimension",
    "update_database_dimension_by_key",
    "update_dimension",
    "update_dimension_by_key",
]

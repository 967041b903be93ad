"""All jobs and reports, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is read-only and contains the input tables as ``<name>.parquet``. Jobs that write use
an isolated warehouse in the shared scratch folder. Where a result can be expressed in SQL, the
``<NAME>_SQL`` constant next to the function holds the DuckDB reference query used by the tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.queries import (
    audits,
    dimensions,
    estimates,
    facts,
    loads,
    models,
    reconciliation,
    repairs,
    reports,
    staging,
    streams,
    trends,
)

_MODULES = (
    loads,
    staging,
    dimensions,
    facts,
    reports,
    trends,
    audits,
    reconciliation,
    repairs,
    estimates,
    models,
    streams,
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

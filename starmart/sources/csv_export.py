"""Versioned CSV exports that round-trip losslessly.

The library never deletes anything under a caller-supplied folder. Instead, each export is written
to a new numbered subfolder (``export-0000000001`` and so on). The current export is the last one by
name that contains a ``_SUCCESS`` marker. Readers that follow this convention never see a partial
export or a mix of versions.
"""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.sources.files import Folder

# Escape quotes by doubling and preserve whitespace. Null is an empty field; an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_PREFIX = "export-"
_EXPORT_GLOB = _PREFIX + "[0-9]" * 10
_SUCCESS_MARKER = "_SUCCESS"


def write_export(
    df: DataFrame, folder: str, headers: Mapping[str, str] | None = None
) -> str:
    """Write ``df`` as the current export in ``folder`` and return its path.

    Each file has a header row. ``headers`` optionally maps column names to header names.
    """
    export_root = Folder(df.sparkSession, folder)
    latest_version = max(
        (int(name.removeprefix(_PREFIX)) for name in export_root.glob(_EXPORT_GLOB)),
        default=0,
    )
    name = f"{_PREFIX}{latest_version + 1:010d}"
    df.withColumnsRenamed(dict(headers or {})).write.csv(
        export_root / name, **_CSV_OPTIONS
    )
    if not export_root.exists(f"{name}/{_SUCCESS_MARKER}"):
        export_root.write_new_text(f"{name}/{_SUCCESS_MARKER}", "")
    return export_root / name


def get_current_export_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest completed export in ``folder``."""
    export_root = Folder(spark, folder)
    if not (success_markers := export_root.glob(f"{_EXPORT_GLOB}/{_SUCCESS_MARKER}")):
        raise FileNotFoundError(f"there is no export in {folder}")
    return export_root / success_markers[-1].removesuffix(f"/{_SUCCESS_MARKER}")


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the current export in ``folder``, matching columns to ``schema`` by position."""
    # Spark reads an empty field as nullValue. Use a unique sentinel, since the default would
    # also turn "" into null.
    return spark.read.csv(
        get_current_export_path(spark, folder),
        schema,
        nullValue=uuid4().hex,
        multiLine=True,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )

"""Event date parsing and date part extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly year-month-day, with optional zero padding for month and day. Year 0 is rejected.
DATE_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?\z"


def parse_date(text_col: str) -> Column:
    """Parse ``text_col`` as a yyyy-M-d date, returning null if invalid.

    The cast validates the calendar date, but alone it would accept ``2024-07`` or a trailing time.
    """
    return F.expr(
        f"IF({text_col} RLIKE r'{DATE_PATTERN}', try_cast({text_col} AS DATE), NULL)"
    )


def extract_date_parts(date_col: str) -> dict[str, Column]:
    """Extract ``day`` of month, ``month``, ``year`` and calendar ``quarter`` from ``date_col``."""
    return {
        part: F.expr(f"{part}({date_col})")
        for part in ("day", "month", "year", "quarter")
    }

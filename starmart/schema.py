"""Table schemas, keys and value limits for the connection warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Column limits in a relational copy of the warehouse: VARCHAR(255) strings and 32-bit counts.
MAX_TEXT_LENGTH = 255
MIN_COUNT, MAX_COUNT = -(2**31), 2**31 - 1

FACT = "fact_usage"
FACT_ID = "usage_id"
FACT_KEY = ("time_id", "location_id", "platform_id", "device_id")
MEASURES = ("successes", "failures")
STATUS_VIEW = "platform_status"
LOCATION_ARRIVALS = "location_arrivals"

# Grain of the fact table. Year is not included, so each quarter is aggregated across years.
GRAIN = ("device_type", "city", "province", "quarter", "platform")

# Columns reported by a TV for each connection attempt.
ATTEMPT_COLUMNS = ("event_date", "locality", "platform", "success", "device_type", "os")

# Attempts that share this key are treated as retries by the same viewer.
VIEWER_KEY = ("locality", "device_type", "platform")


@dataclass(frozen=True)
class Dimension:
    """An insert-only dimension table (SCD Type 0).

    ``key`` is the natural key, ``attributes`` are taken from the first row seen for each key, and
    ``lookup`` lists the join columns used to resolve a fact's foreign key.
    """

    table: str
    id_column: str
    key: tuple[str, ...]
    attributes: tuple[str, ...]
    lookup: tuple[str, ...]


TIME = Dimension(
    "dim_time", "time_id", ("day", "month", "year"), ("quarter",), ("quarter",)
)
LOCATION = Dimension(
    "dim_location", "location_id", ("city", "province"), (), ("city", "province")
)
PLATFORM = Dimension(
    "dim_platform", "platform_id", ("platform",), ("connection",), ("platform",)
)
DEVICE = Dimension(
    "dim_device", "device_id", ("device_type",), ("os",), ("device_type",)
)
DIMENSIONS = (TIME, LOCATION, PLATFORM, DEVICE)

# Dimensions come first so that copying tables in this order preserves referential integrity.
STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS), FACT)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_BIGINT = LongType()
_INT = IntegerType()
_TEXT = StringType()
_FACT_COLUMN_TYPES = dict.fromkeys((*FACT_KEY, *MEASURES), _BIGINT)

SCHEMAS = {
    "dim_time": _build_schema(
        time_id=_BIGINT, day=_INT, month=_INT, year=_INT, quarter=_INT
    ),
    "dim_location": _build_schema(location_id=_BIGINT, city=_TEXT, province=_TEXT),
    "dim_platform": _build_schema(
        platform_id=_BIGINT, platform=_TEXT, connection=_TEXT
    ),
    "dim_device": _build_schema(device_id=_BIGINT, device_type=_TEXT, os=_TEXT),
    "fact_usage": _build_schema(usage_id=_BIGINT, **_FACT_COLUMN_TYPES),
    "connection_log": _build_schema(
        seq=_BIGINT,
        file_id=_BIGINT,
        received_at=TimestampNTZType(),
        event_date=_TEXT,
        locality=_TEXT,
        platform=_TEXT,
        success=_INT,
        device_type=_TEXT,
        os=_TEXT,
    ),
    "csv_lines": _build_schema(file_id=_BIGINT, line_no=_BIGINT, line=_TEXT),
    "usage_batches": _build_schema(seq=_BIGINT, batch_id=_BIGINT, **_FACT_COLUMN_TYPES),
    "location_feed": _build_schema(seq=_BIGINT, city=_TEXT, province=_TEXT),
    "device_feed": _build_schema(device_id=_BIGINT, device_type=_TEXT, os=_TEXT),
}
PRIMARY_KEYS = {name: SCHEMAS[name].names[0] for name in STAR_TABLES}

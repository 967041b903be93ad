"""Dimension loads and their individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import dimensions as steps
from starmart.operators import numbering
from starmart.plans import dimensions
from starmart.queries import shared_sql as sql
from starmart.queries.workspace import read, read_log, create_working_copy
from starmart.schema import DEVICE, LOCATION, PLATFORM, TIME, Dimension

_LAST_LOCATION_ID = "(SELECT coalesce(max(location_id), 0) FROM dim_location)"


def load_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new (city, province) pairs from the log and return the location dimension."""
    return _load_from_log(spark, data_dir, LOCATION)


LOAD_DIM_LOCATION_SQL = f"""
WITH {sql.LOG}, offered AS (
    SELECT * FROM parsed
    WHERE NOT bad_locality AND greatest(0, length(city), length(province)) <= 255
) {sql.extended_dimension_sql("dim_location", "location_id", "city, province", "offered")}
"""


def load_dim_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new platforms from the log with their first success flag and return the dimension."""
    return _load_from_log(spark, data_dir, PLATFORM)


LOAD_DIM_PLATFORM_SQL = f"""
WITH offered AS (SELECT * FROM connection_log WHERE greatest(0, length(platform)) <= 255)
{sql.extended_dimension_sql("dim_platform", "platform_id", "platform", "offered", "success::VARCHAR")}
"""


def load_dim_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new device types from the log with their first-seen OS and return the dimension."""
    return _load_from_log(spark, data_dir, DEVICE)


LOAD_DIM_DEVICE_SQL = f"""
WITH offered AS (
    SELECT * FROM connection_log WHERE greatest(0, length(device_type), length(os)) <= 255
) {sql.extended_dimension_sql("dim_device", "device_id", "device_type", "offered", "os")}
"""


def load_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new dates from the log with their quarter and return the time dimension."""
    return _load_from_log(spark, data_dir, TIME)


LOAD_DIM_TIME_SQL = f"""
WITH {sql.LOG}, offered AS (SELECT * FROM parsed WHERE NOT bad_date)
{sql.extended_dimension_sql("dim_time", "time_id", "day, month, year", "offered", "quarter")}
"""


def update_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert distinct new (city, province) pairs from the feed and return the dimension."""
    return _update_locations(spark, data_dir, "row")


UPDATE_DIMENSION_SQL = sql.extended_dimension_sql(
    "dim_location", "location_id", "city, province", "location_feed"
)


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the distinct (city, province) pairs that ``update_dimension`` would insert."""
    feed = read(spark, data_dir, "location_feed")
    dim_df = read(spark, data_dir, LOCATION.table)
    return steps.find_new_rows(feed, dim_df, LOCATION.key)


NEW_ROWS_SQL = """
SELECT city, province FROM location_feed EXCEPT SELECT city, province FROM dim_location
"""


def new_rows_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows where neither city nor province appears anywhere in the dimension."""
    feed = read(spark, data_dir, "location_feed")
    dim_df = read(spark, data_dir, LOCATION.table)
    return steps.find_new_rows_by_value(
        feed, dim_df.drop(LOCATION.id_column), LOCATION.key
    )


NEW_ROWS_BY_VALUE_SQL = """
WITH cells AS (SELECT unnest([city, province]) AS value FROM dim_location),
pool AS (SELECT value FROM cells WHERE value IS NOT NULL)
SELECT * FROM location_feed
WHERE city IS NOT NULL AND province IS NOT NULL
    AND city NOT IN (FROM pool) AND province NOT IN (FROM pool)
"""


def update_dimension_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert feed rows whose values are all new and return the location dimension."""
    return _update_locations(spark, data_dir, "value")


UPDATE_DIMENSION_BY_VALUE_SQL = f"""
SELECT * FROM dim_location
UNION ALL
SELECT {_LAST_LOCATION_ID} + row_number() OVER (ORDER BY seq), city, province
FROM ({NEW_ROWS_BY_VALUE_SQL})
"""


def update_dimension_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert feed rows with new source-assigned ids and return the device dimension."""
    warehouse = create_working_copy(spark, data_dir, [DEVICE.table])
    feed = read(spark, data_dir, "device_feed")
    return dimensions.update_dimension_by_key(
        warehouse, DEVICE.table, feed, DEVICE.id_column
    )


UPDATE_DIMENSION_BY_KEY_SQL = """
SELECT * FROM dim_device
UNION ALL
SELECT * FROM device_feed
WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM dim_device)
QUALIFY count(*) OVER (PARTITION BY device_id) = 1
"""


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the device dimension with all new device types from the raw log inserted."""
    dim_df = read(spark, data_dir, DEVICE.table)
    log = read_log(spark, data_dir)
    return steps.insert_if_absent(dim_df, log, DEVICE.key, DEVICE.id_column, ["seq"])


INSERT_IF_ABSENT_SQL = sql.extended_dimension_sql(
    "dim_device", "device_id", "device_type", "connection_log", "os"
)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign location feed rows consecutive ids after the current maximum, in source order."""
    feed = read(spark, data_dir, "location_feed")
    dim_df = read(spark, data_dir, LOCATION.table)
    return numbering.assign_surrogate_keys(feed, dim_df, LOCATION.id_column, ["seq"])


ASSIGN_SURROGATE_KEYS_SQL = f"""
SELECT *, {_LAST_LOCATION_ID} + row_number() OVER (ORDER BY seq) AS location_id FROM location_feed
"""


def _load_from_log(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = create_working_copy(spark, data_dir, [dimension.table])
    with warehouse.draft() as draft:
        dimensions.load_dimension(draft, dimension, read_log(spark, data_dir))
    return warehouse.current()[dimension.table]


def _update_locations(spark: SparkSession, data_dir: str, match: str) -> DataFrame:
    warehouse = create_working_copy(spark, data_dir, [LOCATION.table])
    feed = read(spark, data_dir, "location_feed")
    return dimensions.update_dimension(
        warehouse, LOCATION.table, feed, LOCATION.id_column, match, order="seq"
    )

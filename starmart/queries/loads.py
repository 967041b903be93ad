"""End-to-end loads, from logs to a published warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.sketches import quantile_boundaries
from starmart.plans import backlog, cumulative, load
from starmart.plans.reports import join_dimensions
from starmart.queries import shared_sql as sql
from starmart.queries.workspace import (
    create_empty_warehouse,
    read,
    read_log,
    create_working_copy,
)
from starmart.schema import FACT, FACT_ID, FACT_KEY, GRAIN, MEASURES
from starmart.sources.line_archive import restore_files
from starmart.sources.scratch import create_scratch_folder
from starmart.sources.tables import LogFiles
from starmart.sources.warehouse import Warehouse


def _loaded_tables_sql(predicate: str) -> str:
    """Build CTEs for the tables after loading ``accepted``; ``predicate`` filters existing rows."""

    def select_existing(table: str) -> str:
        return f"(SELECT * FROM {table} WHERE {predicate})"

    return f"""
times AS ({sql.extended_dimension_sql(select_existing("dim_time"), "time_id", "day, month, year", "accepted", "quarter")}),
locations AS ({sql.extended_dimension_sql(select_existing("dim_location"), "location_id", "city, province", "accepted")}),
platforms AS ({sql.extended_dimension_sql(select_existing("dim_platform"), "platform_id", "platform", "accepted", "NULL")}),
devices AS ({sql.extended_dimension_sql(select_existing("dim_device"), "device_id", "device_type", "accepted", "os")}),
keyed AS (
    SELECT * FROM (
        SELECT {sql.GRAIN_COLUMNS}, {sql.COUNTS} FROM accepted WHERE {sql.GRAIN_NOT_NULL}
        GROUP BY ALL HAVING successes > 0
    )
    LEFT JOIN (SELECT quarter, min(time_id) AS time_id FROM times GROUP BY ALL) USING (quarter)
    NATURAL JOIN (
        SELECT city, province, min(location_id) AS location_id FROM locations GROUP BY ALL
    )
    NATURAL JOIN (SELECT platform, min(platform_id) AS platform_id FROM platforms GROUP BY ALL)
    NATURAL JOIN (SELECT device_type, min(device_id) AS device_id FROM devices GROUP BY ALL)
), old_fact AS {select_existing("fact_usage")},
loaded_fact AS (
    SELECT usage_id, {sql.ID_COLUMNS}, coalesce(k.successes, f.successes) AS successes,
        coalesce(k.failures, f.failures) AS failures
    FROM old_fact f LEFT JOIN keyed k USING ({sql.ID_COLUMNS})
    UNION ALL
    SELECT (SELECT coalesce(max(usage_id), 0) FROM old_fact)
            + row_number() OVER (ORDER BY {sql.GRAIN_COLUMNS}),
        {sql.ID_COLUMNS}, successes, failures
    FROM keyed ANTI JOIN old_fact USING ({sql.ID_COLUMNS})
)"""


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived CSV logs into the existing warehouse and return the denormalized fact rows."""
    log_dir = create_scratch_folder(spark, "csv") / "logs"
    restore_files(read(spark, data_dir, "csv_lines"), log_dir)
    release = load.run_etl(
        spark, log_dir, create_working_copy(spark, data_dir).root.location
    )
    return join_dimensions(release[FACT], release, how="left").select(
        FACT_ID, *GRAIN, *MEASURES
    )


RUN_ETL_SQL = f"""
WITH {sql.CSV_LOG}, {_loaded_tables_sql("true")}
SELECT usage_id, {sql.GRAIN_COLUMNS}, successes, failures
FROM loaded_fact LEFT JOIN times USING (time_id) LEFT JOIN locations USING (location_id)
    LEFT JOIN platforms USING (platform_id) LEFT JOIN devices USING (device_id)
"""


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse from the full log and return its fact table."""
    return load.load_log(
        create_empty_warehouse(spark), LogFiles(read_log(spark, data_dir))
    )[FACT]


INITIAL_LOAD_SQL = (
    f"WITH {sql.LOG}, {_loaded_tables_sql('false')} SELECT * FROM loaded_fact"
)


def restart_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery from an interrupted load and return the fact table.

    The load is stopped after the dimension step, resumed, then rerun. Each run reopens the
    warehouse, so it sees only the state persisted by the previous run.
    """
    source = LogFiles(read_log(spark, data_dir))
    options = load.LoadOptions(name="connection_log")
    initial_release = create_working_copy(spark, data_dir).current()
    location = initial_release.warehouse.root.location
    load.prepare_dimensions(Warehouse(spark, location), source, options)
    if Warehouse(spark, location).current().tables != initial_release.tables:
        raise RuntimeError("readers can see a load that was stopped halfway")
    load.load_log(Warehouse(spark, location), source, options)
    rerun = load.load_log(Warehouse(spark, location), source, options)
    return rerun[FACT].select(FACT_ID, *FACT_KEY, *MEASURES)


RESTART_STOPPED_LOAD_SQL = (
    f"WITH {sql.LOG}, {_loaded_tables_sql('true')} SELECT * FROM loaded_fact"
)


def load_files_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each log file separately and return every group with its source file lineage."""
    source = LogFiles(read_log(spark, data_dir))
    groups = backlog.read_loaded_groups(
        backlog.load_backlog(create_empty_warehouse(spark), source)
    )
    lineage_exprs = [
        "first_file[0] AS first_file_id",
        "last_file[0] AS last_file_id",
        "loads",
    ]
    return groups.selectExpr(*GRAIN, *MEASURES, *lineage_exprs)


LOAD_FILES_IN_ORDER_SQL = f"""
WITH {sql.LOG}, writes AS (
    SELECT file_id, {sql.GRAIN_COLUMNS}, {sql.COUNTS} FROM accepted WHERE {sql.GRAIN_NOT_NULL}
    GROUP BY ALL HAVING successes > 0
)
SELECT {sql.GRAIN_COLUMNS},
    arg_max(successes, file_id) AS successes, arg_max(failures, file_id) AS failures,
    min(file_id) AS first_file_id, max(file_id) AS last_file_id, count(*) AS loads
FROM writes GROUP BY ALL
"""


def accumulate_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add log counts to the existing counts in two overlapping runs and return group totals."""
    warehouse = create_working_copy(spark, data_dir)
    log = read_log(spark, data_dir)
    cumulative.accumulate(warehouse, _filter_earlier_files(log))
    return cumulative.accumulate(warehouse, log)


ACCUMULATE_FACT_SQL = f"""
WITH {sql.LOG}
SELECT {sql.GRAIN_COLUMNS}, {sql.SUMS} FROM (
    SELECT {sql.GRAIN_COLUMNS}, {sql.COUNTS} FROM grouped WHERE success IN (0, 1) GROUP BY ALL
    UNION ALL
    SELECT {sql.GRAIN_COLUMNS}, coalesce(successes, 0), coalesce(failures, 0)
    FROM fact_usage {sql.JOIN_DIMENSIONS} WHERE {sql.GRAIN_NOT_NULL}
) GROUP BY ALL
"""


def build_daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table at daily grain in two incremental runs, earlier files first."""
    warehouse = create_empty_warehouse(spark)
    log = read_log(spark, data_dir)
    cumulative.load_daily_fact(warehouse, _filter_earlier_files(log))
    return cumulative.load_daily_fact(warehouse, log).select(
        *cumulative.DAILY_GRAIN, *MEASURES
    )


BUILD_DAILY_FACT_SQL = f"""
WITH {sql.LOG}
SELECT event_day, city, province, platform, device_type, {sql.COUNTS}
FROM grouped WHERE success IN (0, 1) GROUP BY ALL
"""


def _filter_earlier_files(log: DataFrame) -> DataFrame:
    """Keep rows up to the median file id. The second run gets the full log, these rows included."""
    median_file_id = min(quantile_boundaries(log, "file_id", 2), default=0)
    return log.filter(F.col("file_id") <= median_file_id)

"""Build fact batches from the log and apply keyed counts to the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.measures import SUCCEEDED
from starmart.operators import joins
from starmart.plans import facts, keyed_counts
from starmart.plans.staging import with_calendar
from starmart.queries import shared_sql as sql
from starmart.queries.workspace import read, read_log, create_working_copy
from starmart.schema import FACT, FACT_KEY, GRAIN, LOCATION, MEASURES, TIME
from starmart.sources.tables import ParquetFolder


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact batch of counts and existing dimension ids for log groups with a success."""
    return facts.build_fact(read_log(spark, data_dir), ParquetFolder(spark, data_dir))


BUILD_FACT_SQL = f"WITH {sql.LOG}, {sql.BATCH} SELECT *, {sql.STORED_IDS} FROM batch g"


def build_fact_keep_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact batch, including groups with no successes, flagged as ``failure_only``."""
    tables = ParquetFolder(spark, data_dir)
    batch = facts.build_fact(read_log(spark, data_dir), tables, keep_failure_only=True)
    return batch.selectExpr(
        *GRAIN, *MEASURES, "successes = 0 AS failure_only", *FACT_KEY
    )


BUILD_FACT_KEEP_FAILURES_SQL = f"""
WITH {sql.LOG}
SELECT *, successes = 0 AS failure_only, {sql.STORED_IDS}
FROM (SELECT {sql.GRAIN_COLUMNS}, {sql.COUNTS} FROM grouped WHERE success IN (0, 1) GROUP BY ALL) g
"""


def count_successes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful attempts per group."""
    return facts.count_outcomes_by_group(
        read_log(spark, data_dir).filter(SUCCEEDED)
    ).drop("failures")


COUNT_SUCCESSES_SQL = (
    f"WITH {sql.LOG}, {sql.BATCH} SELECT {sql.GRAIN_COLUMNS}, successes FROM batch"
)


def sum_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed attempts per group, returning 0 for groups with no failures."""
    return facts.count_outcomes_by_group(read_log(spark, data_dir)).drop("successes")


SUM_FAILURES_SQL = f"""
WITH {sql.LOG}
SELECT {sql.GRAIN_COLUMNS}, count(*) FILTER (success = 0) AS failures FROM grouped GROUP BY ALL
"""


def merge_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successes and failures for groups with a success, in one pass to avoid a join."""
    return facts.build_fact_groups(read_log(spark, data_dir))


MERGE_MEASURES_SQL = (
    f"SELECT * FROM ({COUNT_SUCCESSES_SQL}) NATURAL JOIN ({SUM_FAILURES_SQL})"
)


def lookup_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the four dimension surrogate keys for each attempt."""
    return facts.tag_attempts(read_log(spark, data_dir), ParquetFolder(spark, data_dir))


LOOKUP_DIMENSION_KEYS_SQL = f"""
WITH {sql.LOG}
SELECT seq, {sql.STORED_IDS}
FROM (SELECT * REPLACE (if(bad_locality, NULL, city) AS city) FROM parsed) g
"""


def lookup_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the surrogate key for each location feed row, returning null if unmatched."""
    feed = read(spark, data_dir, "location_feed")
    dim_df = read(spark, data_dir, LOCATION.table)
    return joins.lookup_surrogate_key(
        feed, dim_df, LOCATION.lookup, LOCATION.id_column, ["seq"]
    )


LOOKUP_KEY_SQL = """
SELECT seq, city, province, min(location_id) AS location_id
FROM location_feed LEFT JOIN dim_location USING (city, province) GROUP BY ALL
"""


def lookup_quarter_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attempt with its quarter and that quarter's canonical (lowest) time id."""
    quarters = with_calendar(read_log(spark, data_dir)).select("seq", "quarter")
    dim_df = read(spark, data_dir, TIME.table)
    return joins.lookup_surrogate_key(quarters, dim_df, TIME.lookup, TIME.id_column)


LOOKUP_QUARTER_KEY_SQL = f"""
WITH {sql.LOG}
SELECT seq, quarter, (SELECT min(time_id) FROM dim_time d WHERE d.quarter = g.quarter) AS time_id
FROM parsed g
"""


def upsert_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest incoming counts for each key and return the fact table."""
    with create_working_copy(spark, data_dir, [FACT]).draft() as draft:
        return keyed_counts.upsert_counts(draft, read(spark, data_dir, "usage_batches"))


UPSERT_FACT_SQL = f"""
WITH {sql.LATEST_COUNTS}, inserted AS (
    SELECT {sql.ID_COLUMNS}, successes, failures, first_seq FROM unmatched
    UNION
    SELECT {sql.ID_COLUMNS}, successes, failures, seq FROM usage_batches WHERE NOT ({sql.IDS_NOT_NULL})
)
SELECT * EXCLUDE (last_seq) FROM kept
UNION ALL
SELECT (SELECT coalesce(max(usage_id), 0) FROM fact_usage) + row_number() OVER (ORDER BY first_seq),
    * EXCLUDE (first_seq)
FROM inserted
"""


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every incoming row with a new surrogate key and return the fact table."""
    warehouse = create_working_copy(spark, data_dir, [FACT])
    with warehouse.draft() as draft:
        keyed_counts.append_counts(draft, read(spark, data_dir, "usage_batches"))
    return warehouse.current()[FACT]


TABLE_APPEND_SQL = f"""
SELECT * FROM fact_usage
UNION ALL
SELECT (SELECT coalesce(max(usage_id), 0) FROM fact_usage) + row_number() OVER (ORDER BY seq),
    {sql.ID_COLUMNS}, successes, failures
FROM usage_batches
"""


def load_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each incoming batch atomically and return the outcome per batch."""
    batches = read(spark, data_dir, "usage_batches")
    return keyed_counts.load_batches(create_working_copy(spark, data_dir), batches)


LOAD_BATCH_SQL = f"""
WITH incoming AS (
    SELECT *, {sql.IDS_NOT_NULL} AS keyed,
        row_number() OVER (PARTITION BY batch_id, {sql.ID_COLUMNS}) AS occurrence,
        time_id IS NOT NULL AND time_id NOT IN (SELECT time_id FROM dim_time)
            OR location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM dim_location)
            OR platform_id IS NOT NULL AND platform_id NOT IN (SELECT platform_id FROM dim_platform)
            OR device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM dim_device)
            AS orphan
    FROM (SELECT DISTINCT * FROM usage_batches)
), verdicts AS (
    SELECT batch_id, count(*) AS row_count,
        count(*) FILTER (keyed AND occurrence = 2) AS repeated_keys,
        count(*) FILTER (orphan) AS orphan_rows,
        count(*) FILTER (
            greatest(successes, failures) > 2147483647 OR least(successes, failures) < -2147483648
        ) AS overflow_rows,
        repeated_keys + orphan_rows + overflow_rows = 0 AS published
    FROM incoming GROUP BY batch_id
), inserts AS (
    SELECT batch_id FROM incoming ANTI JOIN fact_usage USING ({sql.ID_COLUMNS})
    WHERE batch_id IN (SELECT batch_id FROM verdicts WHERE published)
    QUALIFY NOT keyed OR batch_id = min(batch_id) OVER (PARTITION BY {sql.ID_COLUMNS})
)
SELECT *, (SELECT count(*) FROM inserts i WHERE i.batch_id = v.batch_id) AS inserted FROM verdicts v
"""


def fact_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upsert audit trail: each incoming row's change type and the counts it replaced."""
    tables = ParquetFolder(spark, data_dir)
    return keyed_counts.change_history(tables[FACT], tables["usage_batches"])


FACT_CHANGE_HISTORY_SQL = f"""
WITH stored AS (
    SELECT {sql.ID_COLUMNS}, last([successes, failures] ORDER BY usage_id) AS counts
    FROM fact_usage GROUP BY ALL
), linked AS (
    SELECT *, coalesce(lag([successes, failures]) OVER versions, counts) AS old,
        lead(seq) OVER versions AS replaced_by_seq
    FROM (SELECT DISTINCT * FROM usage_batches) LEFT JOIN stored USING ({sql.ID_COLUMNS})
    WINDOW versions AS (PARTITION BY {sql.ID_COLUMNS}, if({sql.IDS_NOT_NULL}, NULL, seq) ORDER BY seq)
)
SELECT seq, batch_id,
    CASE WHEN old IS NULL THEN 'insert'
         WHEN old IS NOT DISTINCT FROM [successes, failures] THEN 'same'
         ELSE 'update' END AS change_type,
    old[1] AS old_successes, old[2] AS old_failures, successes, failures, replaced_by_seq
FROM linked
"""

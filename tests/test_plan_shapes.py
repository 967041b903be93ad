"""Test the physical plan properties that jobs need to scale to large, skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from starmart.operators import joins
from starmart.plans.dimensions import load_dimension
from starmart.plans.facts import build_fact, build_keyed_batch
from starmart.plans.reports import platform_status
from starmart.queries import catalog
from starmart.queries.workspace import read, read_log, create_working_copy
from starmart.schema import DEVICE, PLATFORM, SCHEMAS
from starmart.sources.tables import ParquetFolder
from tests.helpers import row_multiset, executed_plan, capture_plans


@pytest.fixture
def skewed(spark, configure):
    """Disable auto-broadcast, lower skew thresholds, and return rows where a third share a key."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
        }
    )
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_regular_join(spark, skewed, how):
    left_df = skewed.filter("id < 3000").withColumn("key", F.expr("nullif(key, 7)"))
    right_df = spark.range(600).selectExpr(
        "int(nullif(id % 500, 8)) AS key", "id AS member"
    )
    assert row_multiset(
        joins.join_skew_aware(left_df, right_df, ["key"], how)
    ) == row_multiset(left_df.join(right_df, "key", how))


@pytest.fixture(scope="module")
def hot_location_dir(spark, sample_dir, tmp_path_factory):
    """Create sample tables with a third of the fact, batch and log rows in one location."""
    output_dir = tmp_path_factory.mktemp("hot")
    hot_location = read(spark, sample_dir, "dim_location").dropna().first()
    hot_keys = {
        "location_id": hot_location.location_id,
        "locality": f"{hot_location.city}, {hot_location.province}",
    }
    for table_name in SCHEMAS:
        path = output_dir / f"{table_name}.parquet"
        if table_name not in ("fact_usage", "usage_batches", "connection_log"):
            path.symlink_to(f"{sample_dir}/{table_name}.parquet")
            continue
        df = read(spark, sample_dir, table_name)
        (column,) = hot_keys.keys() & set(df.columns)
        skewed_key = F.when(F.hash(df.columns[0]) % 3 == 0, hot_keys[column]).otherwise(
            df[column]
        )
        df.withColumn(column, skewed_key).write.parquet(str(path))
    return str(output_dir)


@pytest.mark.parametrize(
    "name", ["platform_status", "refresh_platform_status", "lookup_dimension_keys"]
)
def test_hot_location_is_spread_across_partitions_without_aqe(
    spark, hot_location_dir, configure, monkeypatch, name
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    original_join = DataFrame.join
    partition_sizes = []

    def join_and_record_sizes(left_df, right_df, on=None, how=None):
        if {"location_id", "city"} <= set(right_df.columns):
            # Reproduce Spark's hash partitioning for a shuffle join with eight partitions.
            partition_counts = (
                left_df.groupBy(F.pmod(F.hash(*on), F.lit(8))).count().collect()
            )
            partition_sizes.append([row["count"] for row in partition_counts])
        return original_join(left_df, right_df, on, how)

    monkeypatch.setattr(DataFrame, "join", join_and_record_sizes)
    catalog()[name](spark, hot_location_dir)
    assert partition_sizes and all(
        max(sizes) < 2 * sum(sizes) / 8 for sizes in partition_sizes
    )


@pytest.mark.parametrize(
    ("name", "most_scans"),
    [
        ("reconcile_by_cause", {"event_date#": 1}),
        ("initial_load", {"event_date#": 3}),
        ("run_etl", {"value#": 1, "fields#": 3}),
    ],
)
def test_log_has_no_redundant_scans(spark, small_dir, monkeypatch, name, most_scans):
    plans = []
    capture_plans(monkeypatch, plans.append)
    plans.append(executed_plan(catalog()[name](spark, small_dir)))
    scans = re.findall(r"FileScan \w+ \[(.*?)\]", "".join(plans))
    for column, scan_limit in most_scans.items():
        assert 1 <= sum(column in scan for scan in scans) <= scan_limit


def test_broadcast_is_skipped_above_row_limit(spark, skewed):
    lookup_df = spark.range(5).toDF("key")
    under_limit_df, over_limit_df = (
        joins.broadcast_if_small(lookup_df, n)
        for n in (5, joins.MAX_BROADCAST_ROWS + 1)
    )
    assert "BroadcastHashJoin" in executed_plan(skewed.join(under_limit_df, "key"))
    assert "BroadcastHashJoin" not in executed_plan(skewed.join(over_limit_df, "key"))


def test_fact_batch_uses_one_pruned_scan_and_one_shuffle(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(catalog()["merge_measures"](spark, small_dir))

    assert plan.count("Exchange hashpartitioning") == plan.count("RLIKE") == 1
    before_shuffle = plan[plan.index("Exchange") :]
    assert "partial_count" in before_shuffle and "city" not in before_shuffle
    assert "instr" not in before_shuffle
    assert "In(success, [0,1])" in plan
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "event_date",
        "locality",
        "platform",
        "success",
        "device_type",
    ]


def test_daily_failure_rate_parses_dates_after_aggregation(spark, small_dir):
    plan = executed_plan(catalog()["daily_failure_rate"](spark, small_dir))
    before_shuffle = plan[plan.rindex("Exchange") :]
    assert "partial_count" in before_shuffle and "RLIKE" not in before_shuffle


def test_top_platforms_applies_limit_before_ranking(spark, small_dir):
    plan = executed_plan(catalog()["top_platforms"](spark, small_dir))
    assert plan.index("Window") < plan.index("TakeOrderedAndProject")


def test_load_aggregates_and_joins_on_surrogate_keys(spark, small_dir, monkeypatch):
    plans = []
    capture_plans(monkeypatch, plans.append)
    catalog()["restart_stopped_load"](spark, small_dir)

    grouping_keys = re.findall(r"keys=\[([^\]]*locality#[^\]]*)\]", "".join(plans))
    assert grouping_keys and not [
        keys for keys in grouping_keys if "device_type#" in keys
    ]
    anti_join_plans = [
        plan for plan in plans if re.search(r"location_id#.*LeftAnti", plan)
    ]
    assert anti_join_plans and not [plan for plan in anti_join_plans if "city#" in plan]


def test_keyed_batch_resolves_ids_without_intermediate_table(
    spark, awkward_dir, monkeypatch
):
    log_df = read_log(spark, awkward_dir)
    draft = create_working_copy(spark, awkward_dir).draft()
    for dimension in (PLATFORM, DEVICE):
        load_dimension(draft, dimension, log_df)
    plans = []
    capture_plans(monkeypatch, plans.append)
    batch_df = build_keyed_batch(log_df, draft, ["seq"])

    assert len(plans) == 1
    assert row_multiset(batch_df) == row_multiset(
        build_fact(log_df, draft).select(*batch_df.columns)
    )


def test_status_view_aggregation_reuses_location_join_partitioning(
    spark, hot_location_dir, configure
):
    tables = ParquetFolder(spark, hot_location_dir)
    broadcast_result = row_multiset(platform_status(tables))
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    status_df = platform_status(tables)

    assert re.search(
        r"HashAggregate\(keys=\[location_id#.*\n.*partial_sum", executed_plan(status_df)
    )
    assert row_multiset(status_df) == broadcast_result

"""Low-cost approximations of cardinality, reach, quantiles and skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import estimates
from starmart.queries.workspace import create_empty_warehouse, read, read_log
from starmart.schema import FACT


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of dimension members and fact rows the log would produce."""
    return estimates.estimate_dimension_sizes(read_log(spark, data_dir))


def approx_platform_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct localities with a successful connection per platform, using sketches."""
    sketches = estimates.update_reach_sketches(
        create_empty_warehouse(spark), read_log(spark, data_dir)
    )
    return estimates.estimate_platform_reach(sketches)


def approx_attempt_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of attempts per fact row for each platform."""
    return estimates.attempt_quantiles(read(spark, data_dir, FACT))


def approx_busiest_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find localities that account for roughly 1% or more of the log rows."""
    return estimates.find_frequent_localities(read_log(spark, data_dir))

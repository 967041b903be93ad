"""Model outputs, each returned with the ground truth needed to evaluate it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.models import failure_factors as factors
from starmart.models import failure_risk, forecast, missing_os, segments
from starmart.queries.workspace import read, read_log
from starmart.schema import FACT

SCORING_START = date(2024, 7, 1)
FORECAST_START = date(2024, 12, 1)


def failure_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the failure rate multiplier for each platform, device and location."""
    return factors.fit_failure_factors(read(spark, data_dir, FACT))


def predict_connection_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict failure probability for attempts from July 2024 onward, training on earlier ones."""
    return failure_risk.backtest(read_log(spark, data_dir), SCORING_START)


def predict_missing_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the operating system for attempts where it is missing and for a 10% holdout set."""
    return missing_os.fill_and_backtest(read_log(spark, data_dir))


def forecast_platform_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily attempts per platform for the first four weeks of December 2024."""
    return forecast.forecast_attempts(read_log(spark, data_dir), FORECAST_START)


def segment_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into four segments by platform usage mix."""
    return segments.segment_locations(read(spark, data_dir, FACT))

"""Impute the operating system for attempts where it is missing.

Devices are upgraded over time, so the prediction is the most frequent OS for the same device model
in the same calendar quarter. It falls back to the device model's most frequent OS and, for an
unknown model, to the most frequent OS overall.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import join_null_safe
from starmart.operators.ranking import sum_by
from starmart.sources.scratch import materialize

_PERIOD = "year(received_at) * 4 + quarter(received_at) AS _period"


def predict_os(training: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add ``predicted_os`` to ``attempts``. It is null only if no ``training`` row has an OS."""
    labelled = training.filter("os IS NOT NULL")
    os_counts = materialize(
        labelled.groupBy("device_type", F.expr(_PERIOD), "os").count()
    )
    period_cols = ["device_type", "_period"]
    enriched = attempts.selectExpr("*", _PERIOD)
    for output_col, group_cols in (
        ("_by_period", period_cols),
        ("_by_model", ["device_type"]),
    ):
        enriched = join_null_safe(
            enriched,
            _most_frequent_os(os_counts, group_cols, output_col),
            group_cols,
            "left",
        )
    prediction = F.coalesce(
        "_by_period", "_by_model", _most_frequent_os(os_counts, [], "os").scalar()
    )
    return enriched.select(*attempts.columns, prediction.alias("predicted_os"))


def fill_and_backtest(log: DataFrame, holdout_interval: int = 10) -> DataFrame:
    """Predict the OS for rows where it is missing and for a holdout set used for evaluation.

    Every row is used for either training or prediction.
    """
    is_holdout = F.col("seq") % holdout_interval == 0
    predicted = predict_os(
        log.filter(~is_holdout), log.filter(is_holdout | F.isnull("os"))
    )
    return predicted.selectExpr("seq", "os AS actual_os", "predicted_os")


def _most_frequent_os(
    os_counts: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    totals = sum_by(os_counts, [*group_cols, "os"], seen="count")
    return totals.groupBy(*group_cols).agg(
        F.expr("min_by(os, struct(-seen, os))").alias(output_col)
    )

"""Connection attempt outcomes and the measures derived from them.

``success`` is 1 for a success and 0 for a failure. Any other value, including null, is neither, so
failures are never computed as the row count minus successes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUCCEEDED = "success = 1"
FAILED = "success = 0"
HAS_OUTCOME = "success IN (0, 1)"

# Labels for the status view and the thresholds used to assign them.
UPDATED = "Actualizado"
NOT_UPDATED = "No actualizado"
SUCCESS_THRESHOLD = 5
FAILURE_THRESHOLD = 5


def failure_flag() -> Column:
    """Return 1 for a failed attempt and 0 otherwise."""
    return F.expr(f"IF({FAILED}, 1, 0)")


def outcome_counts() -> list[Column]:
    """Return aggregates that count ``successes`` and ``failures`` over individual attempts."""
    return [
        F.expr(f"count_if({SUCCEEDED}) AS successes"),
        F.expr(f"count_if({FAILED}) AS failures"),
    ]


def outcome_sums() -> list[Column]:
    """Return aggregates that sum ``successes`` and ``failures`` over pre-aggregated rows."""
    return [F.expr("sum(successes) AS successes"), F.expr("sum(failures) AS failures")]


def total_attempts() -> Column:
    """Return ``successes`` plus ``failures``, or null if either is null."""
    return F.expr("successes + failures")


def update_status(
    success_threshold: int = SUCCESS_THRESHOLD,
    failure_threshold: int = FAILURE_THRESHOLD,
) -> Column:
    """Label a group's devices as up to date if they connect often and rarely fail."""
    is_updated = F.expr(
        f"successes > {success_threshold:d} AND failures < {failure_threshold:d}"
    )
    return F.when(is_updated, UPDATED).otherwise(NOT_UPDATED)

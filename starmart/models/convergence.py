"""Fit models to their convergence tolerance, using the iteration limit only as a safeguard."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

ITERATION_GUARD = 1000


def fit_to_tolerance(estimator: Estimator, rows: DataFrame) -> Model:
    """Fit a regression or clustering estimator, raising if it reaches the iteration limit."""
    model = estimator.fit(rows, {estimator.getParam("maxIter"): ITERATION_GUARD})
    summary = model.summary
    iterations = (
        summary.numIter if hasattr(summary, "numIter") else summary.totalIterations
    )
    if iterations >= ITERATION_GUARD:
        name = type(estimator).__name__
        raise RuntimeError(f"{name} did not converge in {ITERATION_GUARD} iterations")
    return model

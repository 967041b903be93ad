"""Logistic regression of attempt failure on platform, device type, OS and province."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import HAS_OUTCOME, failure_flag
from starmart.functions.text import province
from starmart.models.convergence import fit_to_tolerance
from starmart.operators.columns import union_all
from starmart.operators.joins import lookup
from starmart.sources.scratch import checkpoint, materialize

FEATURES = ("platform", "device_type", "os", "province")

# Precision of the normal prior on each log-odds coefficient (standard deviation about 0.35). It
# shrinks rare values toward the average, and its influence decreases as the sample grows.
_PRIOR_PRECISION = 8.0
_DIGITS = 6


def score_attempts(training: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add ``p_failure`` to ``attempts``, fitting on the ``training`` rows that have an outcome.

    The regression runs on one weighted row per combination of features and outcome, so its cost
    does not grow with the log. Null and unseen values contribute nothing to the log odds.
    """
    cells = checkpoint(
        training.filter(HAS_OUTCOME)
        .withColumns({"province": province(), "label": failure_flag()})
        .groupBy(*FEATURES, "label")
        .count()
    )
    total, failures = (
        n or 0 for n in cells.selectExpr("sum(count)", "sum(count * label)").first()
    )
    if failures in (0, total):
        return attempts.withColumn("p_failure", F.lit((failures + 1) / (total + 2)))

    intercept, effects = _fit(cells, total)
    scored = attempts.withColumn("province", province())
    log_odds = F.lit(intercept)
    for name in FEATURES:
        scored = lookup(
            scored, effects.selectExpr(name, f"effect AS {name}_effect"), [name]
        )
        log_odds += F.coalesce(f"{name}_effect", F.lit(0.0))
    # Round for reproducibility: the trailing digits depend on task completion order.
    probability = F.round(1 / (1 + F.exp(-log_odds)), _DIGITS)
    epsilon = 10.0**-_DIGITS
    clipped = F.greatest(F.lit(epsilon), F.least(F.lit(1 - epsilon), probability))
    return scored.select(*attempts.columns, clipped.alias("p_failure"))


def backtest(log: DataFrame, cutoff: date) -> DataFrame:
    """Train on attempts received before ``cutoff`` and return scores and outcomes for the rest."""
    is_training = F.to_date("received_at") < F.lit(cutoff)
    scored = score_attempts(
        log.filter(is_training), log.filter(~is_training).filter(HAS_OUTCOME)
    )
    return scored.select("seq", failure_flag().alias("failed"), "p_failure")


def _fit(cells: DataFrame, total: int) -> tuple[float, DataFrame]:
    """Return the intercept and a table of the log-odds ``effect`` of each observed feature value.

    Each value is stored in its feature's column. Scoring by lookups in this table is several times
    faster than building a vector per attempt.
    """
    feature_terms = (F.concat(F.lit(f"{name}="), name) for name in FEATURES)
    values = F.array_compact(F.array(*feature_terms)).alias("values")
    categories = materialize(
        union_all(cells.select(name) for name in FEATURES)
        .distinct()
        .select("*", values)
    )
    # Give every value its own index. The empty string keeps the vocabulary from being empty.
    vectorizer = CountVectorizer(
        inputCol="values", outputCol="features", vocabSize=categories.count() + 1
    )
    encoder = vectorizer.fit(
        categories.withColumn("values", F.array_append("values", ""))
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / total,
        standardization=False,
        tol=1e-4,
    )
    model = fit_to_tolerance(regression, encoder.transform(cells.select("*", values)))
    effect = vector_to_array("rawPrediction")[1] - model.intercept
    effects = model.transform(encoder.transform(categories)).withColumn(
        "effect", effect
    )
    return model.intercept, materialize(effects.select(*FEATURES, "effect"))

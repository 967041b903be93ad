"""K-means segmentation of locations by platform usage."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.models.convergence import fit_to_tolerance
from starmart.operators.joins import broadcast_if_small
from starmart.operators.numbering import number_rows
from starmart.operators.ranking import sum_by
from starmart.session import run_concurrently
from starmart.sources.scratch import checkpoint

# Outliers can trap k-means in a local optimum, so try several seeds and keep the best fit.
_SEEDS = (1, 2, 3)


def segment_locations(fact: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return ``location_id``, ``total_successes`` and ``segment`` for locations with successes.

    Identical profiles share a segment. All segments are used if there are enough distinct profiles.
    """
    profiles = checkpoint(platform_profiles(fact))
    if profiles.isEmpty():
        return profiles.selectExpr("location_id", "total_successes", "0 AS segment")
    points = profiles.withColumn("features", array_to_vector("profile"))
    estimators = (KMeans(k=num_segments, seed=seed, tol=0.005) for seed in _SEEDS)
    fit_tasks = (
        partial(fit_to_tolerance, estimator, points) for estimator in estimators
    )
    best_model = min(
        run_concurrently(fact.sparkSession, *fit_tasks),
        key=lambda m: m.summary.trainingCost,
    )
    assignments = best_model.setPredictionCol("segment").transform(points)
    return fill_empty_segments(assignments, num_segments).drop("profile", "features")


def platform_profiles(fact: DataFrame) -> DataFrame:
    """Return each location's ``total_successes`` and its ``profile`` of shares by platform."""
    valid_facts = fact.filter(
        "location_id IS NOT NULL AND platform_id IS NOT NULL AND successes > 0"
    )
    platform_index = number_rows(
        valid_facts.select("platform_id").distinct(), ["platform_id"], "axis"
    )
    num_platforms = platform_index.count()
    return (
        sum_by(valid_facts, ["location_id", "platform_id"], successes="successes")
        .join(broadcast_if_small(platform_index, num_platforms), "platform_id")
        .groupBy("location_id")
        .agg(
            F.expr("sum(successes) AS total_successes"),
            F.expr(
                "map_from_entries(collect_list(struct(axis, successes))) AS by_axis"
            ),
        )
        .selectExpr(
            "location_id",
            "total_successes",
            f"""transform(
                sequence(1L, {num_platforms}L),
                axis -> coalesce(try_element_at(by_axis, axis), 0) / total_successes
            ) AS profile""",
        )
    )


def fill_empty_segments(assignments: DataFrame, num_segments: int) -> DataFrame:
    """Reassign one ``profile`` to each empty segment from a segment with several distinct ones."""
    used_segments = {
        row.segment for row in assignments.select("segment").distinct().collect()
    }
    for empty_segment in sorted(set(range(num_segments)) - used_segments):
        profile_bounds = assignments.groupBy("segment").agg(
            F.min("profile").alias("least"), F.max("profile").alias("greatest")
        )
        source = profile_bounds.filter("least != greatest").orderBy("segment").first()
        if source is None:
            break
        new_segment = F.when(
            F.col("profile") == F.lit(source.greatest), empty_segment
        ).otherwise(F.col("segment"))
        assignments = assignments.withColumn("segment", new_segment)
    return assignments

"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration
roughly halves the length of every path and never increases the edge count. Adjacency lists are
never collected: an aggregate computes only each node's minimum neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import broadcast_if_small, lookup
from starmart.sources.scratch import materialize

# Up to this many edges, a single task is faster than a shuffle.
_MAX_SINGLE_TASK_EDGES = 100_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node ID it is connected to.

    ``input_edges`` has two columns of node IDs. The smallest node of each component is omitted.
    """
    src, dst = input_edges.columns
    oriented = input_edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    # A checkpoint would retain the plan's size estimate, which every join in an iteration squares.
    edges = materialize(oriented.filter("high > low").distinct())
    num_edges, num_unconverged = _convergence_stats(edges)
    while num_unconverged:
        edges = materialize(
            _small_star(
                _large_star(_coalesce_if_small(edges, num_edges), num_edges), num_edges
            )
        )
        num_edges, num_unconverged = _convergence_stats(
            _coalesce_if_small(edges, num_edges)
        )
    return edges.toDF("node", "component")


def _coalesce_if_small(edges: DataFrame, num_edges: int) -> DataFrame:
    return edges.coalesce(1) if num_edges <= _MAX_SINGLE_TASK_EDGES else edges


def _with_min_neighbour(edges: DataFrame, node_col: str, num_edges: int) -> DataFrame:
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")
    return lookup(edges, broadcast_if_small(min_neighbours, num_edges), [node_col])


def _large_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = _with_min_neighbour(edges, "low", num_edges)
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = _with_min_neighbour(edges, "high", num_edges)
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _convergence_stats(edges: DataFrame) -> tuple[int, int]:
    """Count the edges and the unconverged nodes (those with a smaller neighbour and degree > 1)."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.expr("max(is_high) AS is_high"), F.expr("count(*) AS n")
    )
    return degrees.selectExpr("sum(n) DIV 2", "count_if(is_high AND n > 1)").first()

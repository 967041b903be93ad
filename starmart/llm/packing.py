"""Pack document pieces into training sequences without splitting any piece that fits.

Only the length histogram is collected to the driver. The packing plan built from it is a list of
runs, whose number depends only on the capacity. Each piece looks up its placement in the plan by
its rank in length order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import map_batches
from starmart.llm.identity import unique_column_name
from starmart.llm.patterns import Run, plan_runs
from starmart.operators.joins import broadcast_if_small
from starmart.operators.numbering import number_rows
from starmart.sources.scratch import materialize


def pack_pieces(pieces: DataFrame, capacity: int, pattern_size: int = 6) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, without gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other
    columns are passed through, except that existing ``sequence_id`` and ``offset`` columns are
    replaced. Every row, including duplicates, gets its own placement; ties in length are broken by
    id. A fitted pattern has up to ``pattern_size`` pieces, and residual pieces may be added to it.
    """
    row_id_col = unique_column_name(pieces, "row")
    indexed_pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    histogram = dict(indexed_pieces.groupBy("length").count().collect())
    runs = np.array(plan_runs(histogram, capacity, pattern_size), np.int64)
    plan_bc = pieces.sparkSession.sparkContext.broadcast(
        runs.reshape(-1, len(Run._fields))
    )

    def assign_placements(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        length, first_sequence, sequences, per_sequence, offset = plan_bc.value.T
        run_sizes = sequences * per_sequence
        first_rank = 1 + run_sizes.cumsum() - run_sizes
        for batch in batches:
            rank = batch["rank"].to_numpy()
            run = np.searchsorted(first_rank, rank, "right") - 1
            sequence, slot = np.divmod(rank - first_rank[run], per_sequence[run])
            yield [
                batch[row_id_col],
                first_sequence[run] + sequence,
                offset[run] + slot * length[run],
            ]

    sort_cols = ["length", "doc_id", "piece", row_id_col]
    ranked = number_rows(indexed_pieces.select(*sort_cols), sort_cols, "rank").select(
        row_id_col, "rank"
    )
    placements = map_batches(
        ranked, assign_placements, f"{row_id_col} long, sequence_id long, offset long"
    )
    return indexed_pieces.join(
        broadcast_if_small(placements, sum(histogram.values())), row_id_col
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_parts = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )

"""Per-document token counts for flat, unindexed token files.

Each file contains only fixed-width token ids, with a separator id after each document. Tasks scan
byte ranges for separators, so one large file gets the same parallelism as many small ones. The
start of each block's first document is then found with a prefix scan over one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.batches import map_batches
from starmart.sources.scratch import materialize

_BLOCKS_PER_TASK = 16


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file`` and ``bytes`` for each file in a directory or glob, without opening it."""
    listing = spark.read.format("binaryFile").load(path)
    return listing.selectExpr("_metadata.file_path AS file", "length AS bytes")


def count_document_tokens(
    files: DataFrame,
    separator_id: int,
    id_type: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return each document's ``file``, ``ordinal``, ``start``, ``n_tokens`` and ``terminated``.

    ``files`` has each file's URI in ``file`` and its size in ``bytes``; null, empty and duplicate
    entries are skipped. ``id_type`` is a NumPy dtype. ``ordinal`` is zero-based. ``n_tokens``
    excludes the separator, so consecutive separators produce a document with 0 tokens. Ids after a
    file's last separator form a document that is not ``terminated``. A file that ends partway
    through an id, or is shorter than its stated size, raises an error.
    """
    id_width = np.dtype(id_type).itemsize
    blocks = materialize(_split_into_blocks(files, id_width, block_tokens))
    num_partitions = max(
        blocks.count() // _BLOCKS_PER_TASK,
        files.sparkSession.sparkContext.defaultParallelism,
    )

    def find_doc_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for file, offset, total_tokens in zip(
                *batch.to_pydict().values(), strict=True
            ):
                ids = _read_ids(
                    file, offset, min(block_tokens, total_tokens - offset), id_type
                )
                ends = offset + np.flatnonzero(ids == separator_id)
                if offset + len(ids) == total_tokens and ids[-1] != separator_id:
                    ends = np.append(ends, total_tokens)
                if len(ends):
                    yield [[file], [total_tokens], [len(ends)], [ends[-1]], [ends]]

    schema = "file string, total long, found long, last long, ends array<long>"
    doc_ends = materialize(
        map_batches(blocks.repartition(num_partitions), find_doc_ends, schema)
    )
    file_window = "OVER (PARTITION BY file ORDER BY last)"
    block_offsets = doc_ends.selectExpr(
        "file",
        "last",
        f"sum(found) {file_window} - found AS first_ordinal",
        f"lag(last, 1, -1) {file_window} + 1 AS first_start",
    )
    return (
        doc_ends.join(block_offsets, ["file", "last"])
        .select("*", F.posexplode("ends").alias("place", "end"))
        .withColumn("start", F.expr("IF(place = 0, first_start, ends[place - 1] + 1)"))
        .selectExpr(
            "file",
            "first_ordinal + place AS ordinal",
            "start",
            "end - start AS n_tokens",
            "end < total AS terminated",
        )
    )


def _split_into_blocks(files: DataFrame, id_width: int, block_tokens: int) -> DataFrame:
    """Return each block's ``file``, ``first`` token offset and the file's ``total`` token count."""
    error = "raise_error(concat(file, ' ends within a token id'))"
    return (
        files.select("file", "bytes")
        .filter("file IS NOT NULL AND bytes > 0")
        .distinct()
        .selectExpr(
            "file",
            f"IF(bytes % {id_width} = 0, bytes DIV {id_width}, {error}) AS total",
        )
        .selectExpr(
            "file", f"explode(sequence(0, total - 1, {block_tokens})) AS first", "total"
        )
    )


def _read_ids(uri: str, offset: int, count: int, id_type: str) -> np.ndarray:
    id_width = np.dtype(id_type).itemsize
    filesystem, path = FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as source:
        return np.frombuffer(
            source.read_at(count * id_width, offset * id_width), id_type, count
        )

"""Helpers for running NumPy code over a corpus in Arrow batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.session import estimate_size_bytes, get_sql_conf
from starmart.sources.files import TemporaryFolder
from starmart.sources.scratch import get_shared_folder

# A chunk ends with the text that crosses the byte limit, or at the row limit. This keeps
# intermediate arrays small regardless of the session's batch size.
CHUNK_BYTES = 1 << 18
CHUNK_ROWS = 1 << 9
# Chunk size multiplier for work done once per distinct word, which benefits from larger chunks.
WORD_CHUNK_SCALE = 8

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE = "starmart-sources.zip"
_contexts_with_library: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


class Words:
    """A flat array of the words in a batch of texts, split on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        non_empty = pc.not_equal(tokens.flatten(), "")
        self.values: pa.Array = tokens.flatten().filter(non_empty)
        self.owner: np.ndarray = (
            pc.list_parent_indices(tokens).filter(non_empty).to_numpy()
        )
        self.per_text: np.ndarray = np.bincount(self.owner, minlength=len(texts))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], scale: int = 1
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` at ``scale`` times the chunk size limits. ``text`` must not be null."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(batch):
            limit = (end_offsets[start - 1] if start else 0) + scale * CHUNK_BYTES
            stop = min(
                int(np.searchsorted(end_offsets, limit)) + 1, start + scale * CHUNK_ROWS
            )
            yield batch.slice(start, stop - start)
            start = stop


def select_texts(docs: DataFrame, *exprs: str) -> DataFrame:
    """Select the SQL ``exprs`` and ``text`` (null becomes empty), repartitioning small inputs."""
    return repartition_if_small(docs.selectExpr(*exprs, "coalesce(text, '') AS text"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that fits in one file split and would otherwise run as a single task."""
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // CHUNK_BYTES
    )
    is_one_split = size_bytes <= get_sql_conf(spark).filesMaxPartitionBytes()
    return df.repartition(num_partitions) if is_one_split and num_partitions > 1 else df


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a ``func`` that yields each batch as a sequence of columns."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            typed_columns = zip(columns, arrow_schema.types, strict=True)
            arrays = [pa.array(column, dtype) for column, dtype in typed_columns]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def map_texts(
    texts: DataFrame,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    scale: int = 1,
) -> DataFrame:
    """Replace ``text`` with the columns in ``result_ddl``, computed per chunk by ``func``."""
    passthrough = texts.drop("text").schema
    passthrough_cols = passthrough.names

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_chunks(batches, scale):
            yield [*chunk.select(passthrough_cols).columns, *func(chunk["text"])]

    return map_batches(
        texts,
        process_chunks,
        StructType([*passthrough, *StructType.fromDDL(result_ddl)]),
    )


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers and set a small Arrow batch size if none is configured.

    With long texts, Spark's default uses on the order of 100 MB of off-heap memory per task.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 16 * CHUNK_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed."""
    sc = spark.sparkContext
    package = Path(__file__).resolve().parents[1]
    with _ship_lock:
        # If the package is not a directory, it came from an archive that executors already have.
        if sc in _contexts_with_library or not package.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        folder = TemporaryFolder(spark, get_shared_folder(spark), "starmart-code")
        folder.write_new_bytes(_ARCHIVE, buffer.getvalue())
        sc.addPyFile(folder / _ARCHIVE)
        _contexts_with_library.add(sc)

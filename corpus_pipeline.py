"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. ``sf_dir`` contains ``documents``, ``labels``
and ``benchmark`` as ``<name>.parquet``. All stages except the last keep the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import drop_contaminated, with_long_lines
from starmart.llm.line_dedup import drop_duplicate_lines
from starmart.llm.packing import pack_pieces
from starmart.llm.quality_rules import drop_low_quality, fit_quality_model
from starmart.llm.queries import (
    SEQUENCE_TOKENS,
    tokenize_with_checksums,
    load_quality_labels,
)
from starmart.llm.simhash import drop_near_duplicates
from starmart.queries.workspace import read
from starmart.sources.scratch import materialize_result


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or classified as low quality."""
    return drop_low_quality(
        docs, fit_quality_model(docs, load_quality_labels(spark, sf_dir))
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of any (near-)duplicate lines, drop blank documents and update ``n_chars``."""
    deduplicated = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item or a long line of one. Keep null/empty texts."""
    return drop_contaminated(docs, with_long_lines(read(spark, sf_dir, "benchmark")))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ``ids`` and sequence position."""
    return pack_pieces(tokenize_with_checksums(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, each reading the previous stage's Parquet output.

    Each intermediate table is deleted as soon as the next one has been written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read(spark, sf_dir, "documents")
        *upstream, (_, stage) = stages
        return materialize_result(
            spark, lambda: stage(spark, run_stages(upstream), sf_dir)
        )

    return run_stages(STAGES)

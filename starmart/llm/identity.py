"""Helpers for joining per-document results back to a corpus.

Documents are identified by a composite key of id and text hash, so rows with a null or duplicate id
share a result only if their texts also match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import broadcast_if_small

TEXT_HASH = "xxhash64(coalesce(text, ''))"


def join_verdicts(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join the materialized ``results`` to ``docs`` on ``doc_id`` and ``text_hash``.

    The texts are not shuffled unless ``results`` is too large to broadcast.
    """
    id_col = unique_column_name(docs, "doc_id")
    hash_col = unique_column_name(docs, "text_hash")
    renamed = results.withColumnsRenamed({"doc_id": id_col, "text_hash": hash_col})
    cond = F.expr(f"doc_id <=> {id_col} AND {TEXT_HASH} = {hash_col}")
    return docs.join(broadcast_if_small(renamed, renamed.count()), cond, how).drop(
        id_col, hash_col
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with the materialized ``excluded`` on ``doc_id`` and ``text_hash``."""
    return join_verdicts(docs, excluded.select("doc_id", "text_hash"), "left_anti")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by id and text."""
    hash_col = unique_column_name(docs, "text_hash")
    return (
        docs.withColumn(hash_col, F.expr(TEXT_HASH))
        .dropDuplicates(["doc_id", hash_col])
        .drop(hash_col)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name

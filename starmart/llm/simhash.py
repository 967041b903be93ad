"""Near-duplicate document detection with SimHash (Charikar, 2002).

Fingerprints are deduplicated before comparison, so a group of exact duplicates contributes only
one row to the comparison regardless of its size.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm.batches import as_bytes, map_texts, select_texts
from starmart.llm.hamming import BITS, link_close_fingerprints
from starmart.llm.identity import TEXT_HASH, deduplicate_documents, exclude_documents
from starmart.operators.components import connected_components
from starmart.operators.joins import join_skew_aware
from starmart.sources.scratch import materialize, materialize_result


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprint settings and the maximum Hamming distance between near duplicates."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42

    def fingerprints(self, texts: pa.Array) -> list[np.ndarray]:
        return [
            np.frombuffer(b"".join(map(self._fingerprint, as_bytes(texts))), np.int64)
        ]

    def _fingerprint(self, text: bytes) -> bytes:
        """Return the SimHash: the bits that are set in more than half of the shingle hashes."""
        words = text.lower().split()
        shifted = [
            islice(words, i, None) for i in range(min(self.shingle_words, len(words)))
        ]
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(self.seed)), np.uint64
        )
        votes = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        return np.packbits(votes > len(hashes) // 2).tobytes()


def group_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``kept``.

    Shingles are built from ASCII-lowercased words. A text shorter than the shingle size is a single
    shingle. A text without words has fingerprint 0, which is matched like any other. Groups are the
    connected components of the matches. ``component_id`` is the group's smallest ``doc_id`` (null
    if all its ids are null), and that document is marked ``kept``. Ties are broken by text hash.
    """
    return materialize_result(
        docs.sparkSession, lambda: _group_near_duplicates(docs, config)
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, with all columns, even if that row is duplicated."""
    groups = group_near_duplicates(docs, config)
    retained_docs = exclude_documents(docs, groups.filter("NOT kept"))
    duplicate_keys = (
        groups.filter("kept").groupBy("doc_id", "text_hash").count().filter("count > 1")
    )
    return (
        deduplicate_documents(retained_docs)
        if duplicate_keys.count()
        else retained_docs
    )


def _group_near_duplicates(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    texts = select_texts(docs, "doc_id", f"{TEXT_HASH} AS text_hash")
    hashed = materialize(map_texts(texts, config.fingerprints, "fingerprint long"))
    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash)"
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.expr(f"min({sort_key}) AS first"))
    )
    components = connected_components(
        link_close_fingerprints(distinct, config.max_distance)
    )
    with_roots = materialize(
        distinct.join(
            components.toDF("fingerprint", "root"), "fingerprint", "left"
        ).withColumn("root", F.coalesce("root", "fingerprint"))
    )
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    labels = join_skew_aware(with_roots.drop("first"), representatives, ["root"]).drop(
        "root"
    )
    return join_skew_aware(hashed, labels, ["fingerprint"]).selectExpr(
        *hashed.columns, "first.doc_id AS component_id", f"{sort_key} = first AS kept"
    )

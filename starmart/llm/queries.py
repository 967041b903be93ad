"""Corpus queries that run each operator with its production settings, given ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import find_leaks
from starmart.llm.identity import join_verdicts
from starmart.llm.language_model import score_texts, train_language_model
from starmart.llm.line_dedup import deduplicate_lines
from starmart.llm.packing import pack_pieces
from starmart.llm.quality_neighbours import fit_neighbour_model, score_by_neighbours
from starmart.llm.quality_rules import fit_quality_model, evaluate_quality
from starmart.llm.secret_scan import ENTROPY, SECRET_PATTERNS, find_secrets
from starmart.llm.simhash import group_near_duplicates
from starmart.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from starmart.llm.url_filter import ALLOW, BLOCK, Rule, evaluate_urls
from starmart.queries.workspace import read
from starmart.sources.scratch import materialize

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096
MIN_GOOD_SCORE = 0.3
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its near-duplicate group's smallest id."""
    return group_near_duplicates(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its token id checksum and position in a packed sequence."""
    pieces = tokenize_with_checksums(read(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and closest match."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    leaks = find_leaks(docs, read(spark, data_dir, "benchmark"))
    leaks_per_doc = leaks.groupBy("doc_id", "text_hash").agg(
        F.expr("count(*) AS n_items"),
        F.expr("min_by(item_id, (-similarity, item_id)) AS item_id"),
        F.expr("max(similarity) AS similarity"),
    )
    return join_verdicts(docs, materialize(leaks_per_doc)).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(similarity, 0) AS similarity",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return deduplicate_lines(read(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality verdict."""
    docs = read(spark, data_dir, "documents")
    return evaluate_quality(
        docs, fit_quality_model(docs, load_quality_labels(spark, data_dir))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality by nearest labelled neighbours, holding out a fifth of the labels."""
    docs = read(spark, data_dir, "documents")
    is_held_out = _in_fold(0)
    model = fit_neighbour_model(
        docs, load_quality_labels(spark, data_dir).filter(~is_held_out)
    )
    predicted = (F.col("score") >= MIN_GOOD_SCORE).cast("int")
    return score_by_neighbours(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 80% of the corpus."""
    docs = read(spark, data_dir, "documents")
    is_held_out = _in_fold(1)
    train_docs = docs.filter(~is_held_out)
    model = train_language_model(train_docs)
    scores = score_texts(train_docs, model).unionByName(
        score_texts(docs.filter(is_held_out), model)
    )
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.value.total).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL. A page is bad if its id is labelled low quality or toxic."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    labels = read(spark, data_dir, "labels")
    page_labels = labels.selectExpr(
        "doc_id AS page_id", "greatest(1 - quality, toxic) = 1 AS bad"
    )
    return evaluate_urls(pages, pages.join(page_labels, "page_id"), URL_RULES)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the pattern matches."""

    def spans_sql(secrets: str) -> str:
        return f"array_join(transform({secrets}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pattern_matches = f"filter(secrets, s -> s.kind != '{ENTROPY}')"
    counts = [
        f"bigint(size(filter(secrets, s -> s.kind = '{k}'))) AS n_{k}"
        for k, *_ in SECRET_PATTERNS
    ]
    return find_secrets(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *counts,
        f"sha2({spans_sql(pattern_matches)}, 256) AS base_sha256",
        f"{spans_sql('secrets')} AS spans",
    )


def tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` into pieces and add the CRC-32 of each piece's ``ids``."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def load_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``doc_id`` and ``label``, where 1 means good quality."""
    return read(spark, data_dir, "labels").selectExpr("doc_id", "quality AS label")


def _in_fold(fold: int) -> Column:
    """Return whether a document is in the given fold out of five. Null ids are in no fold."""
    return F.expr(f"crc32(binary(string(doc_id))) % 5 <=> {fold}")

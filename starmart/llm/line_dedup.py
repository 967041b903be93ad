"""Remove exact and near-duplicate lines across a corpus, using only Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import select_texts
from starmart.llm.identity import TEXT_HASH, unique_column_name, join_verdicts
from starmart.llm.similar_lines import LineSimilarityConfig, cluster_similar_lines
from starmart.operators.columns import union_all
from starmart.operators.joins import MAX_BROADCAST_ROWS, join_skew_aware
from starmart.sources.scratch import materialize, materialize_result

_LINES = r"split(text, '\n')"
_NOT_BLANK = r"[^\x20\x09-\x0D]"


def find_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``removed``, the zero-based duplicate line numbers.

    Texts are split on line feeds. The first occurrence in each connected component of similar
    lines is kept, ordered by ``doc_id`` (nulls last), text hash and line number. Blank lines are
    always kept. Rows with the same id and text count as one document. Documents with no lines to
    remove are omitted.
    """
    return materialize_result(
        docs.sparkSession, lambda: _find_duplicate_lines(docs, similarity)
    )


def deduplicate_lines(
    docs: DataFrame, similarity: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text`` and removed line count ``n_removed``.

    Removes the lines reported by ``find_duplicate_lines``. A null text stays null, and a text
    whose lines are all removed becomes empty.
    """
    annotated_docs = join_verdicts(
        docs.select("doc_id", "text"), find_duplicate_lines(docs, similarity)
    )
    return annotated_docs.selectExpr(
        "doc_id",
        f"{_text_without_lines('removed')} AS text",
        "nvl(array_size(removed), 0) AS n_removed",
    )


def drop_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Remove the lines reported by ``find_duplicate_lines``, preserving all columns of ``docs``.

    Rows that become blank as a result are dropped.
    """
    removed_col = unique_column_name(docs, "removed")
    duplicate_lines = find_duplicate_lines(docs, similarity).withColumnRenamed(
        "removed", removed_col
    )
    should_keep = F.expr(
        f"{removed_col} IS NULL OR size({removed_col}) < regexp_count(text, r'{_NOT_BLANK}[^\\n]*')"
    )
    return (
        join_verdicts(docs, duplicate_lines)
        .filter(should_keep)
        .withColumn("text", F.expr(_text_without_lines(removed_col)))
        .drop(removed_col)
    )


def _find_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    lines = (
        select_texts(docs, "doc_id")
        .selectExpr("doc_id", "text", f"explode(array({TEXT_HASH})) AS text_hash")
        .selectExpr("doc_id", "text_hash", f"posexplode({_LINES}) AS (number, line)")
        # Fast path: skip the regex when the first character sorts after ASCII whitespace.
        .filter((F.col("line") >= "!") | F.col("line").rlike(_NOT_BLANK))
        .withColumn("line_id", F.xxhash64("line"))
    )
    hashed_lines = materialize(lines.withColumn("check", F.hash("line")).drop("line"))
    duplicate_counts = materialize(
        hashed_lines.groupBy("line_id")
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("holder"))
        .filter("copies > 1")
    )
    components = cluster_similar_lines(
        _deduplicate_frequent_lines(lines, duplicate_counts), similarity
    )
    duplicate_groups = materialize(
        union_all([components, duplicate_counts])
        .groupBy("line_id")
        .agg(F.max("component").alias("component"))
    )
    # To guard against collisions, lines outside any component must also match on a second hash.
    occurrences = materialize(
        join_skew_aware(
            hashed_lines,
            duplicate_groups,
            ["line_id"],
            row_count=duplicate_groups.count(),
        ).selectExpr(
            "coalesce(component, line_id) AS component",
            "IF(component IS NULL, check, 0) AS check",
            "struct(doc_id IS NULL AS unnamed, doc_id, text_hash, number) AS place",
        )
    )
    first_occurrences = materialize(
        occurrences.groupBy("component", "check")
        .agg(F.min("place").alias("first"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    return (
        join_skew_aware(occurrences, first_occurrences, ["component", "check"])
        .filter("place != first")
        .groupBy("place.doc_id", "place.text_hash")
        .agg(F.sort_array(F.collect_set("place.number")).alias("removed"))
    )


def _deduplicate_frequent_lines(
    lines: DataFrame, duplicate_counts: DataFrame
) -> DataFrame:
    """Keep each frequent line from one document only, to avoid rehashing it. Keep all other lines.

    A line is frequent if it accounts for more than ``1 / MAX_BROADCAST_ROWS`` of all copies, which
    bounds the size of the broadcast.
    """
    total_copies = duplicate_counts.agg(F.sum("copies")).first()[0] or 0
    frequent_lines = F.broadcast(
        duplicate_counts.filter(F.col("copies") > total_copies // MAX_BROADCAST_ROWS)
    )
    return lines.join(frequent_lines, "line_id", "left").filter(
        "copies IS NULL OR doc_id <=> holder"
    )


def _text_without_lines(removed_col: str) -> str:
    """Build a SQL expression for ``text`` without the lines listed in ``removed_col``.

    The outer ``transform`` only binds ``lines`` to a name, so that the text is split once.
    """
    kept_indices_sql = f"array_except(sequence(0, size(lines) - 1), {removed_col})"
    joined_sql = (
        rf"array_join(transform({kept_indices_sql}, number -> lines[number]), '\n')"
    )
    return f"IF({removed_col} IS NULL, text, transform(array({_LINES}), lines -> {joined_sql})[0])"

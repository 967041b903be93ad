"""Benchmark contamination detection in pure Spark SQL.

The default search finds every passage that meets the threshold. An item's *anchors* are its
highest-weight shingles, enough of them that the rest cannot meet the threshold (prefix filtering;
Chaudhuri et al., 2006). Every corpus shingle is looked up among the anchors, and all item-length
passages around a match are scored.

Setting ``radius`` restricts the search to similar fingerprints instead, which misses some edited
copies. Item-length windows slide over every document, and their SimHash fingerprints are looked up
in an index of item fingerprints. The index uses multi-index hashing (Norouzi et al., 2012): a
fingerprint within the Hamming radius is within a quarter of that radius in one of four blocks, and
the index lists all such values for each block. Each matching passage is compared with the full
item.

To reduce work, windows start only at every ``stride``-th word. An item's window is therefore a few
words shorter than the item and is indexed at every valid offset, so one of them aligns with any
copy. With a stride of 1, window and item lengths are equal. Windows are capped at 64 words.

Both indexes are broadcast, so the corpus is never shuffled. A benchmark too large to broadcast is
split into parts, and the corpus is scanned once per part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import select_texts
from starmart.llm.identity import TEXT_HASH, exclude_documents
from starmart.llm.window_hashes import MAX_WINDOW_WORDS, window_fingerprints
from starmart.operators.columns import union_all, with_columns_evaluated_once
from starmart.operators.joins import MAX_BROADCAST_ROWS, join_skew_aware
from starmart.session import overridden
from starmart.sources.scratch import materialize, materialize_result

# Ignore case and punctuation. "ß" is replaced because it uppercases to "SS".
_WORDS = (
    r"regexp_extract_all(replace(lower(text), 'ß', 'ss'), r'[\p{L}\p{M}\p{N}]+', 0)"
)
_SEGMENT_STEPS = 127
_BLOCKS = 4
_BLOCK_BITS = 16
_ROUNDING = 1e-6
# ANSI overflow checks on every sum would take a quarter of the runtime, and ICU is slow to load.
_FAST_SETTINGS = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.icu.caseMappings.enabled": "false",
}


@dataclass(frozen=True)
class LeakMatchConfig:
    """Leak criteria: a similarity ``threshold`` and an optional Hamming ``radius`` for windows."""

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int | None = None
    stride: int = 4

    def __post_init__(self) -> None:
        if not 1 <= self.stride <= MAX_WINDOW_WORDS:
            raise ValueError(f"the stride must be from 1 to {MAX_WINDOW_WORDS}")

    def flips(self) -> list[int]:
        """Return the possible XOR masks for the closest block of fingerprints within the radius."""
        block_radius = self.radius // _BLOCKS
        return [
            mask for mask in range(1 << _BLOCK_BITS) if mask.bit_count() <= block_radius
        ]

    def shingles(self, words: str) -> str:
        starts = f"sequence(1, greatest(size({words}) - {self.shingle_words - 1}, 1))"
        shingle = f"array_join(slice({words}, at, {self.shingle_words}), ' ')"
        return f"transform({starts}, at -> {shingle})"


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakMatchConfig = LeakMatchConfig()
) -> DataFrame:
    """Return the best match for each contaminated ``(doc_id, text_hash, item_id)``.

    ``benchmark`` has ``item_id`` and ``text`` columns. ``start`` is the zero-based word offset of a
    match's first shared shingle, and ``similarity`` is the weighted fraction of the item's shingles
    found in the item-length passage at that offset. Shingles common to many items get lower
    weights, so shared templates contribute little. Items shorter than a shingle must match in full.
    Null texts and texts with no words never match. Rows with the same id and text are treated as
    one document or item.
    """
    with overridden(docs.sparkSession, _FAST_SETTINGS):
        return materialize_result(
            docs.sparkSession, lambda: _find_leaks(docs, benchmark, config)
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakMatchConfig = LeakMatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_leaks``, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, config))


def with_long_lines(benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Append each item line of at least ``min_words`` words as a row with the same ``item_id``.

    This lets partial items be detected after lines have been removed from the corpus.
    """
    lines = benchmark.selectExpr("item_id", r"explode(split(text, '\n')) AS text")
    long_lines = lines.filter(f"size({_WORDS}) >= {min_words:d}")
    return benchmark.select("item_id", "text").union(long_lines)


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakMatchConfig
) -> DataFrame:
    items = materialize(_prepare_items(benchmark, config.stride))
    weights = materialize(_shingle_weights(items, config))
    tokenized = with_columns_evaluated_once(
        select_texts(docs, "doc_id"), text_hash=F.expr(TEXT_HASH), words=F.expr(_WORDS)
    ).drop("text")
    if config.radius is None:
        scans = _find_anchor_passages(tokenized, weights, config)
    else:
        scans = _find_candidates_within_radius(
            tokenized, _assign_index_parts(items, config), config
        )
    passages = union_all([materialize(candidates.distinct()) for candidates in scans])
    shingles = passages.select(
        "*", F.posexplode(F.expr(config.shingles("passage"))).alias("shift", "shingle")
    ).drop("passage")
    matches = join_skew_aware(
        shingles, weights, ["item", "shingle"], row_count=weights.count()
    )
    with_offsets = matches.withColumn("at", F.expr("greatest(place, 0) + shift")).drop(
        "place"
    )
    return (
        _score_passages(with_offsets, config)
        .filter(F.col("similarity") >= config.threshold)
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(
            F.expr("max_by(place, (similarity, -place)) AS start"),
            F.max("similarity").alias("similarity"),
        )
    )


def _score_passages(matches: DataFrame, config: LeakMatchConfig) -> DataFrame:
    """Compute ``similarity`` for the item-length passage starting at each matched shingle.

    Only the first occurrence of a shingle counts in a passage. Each occurrence therefore counts for
    a range of start offsets, so a running sum adds its weight at the start of that range and
    subtracts it after the end.
    """
    keys = "doc_id, text_hash, item"
    range_start = (
        f"greatest(at - greatest(item_words - {config.shingle_words}, 0), earlier + 1)"
    )
    deltas = (
        f"stack(3, {range_start}, weight, at, 0D, at + 1, -weight) AS (place, step)"
    )
    running_sum = f"sum(step) OVER (PARTITION BY {keys} ORDER BY place)"
    return (
        matches.repartition("doc_id", "text_hash", "item")
        .selectExpr(
            "*", f"lag(at) OVER (PARTITION BY {keys}, shingle ORDER BY at) AS earlier"
        )
        .filter("earlier IS DISTINCT FROM at")
        .selectExpr("*", deltas)
        .selectExpr("*", f"round({running_sum}, 9) AS similarity")
        .filter("place = at")
    )


def _find_anchor_passages(
    docs: DataFrame, weights: DataFrame, config: LeakMatchConfig
) -> Iterator[DataFrame]:
    """Yield, per corpus scan, the ``passage`` around each anchor match and its offset ``place``.

    A passage extends at least one item length on each side, and nearby matches share a passage.
    """
    cum_weight = "sum(weight) OVER (PARTITION BY item ORDER BY weight DESC, shingle)"
    anchors = materialize(
        weights.selectExpr(
            "*", f"{cum_weight} - weight AS heavier", "split(shingle, ' ') AS words"
        )
        .filter(F.col("heavier") <= 1 - config.threshold + _ROUNDING)
        .selectExpr(
            "item",
            "item_words",
            "size(words) AS size",
            f"{_hash_of_words('0', config.shingle_words)} AS key",
        )
    )
    num_anchors, sizes = anchors.agg(F.count("*"), F.collect_set("size")).first()
    join_keys = ", ".join(_hash_of_words("at", size) for size in sizes or [1])
    shingles = docs.selectExpr(
        "*", "explode(sequence(0, size(words))) AS at"
    ).selectExpr("*", f"explode(array({join_keys})) AS key")
    is_single_shingle = f"item_words <= {config.shingle_words}"
    offset = f"IF({is_single_shingle}, at, greatest(at - at % item_words - item_words, 0)) AS place"
    passage = f"slice(words, place + 1, IF({is_single_shingle}, 1, 3) * item_words) AS passage"
    num_parts = num_anchors // (3 * MAX_BROADCAST_ROWS // 4) + 1
    for part in range(num_parts):
        yield (
            shingles.join(
                F.broadcast(anchors.filter(f"pmod(item, {num_parts}) = {part}")), "key"
            )
            .selectExpr("*", offset)
            .selectExpr("doc_id", "text_hash", "item", "place", passage)
        )


def _hash_of_words(start: str, size: int) -> str:
    """Build a SQL expression that hashes up to ``size`` elements of ``words`` from ``start``."""
    return f"xxhash64({', '.join(f'get(words, {start} + {n})' for n in range(size))})"


def _find_candidates_within_radius(
    docs: DataFrame, items: DataFrame, config: LeakMatchConfig
) -> Iterator[DataFrame]:
    """Yield the result of ``_find_candidates`` for each index part and stride."""
    scans = items.groupBy("part", "stride").agg(
        F.sort_array(F.collect_set("window")), F.expr("max(size(words) - window)")
    )
    for part, stride, sizes, margin in scans.collect() or [(0, 1, [1], 0)]:
        scan_items = items.filter(f"part = {part} AND stride = {stride}")
        yield _find_candidates(docs, scan_items, stride, sizes, margin, config)


def _prepare_items(benchmark: DataFrame, stride: int) -> DataFrame:
    """Split items into ``words`` and set their ``window`` size. Very short items use stride 1."""
    max_window = f"least(size(words) - stride + 1, {MAX_WINDOW_WORDS})"
    return (
        benchmark.select("item_id", "text")
        .distinct()
        .selectExpr("item_id", "xxhash64(item_id, text) AS item", f"{_WORDS} AS words")
        .filter("size(words) > 0")
        .selectExpr("*", f"IF(size(words) >= {3 * stride - 1}, {stride}, 1) AS stride")
        .selectExpr("*", f"int({max_window} DIV stride) * stride AS window")
    )


def _assign_index_parts(items: DataFrame, config: LeakMatchConfig) -> DataFrame:
    """Add a ``part`` column that keeps each part's index to about 75% of the broadcast limit."""
    num_windows = items.selectExpr(
        "coalesce(sum(size(words) - window + 1), 0)"
    ).first()[0]
    num_parts = (
        num_windows * _BLOCKS * len(config.flips()) // (3 * MAX_BROADCAST_ROWS // 4) + 1
    )
    return items.withColumn("part", F.pmod("item", F.lit(num_parts)))


def _find_candidates(
    docs: DataFrame,
    items: DataFrame,
    stride: int,
    sizes: list[int],
    margin: int,
    config: LeakMatchConfig,
) -> DataFrame:
    """Return the ``passage`` and its offset ``place`` for each window match within the radius.

    Documents are split into overlapping segments with ``margin`` words of context on each side, the
    furthest an item extends beyond its window. Each segment thus contains the full passage for
    any of its matches.
    """
    segment_length = _SEGMENT_STEPS * stride
    segment_step = segment_length - sizes[-1] + stride
    segments = (
        docs.selectExpr(
            "*", f"explode(sequence(0, size(words), {segment_step})) AS origin"
        )
        .filter(f"size(words) - origin >= {sizes[0]}")
        .selectExpr("*", f"least(origin, {margin}) AS lead")
        .selectExpr(
            "doc_id",
            "text_hash",
            "origin",
            "lead",
            f"slice(words, origin - lead + 1, lead + {segment_length + margin}) AS context",
            f"slice(words, origin + 1, {segment_length}) AS words",
        )
    )
    windows = window_fingerprints(segments, stride, segment_step, sizes)
    index = materialize(_build_window_index(items, sizes, config.flips()))
    return (
        join_skew_aware(
            _explode_fingerprint_blocks(windows),
            index,
            ["key"],
            row_count=index.count(),
        )
        .filter(f"bit_count(fingerprint ^ item_fingerprint) <= {config.radius}")
        .selectExpr("*", "lead + start - shift AS first")
        .selectExpr(
            "doc_id",
            "text_hash",
            "item",
            "origin + start - shift AS place",
            "slice(context, greatest(first, 0) + 1, item_words + least(first, 0)) AS passage",
        )
    )


def _build_window_index(
    items: DataFrame, sizes: list[int], flip_masks: list[int]
) -> DataFrame:
    """Index each item window under every block ``key`` that a similar fingerprint may have."""
    offsets = items.selectExpr(
        "*", "explode(sequence(0, size(words) - window)) AS shift"
    )
    windows = offsets.selectExpr(
        "item",
        "shift",
        "window",
        "size(words) AS item_words",
        "slice(words, shift + 1, window) AS words",
    )
    return (
        _explode_fingerprint_blocks(
            window_fingerprints(windows, 1, 1, sizes).filter("size = window")
        )
        .selectExpr("*", f"explode(array({', '.join(map(str, flip_masks))})) AS flip")
        .selectExpr(
            "key ^ flip AS key",
            "fingerprint AS item_fingerprint",
            "item",
            "shift",
            "item_words",
        )
    )


def _explode_fingerprint_blocks(windows: DataFrame) -> DataFrame:
    """Return one row per fingerprint block, keyed by window size, block index and block bits."""
    block_bits = (
        f"shiftright(fingerprint, block * {_BLOCK_BITS}) & {(1 << _BLOCK_BITS) - 1}"
    )
    blocks = windows.selectExpr("*", f"explode(sequence(0, {_BLOCKS - 1})) AS block")
    return blocks.selectExpr(
        "*",
        f"shiftleft(size * {_BLOCKS} + block, {_BLOCK_BITS}) | ({block_bits}) AS key",
    )


def _shingle_weights(items: DataFrame, config: LeakMatchConfig) -> DataFrame:
    """Compute a TF-IDF ``weight`` per ``item`` and ``shingle``, normalized to sum to 1 per item."""
    counts = (
        items.withColumn("item_words", F.size("words"))
        .selectExpr("*", f"explode({config.shingles('words')}) AS shingle")
        .groupBy("item", "item_id", "item_words", "shingle")
        .count()
    )
    idf = counts.groupBy("shingle").agg(
        F.log1p(items.count() / F.count("*")).alias("rarity")
    )
    return join_skew_aware(counts, materialize(idf), ["shingle"]).selectExpr(
        "item",
        "item_id",
        "item_words",
        "shingle",
        "count * rarity / sum(count * rarity) OVER (PARTITION BY item) AS weight",
    )

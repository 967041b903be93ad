"""Clustering of similar lines with MinHash LSH (Broder, 1997), in pure Spark SQL.

Lines whose signatures match in a band share a bucket. Two lines in a bucket are connected if the
Jaccard similarity of their character shingles meets the threshold. Only the connected components
are needed, so they are built by union-find over several passes, and lines already in the same
component are never compared again:

* A bucket no larger than the pass's sample size is fully resolved: each line outside its largest
  component is compared with all of the bucket's lines from other components.
* In a larger bucket, those lines are compared with a sample, and only each line's best match is
  verified. This merges a large group of near duplicates in roughly linear time. The sample size
  then grows until every bucket is resolved, so no connection is missed.

Lines are shuffled as hashes and bitmaps. Text is only shuffled for lines that share a bucket.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.operators.joins import broadcast_if_small, join_skew_aware
from starmart.session import overridden
from starmart.sources.scratch import materialize

_FIRST_REACH = 8
_REACH_GROWTH = 32
_TILE_SIDE = 256
_SHINGLES_PER_ROW = 16  # Must be a power of two.
_PERMUTATIONS_PER_STEP = 4
_BITMAP = [f"bits_{word}" for word in range(16)]

# Let hash arithmetic overflow, keep whole-stage codegen enabled for wide rows, and skip dictionary
# encoding because hashes rarely repeat.
_HASHING = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.codegen.maxFields": "300",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class LineSimilarityConfig:
    """MinHash LSH settings. The default bands give 99.1% recall at similarity 0.8, 99.99% at 0.9.

    Characters are UTF-16 code units, whose fixed width allows extracting a shingle in constant
    time. A line shorter than the shingle size is a single shingle.
    """

    shingle_chars: int = 9
    threshold: float = 0.8
    bands: int = 9
    band_rows: int = 4

    def last_start(self, chars: str) -> str:
        return f"greatest(length({chars}) - {2 * self.shingle_chars - 1}, 1)"

    def shingle(self, chars: str, start: str) -> str:
        return f"xxhash64(substring({chars}, {start}, {2 * self.shingle_chars}))"

    def shingles(self, line: str) -> str:
        """Return a SQL expression for the shingle hashes of ``line``.

        The outer ``transform`` only binds the bytes to a lambda variable, because a column
        reference would copy them on every use.
        """
        starts = f"sequence(1, {self.last_start('chars')}, 2)"
        hashes = f"transform({starts}, start -> {self.shingle('chars', 'start')})"
        return f"transform(array({_encode_utf16(line)}), chars -> {hashes})[0]"


def cluster_similar_lines(lines: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Return ``line_id`` and ``component`` for lines that share a bucket; the rest are singletons.

    ``lines`` contains each ``line`` and its hash ``line_id``, and may include duplicates.
    """
    with overridden(lines.sparkSession, _HASHING):
        return _cluster_similar_lines(lines, config)


def _cluster_similar_lines(lines: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    members = _shared_buckets(materialize(_band_keys(lines, config)))
    candidates = materialize(
        members.groupBy("line_id").agg(F.max("members").alias("members"))
    )
    count, max_bucket_size = candidates.selectExpr(
        "count(*)", "coalesce(max(members), 0)"
    ).first()
    texts = materialize(
        lines.select("line_id", "line")
        .join(broadcast_if_small(candidates, count), "line_id", "left_semi")
        .dropDuplicates(["line_id"])
    )
    sketches = materialize(_bitmap_sketches(texts, config)).withColumn(
        "component", F.col("line_id")
    )
    resolved_size, sample_size = 1, _FIRST_REACH
    while resolved_size < max_bucket_size:
        unresolved = members.filter(f"members > {resolved_size}").join(
            sketches, "line_id"
        )
        pairs = materialize(
            _find_candidate_pairs(materialize(unresolved), sample_size, config)
        )
        resolved_size = sample_size
        sample_size = sample_size * _REACH_GROWTH
        if pair_count := pairs.count():
            edges = _verify_pairs(pairs, texts, config)
            roots = connected_components(edges).toDF("component", "root")
            sketches = materialize(
                join_skew_aware(
                    sketches, roots, ["component"], "left", row_count=pair_count
                )
                .withColumn("component", F.coalesce("root", "component"))
                .drop("root")
            )
    return sketches.select("line_id", "component")


def _band_keys(lines: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Return each distinct ``line_id`` with its LSH ``buckets``, one per band.

    Shingles are generated and reduced to minima in a single codegen stage, several per row to cut
    down on hash aggregate lookups. Each permutation multiplies a 32-bit hash by an odd number.
    """
    rng, band_rows = Random(0), config.band_rows
    factors = [rng.getrandbits(31) | 1 for _ in range(config.bands * band_rows)]
    offsets = range(_SHINGLES_PER_ROW)
    starts = f"sequence(1, last, {2 * _SHINGLES_PER_ROW})"
    hashes = [config.shingle("chars", f"least(start + {2 * i}, last)") for i in offsets]
    band_hashes = [
        f"xxhash64({band}, {', '.join(f'min_{band * band_rows + row}' for row in range(band_rows))})"
        for band in range(config.bands)
    ]
    hashed = (
        lines.selectExpr("line_id", f"{_encode_utf16('line')} AS chars")
        .selectExpr("*", f"{config.last_start('chars')} AS last")
        .selectExpr("*", f"explode({starts}) AS start")
        .selectExpr("line_id", *(f"int({hashes[i]}) AS hash_{i}" for i in offsets))
    )
    per_step = _PERMUTATIONS_PER_STEP
    min_exprs = [
        f"min(least_{n % per_step}) FILTER (WHERE step = {n // per_step}) AS min_{n}"
        for n in range(len(factors))
    ]
    return (
        _compute_minhashes(hashed, factors)
        .groupBy("line_id")
        .agg(*map(F.expr, min_exprs))
        .selectExpr("line_id", f"array({', '.join(band_hashes)}) AS buckets")
    )


def _compute_minhashes(hashed: DataFrame, factors: list[int]) -> DataFrame:
    """Compute ``least_n`` per row and ``step``: the minimum of hash times the step's nth factor.

    ``least`` branches on every value, which causes branch mispredictions on hashes. A branchless
    pairwise reduction is used instead: the minimum is ``b`` plus ``a - b`` masked by its own sign.
    All steps share the same generated code, so it stays in the CPU cache.
    """
    per_step = _PERMUTATIONS_PER_STEP
    df = hashed.selectExpr(
        "*", f"explode(sequence(0, {(len(factors) - 1) // per_step})) AS step"
    )
    for n in range(per_step):
        step_factor = F.get(F.lit(factors[n::per_step]), "step")
        df = df.withColumn(f"factor_{n}", F.coalesce(step_factor, F.lit(0)))
    offsets = range(_SHINGLES_PER_ROW)
    values = [
        f"bigint(hash_{i} * factor_{n})" for n in range(per_step) for i in offsets
    ]
    while len(values) > per_step:
        names = [f"value_{i}" for i in range(len(values))]
        df = df.selectExpr("line_id", "step", *map("{} AS {}".format, values, names))
        df = df.selectExpr(
            "*", *(f"{a} - {b} AS over_{b}" for a, b in batched(names, 2))
        )
        values = [f"{b} + (over_{b} & shiftright(over_{b}, 63))" for b in names[1::2]]
    min_exprs = (f"int({value}) AS least_{n}" for n, value in enumerate(values))
    return df.selectExpr("line_id", "step", *min_exprs)


def _encode_utf16(line: str) -> str:
    return f"encode(make_valid_utf8({line}), 'UTF-16LE')"


def _shared_buckets(band_keys: DataFrame) -> DataFrame:
    """Return ``line_id``, ``bucket`` and bucket size ``members`` for buckets with multiple lines.

    Buckets containing the same set of lines are deduplicated.
    """
    entries = band_keys.select("line_id", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("members"), F.bit_xor("line_id").alias("content"))
        .filter("members > 1")
    )
    return materialize(
        join_skew_aware(
            entries, shared_buckets, ["bucket"], row_count=shared_buckets.count()
        )
        .selectExpr("line_id", "content AS bucket", "members")
        .distinct()
    )


def _bitmap_sketches(texts: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Return each line's count of distinct ``shingles`` and a bitmap in which each flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the shingle sets'
    symmetric difference (Sandes et al., 2017). This prunes most dissimilar pairs with no false
    negatives.
    """
    offsets = range(_SHINGLES_PER_ROW)
    word_indices = [
        f"int(shiftright(hash_{i}, 6) & {len(_BITMAP) - 1})" for i in offsets
    ]
    xor_masks = (
        " ^ ".join(f"IF(word_{i} = {n}, bit_{i}, 0L)" for i in offsets)
        for n in range(len(_BITMAP))
    )
    return (
        texts.selectExpr(
            "line_id", f"array_distinct({config.shingles('line')}) AS hashes"
        )
        .selectExpr("*", "bigint(size(hashes)) AS shingles")
        .selectExpr(
            "*",
            f"explode(sequence(0, int(shingles) - 1, {_SHINGLES_PER_ROW})) AS start",
        )
        .selectExpr("*", *(f"get(hashes, start + {i}) AS hash_{i}" for i in offsets))
        .selectExpr(
            "line_id",
            "shingles",
            *(f"coalesce({word_indices[i]}, -1) AS word_{i}" for i in offsets),
            *(
                f"coalesce(shiftleft(1L, int(hash_{i} & 63)), 0L) AS bit_{i}"
                for i in offsets
            ),
        )
        .groupBy("line_id", "shingles")
        .agg(*map(F.expr, map("bit_xor({}) AS {}".format, xor_masks, _BITMAP)))
    )


def _find_candidate_pairs(
    members: DataFrame, sample_size: int, config: LineSimilarityConfig
) -> DataFrame:
    """Return the candidate pairs to verify in a pass with the given ``sample_size``."""
    component_sizes = members.groupBy("bucket", "members", "component").count()
    mixed_buckets = materialize(
        component_sizes.groupBy("bucket", "members")
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.max("count").alias("united"),
        )
        .filter("united < members")
        .selectExpr(
            "bucket",
            "largest",
            f"ceil((members - united) / {_TILE_SIDE}) AS tile_rows",
            f"ceil(least(members, {sample_size}) / {_TILE_SIDE}) AS tile_columns",
        )
    )
    unresolved = join_skew_aware(
        members, mixed_buckets, ["bucket"], row_count=mixed_buckets.count()
    )
    line_cols = ["line_id", "component", "shingles"]
    probes = unresolved.filter("component != largest").selectExpr(
        "bucket",
        "pmod(line_id, tile_rows) AS tile_row",
        "explode(sequence(0, tile_columns - 1)) AS tile_column",
        f"members <= {sample_size} AS settles",
        *line_cols,
        *_BITMAP,
    )
    sample = unresolved.filter(
        f"pmod(xxhash64(bucket, line_id), members) < {sample_size}"
    ).selectExpr(
        "bucket",
        "explode(sequence(0, tile_rows - 1)) AS tile_row",
        "pmod(line_id, tile_columns) AS tile_column",
        *(f"{name} AS other_{name}" for name in line_cols + _BITMAP),
    )
    hamming_distance = " + ".join(
        f"bit_count({name} ^ other_{name})" for name in _BITMAP
    )
    max_gap = (1 - config.threshold) / (1 + config.threshold) + 1e-9
    ordered_pair_exprs = [
        f"IF(line_id {op} other_line_id, {name}, other_{name}) AS {name}_{side}"
        for side, op in enumerate("<>")
        for name in line_cols
    ]
    return (
        probes.join(sample, ["bucket", "tile_row", "tile_column"])
        .withColumn(
            "gap", F.expr(f"({hamming_distance}) / (shingles + other_shingles)")
        )
        .filter(F.expr("component != other_component") & (F.col("gap") <= max_gap))
        .groupBy(*line_cols, F.expr("IF(settles, other_line_id, NULL)"))
        .agg(
            *(
                F.min_by(f"other_{name}", "gap").alias(f"other_{name}")
                for name in line_cols
            )
        )
        .selectExpr(*ordered_pair_exprs)
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Return both components of each pair whose exact Jaccard similarity meets the threshold."""
    for side in (0, 1):
        side_texts = texts.toDF(f"line_id_{side}", f"line_{side}")
        pairs = join_skew_aware(pairs, side_texts, [f"line_id_{side}"], "left")
    left_shingles, right_shingles = (config.shingles(f"line_{side}") for side in (0, 1))
    # Compute the union in a projection so it uses codegen. The explode blocks predicate pushdown,
    # which would evaluate the union again in the filter.
    return (
        pairs.selectExpr(
            "*", f"size(array_union({left_shingles}, {right_shingles})) AS united"
        )
        .selectExpr("*", "explode(array(united)) AS either")
        .filter(
            F.expr("(shingles_0 + shingles_1 - either) / either") >= config.threshold
        )
        .select("component_0", "component_1")
    )

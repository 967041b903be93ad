"""Link 64-bit fingerprints within a Hamming radius using bit-sliced comparison.

Spark groups the candidates. Fingerprints are split into more blocks than the radius, so any two
close fingerprints match on some combination of blocks, and each combination defines a hash table
(Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Skewed buckets are split into
tiles.

Each task then transposes its fingerprints into bit planes, one word per bit per 64 fingerprints,
and computes 64 distances at once with carry-save counters. It emits a spanning forest rather than
all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.batches import map_batches
from starmart.operators.joins import join_skew_aware
from starmart.session import get_shuffle_partitions
from starmart.sources.scratch import materialize

BITS = 64

_LANES = 64
_ALL_LANES = ~np.uint64(0)
_PLANES_PER_STEP = 16
_QUERIES_PER_STEP = 1024
_TARGET_BUCKET_ROWS = 256


def link_close_fingerprints(
    fingerprints: DataFrame, radius: int, slice_rows: int = 2048
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``radius``.

    ``fingerprints`` must be materialized and have distinct ``fingerprint`` values. Buckets larger
    than ``slice_rows`` are split into slices, and each pair of slices forms a tile.
    """
    masks = ", ".join(f"{mask}L" for mask in table_masks(fingerprints.count(), radius))
    bucketed = fingerprints.selectExpr(
        "fingerprint", f"explode(array({masks})) AS mask"
    ).selectExpr("fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket")
    skewed_buckets = materialize(
        bucketed.groupBy("bucket")
        .count()
        .filter(f"count > {slice_rows}")
        .selectExpr("bucket", f"ceil(count / {slice_rows}) AS slices")
    )
    tiled = (
        join_skew_aware(bucketed, skewed_buckets, ["bucket"], "left")
        .fillna(1, "slices")
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), slices) AS own",
            "explode(sequence(0, slices - 1)) AS other",
        )
        .filter("own != other OR slices = 1")
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            "fingerprint",
        )
        .repartition(get_shuffle_partitions(fingerprints.sparkSession), "tile")
        .sortWithinPartitions("tile")
    )
    return map_batches(tiled, partial(_link_tiles, radius=radius), "a long, b long")


def table_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return signed bitmasks such that values within ``radius`` bits match under at least one.

    Larger inputs use more and longer keys to keep buckets small. This does not affect the links.
    """
    if not 0 <= radius < BITS // 4:
        raise ValueError(f"the radius must be from 0 to {BITS // 4 - 1}")
    num_blocks = radius + 1
    while num_fingerprints > _TARGET_BUCKET_ROWS * 2 ** (
        BITS * (num_blocks - radius) / num_blocks
    ):
        num_blocks += 1
    boundaries = [BITS * block // num_blocks for block in range(num_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    unsigned_masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - radius)
    ]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _link_tiles(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[tuple]:
    """Yield the edges within tiles, buffering each batch's last tile as it may be incomplete."""
    tiles = values = np.empty(0, np.int64)
    for batch in batches:
        tiles = np.concatenate([tiles, batch["tile"].to_numpy()])
        values = np.concatenate([values, batch["fingerprint"].to_numpy()])
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield _spanning_forest(
            tiles[:last_tile_start], values[:last_tile_start], radius
        )
        tiles = tiles[last_tile_start:]
        values = values[last_tile_start:]
    yield _spanning_forest(tiles, values, radius)


def _spanning_forest(tiles: np.ndarray, values: np.ndarray, radius: int) -> tuple:
    distinct, node_ids = np.unique(values, return_inverse=True)
    roots = np.arange(len(distinct))
    for left, right in find_close_pairs(
        values, np.searchsorted(tiles, tiles, "right"), radius
    ):
        roots = _union_components(roots, node_ids[left], node_ids[right])
    has_parent = roots != np.arange(len(distinct))
    return distinct[has_parent], distinct[roots[has_parent]]


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge components along edges ``(a, b)`` and map each node to its component's minimum node."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def find_close_pairs(
    values: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs ``i < j < ends[i]`` whose values differ in at most ``radius`` bits."""
    values = values.view(np.uint64)
    planes = _bit_planes(values)
    for start in range(0, len(values), _QUERIES_PER_STEP):
        rows = np.arange(start, min(start + _QUERIES_PER_STEP, len(values)))
        spans = (ends[rows] - 1) // _LANES - rows // _LANES + 1
        query = np.repeat(rows, spans)
        block = (
            query // _LANES
            + np.arange(len(query))
            - np.repeat(spans.cumsum() - spans, spans)
        )
        first_row = block * _LANES
        lane_masks = _lanes_below(ends[query] - first_row) & ~_lanes_below(
            query + 1 - first_row
        )
        matched, match_masks = _compare(
            planes, values[query], block, lane_masks, radius
        )
        hit, lane = np.nonzero(_unpack_bits(match_masks))
        yield query[matched[hit]], first_row[matched[hit]] + lane


def _compare(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of query-block pairs with a match among ``masks``.

    Each lane's counter is initialized so that it overflows when the distance exceeds the radius.
    """
    width = max(radius.bit_length(), 1)
    bias = (1 << width) - 1 - radius
    counter = [
        np.full_like(masks, _ALL_LANES if bias >> bit & 1 else 0)
        for bit in range(width)
    ]
    active = np.arange(len(queries))
    for first_bit in range(0, BITS, _PLANES_PER_STEP):
        query, block = queries[active], blocks[active]
        carries = [
            planes[bit, block] ^ -(query >> np.uint64(bit) & np.uint64(1))
            for bit in range(first_bit, first_bit + _PLANES_PER_STEP)
        ]
        for level in range(width):
            counter[level], carries = _carry_save(counter[level], carries)
        masks = masks & ~np.bitwise_or.reduce(carries)
        nonzero = np.flatnonzero(masks)
        active, masks, counter = (
            active[nonzero],
            masks[nonzero],
            [d[nonzero] for d in counter],
        )
    return active, masks


def _carry_save(
    digit: np.ndarray, addends: list[np.ndarray]
) -> tuple[np.ndarray, list]:
    """Add one-bit ``addends`` to a counter's ``digit`` in pairs, producing one carry per pair."""
    carries = []
    for a, b in zip_longest(addends[::2], addends[1::2], fillvalue=np.uint64(0)):
        half_sum = digit ^ a
        carries.append(digit & a | half_sum & b)
        digit = half_sum ^ b
    return digit, carries


def _bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose ``values`` so ``planes[bit, block]`` holds that bit of the block's 64 values."""
    bits = _unpack_bits(np.pad(values, (0, -len(values) % _LANES)))
    return (
        np.packbits(bits.T.ravel(), bitorder="little").view(np.uint64).reshape(BITS, -1)
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _lanes_below(counts: np.ndarray) -> np.ndarray:
    partial_mask = (
        np.uint64(1) << counts.clip(0, _LANES - 1).astype(np.uint64)
    ) - np.uint64(1)
    return np.where(counts >= _LANES, _ALL_LANES, partial_mask)

"""SimHash fingerprints over sliding word windows, in pure Spark SQL.

A fingerprint bit is set if it is set in more than half of the window's word hashes. The 64 bit
counters are packed into eight longs, one byte per counter. At each start offset, a single window is
extended a few words at a time and emits a fingerprint at every requested size. This needs only
column arithmetic, which supports codegen, whereas higher-order array functions are interpreted.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

# Each counter must leave the high bit of its byte clear.
MAX_WINDOW_WORDS = 64
# New words are first accumulated in nibbles, whose high bits must also stay clear.
_WORDS_AT_ONCE = 7

_EACH_BYTE = 0x0101010101010101
_EACH_NIBBLE = 0x1111111111111111
_LOW_NIBBLE_MASK = 0x0F0F0F0F0F0F0F0F
_COUNTS = [f"counts_{bit}" for bit in range(8)]


def window_fingerprints(
    segments: DataFrame, stride: int, start_limit: int, sizes: Sequence[int]
) -> DataFrame:
    """Return one row per complete window, adding ``start``, ``size`` and ``fingerprint``.

    ``segments`` must have a ``words`` array column, which is dropped. Windows start at multiples
    of ``stride`` below ``start_limit``. ``sizes`` must be in ascending order.
    """
    passthrough_cols = [name for name in segments.columns if name != "words"]
    last_start = f"least(greatest(length - {sizes[0]}, 0), {start_limit - 1})"
    windows = (
        _with_codegen_barrier(segments)
        .selectExpr(
            *passthrough_cols,
            "size(words) AS length",
            "transform(words, w -> xxhash64(w)) AS hashes",
        )
        .selectExpr("*", f"explode(sequence(0, {last_start}, {stride})) AS start")
        .selectExpr("*", *(f"0L AS {name}" for name in _COUNTS))
    )
    for prev_size, size in pairwise([0, *sizes]):
        for offset in range(prev_size, size, _WORDS_AT_ONCE):
            windows = _extend_windows(
                _with_codegen_barrier(windows),
                range(offset, min(offset + _WORDS_AT_ONCE, size)),
            )
        windows = windows.selectExpr(
            "*", f"{_majority_bits(size)} AS fingerprint_{size}"
        )
    fingerprints = ", ".join(f"fingerprint_{size}" for size in sizes)
    return (
        windows.selectExpr(
            "*", f"posexplode(array({fingerprints})) AS (which, fingerprint)"
        )
        .selectExpr("*", f"array({', '.join(map(str, sizes))})[which] AS size")
        .filter("start + size <= length")
        .select(*passthrough_cols, "start", "size", "fingerprint")
    )


def _extend_windows(windows: DataFrame, offsets: range) -> DataFrame:
    """Add the words at ``offsets`` from the window start. ``counts_n`` tracks bits n, n+8, etc."""
    passthrough_cols = [name for name in windows.columns if name not in _COUNTS]

    def build_nibble_sum(bit: int) -> str:
        terms = (
            f"(shiftright(hash_{offset}, {bit}) & {_EACH_NIBBLE}L)"
            for offset in offsets
        )
        return f"{' + '.join(terms)} AS added_{bit}"

    def build_byte_sum(bit: int) -> str:
        increment = f"shiftright(added_{bit % 4}, {bit // 4 * 4}) & {_LOW_NIBBLE_MASK}L"
        return f"counts_{bit} + ({increment}) AS counts_{bit}"

    hashes = (
        f"coalesce(get(hashes, start + {offset}), 0L) AS hash_{offset}"
        for offset in offsets
    )
    return (
        windows.selectExpr("*", *hashes)
        .selectExpr(*passthrough_cols, *_COUNTS, *map(build_nibble_sum, range(4)))
        .selectExpr(*passthrough_cols, *map(build_byte_sum, range(8)))
    )


def _majority_bits(size: int) -> str:
    """Build the fingerprint SQL for ``size`` words. The bias makes majority counts at least 64."""
    bias = (63 - size // 2) * _EACH_BYTE
    return " | ".join(
        f"shiftleft(shiftright({count_col} + {bias}L, 6) & {_EACH_BYTE}L, {bit})"
        for bit, count_col in enumerate(_COUNTS)
    )


def _with_codegen_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a single-row generator to split the generated code.

    Spark does not collapse projections across it and compiles what follows into a separate method.
    A single method for all sizes would exceed the JVM's 8,000-byte limit for JIT compilation.
    """
    return df.selectExpr("*", "explode(array(0)) AS fence").drop("fence")

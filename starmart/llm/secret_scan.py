"""Secret detection using regex patterns for known formats and entropy for random strings."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmart.llm.batches import map_texts, select_texts

ENTROPY = "entropy"


class SecretPattern(NamedTuple):
    """A regex for one kind of secret. Its ``group`` must match at least ``min_length`` characters.

    The pattern must behave the same in Python and in RE2, which is used to prefilter the texts.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


class CharacterClass(NamedTuple):
    """An alphabet and the entropy threshold, in bits, for ``window`` random characters from it.

    Only runs of the alphabet that contain a match of the ``applies`` pattern are checked.
    """

    alphabet: str
    window: int
    min_entropy: float
    applies: str = ""


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

# Words and paths can reach the entropy of short or single-case keys, but lack these character mixes.
_INNER_DIGIT = "[0-9][A-Za-z]"
_SHORT_MIXED_CASE = "^(?=.*[a-z])(?=.*[A-Za-z0-9][A-Z]).{,31}$"

# Hex, Base32 and Base64 (standard and URL-safe), then single-case alphanumerics and shorter keys,
# with entropy thresholds that about 99% of random windows reach.
CHARACTER_CLASSES = (
    CharacterClass("0-9A-Fa-f", window=24, min_entropy=3.0),
    CharacterClass("A-Z2-7", window=24, min_entropy=3.7),
    CharacterClass("A-Za-z0-9+/_-", window=24, min_entropy=4.0),
    CharacterClass("a-z0-9", window=16, min_entropy=3.1, applies=_INNER_DIGIT),
    CharacterClass("A-Z0-9", window=16, min_entropy=3.1, applies=_INNER_DIGIT),
    CharacterClass("0-9A-Fa-f", window=16, min_entropy=2.65, applies=_INNER_DIGIT),
    CharacterClass(
        "A-Za-z0-9+/_-", window=16, min_entropy=3.35, applies=_SHORT_MIXED_CASE
    ),
)

# High-entropy false positives: UUIDs, plain numbers, word-based identifiers, integrity hashes,
# placeholders and sequential characters.
ALLOW_LIST = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^[0-9/_-]+$",
    r"^([A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z0-9])|[0-9]*+[/_=-])++[0-9]*$",
    r"^[a-z]*+([0-9]*+[A-Z][a-z]{2,}+)++[0-9]*$",
    r"^sha(256|384|512)-",
    r"(?i)example|placeholder|changeme|xxxxxx",
    r"(?i)abcdefgh|01234567",
)


@dataclass(frozen=True)
class SecretScanner:
    """Secret detection rules. Each entropy candidate is searched for ``allow_list`` patterns."""

    shapes: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST
    candidate: str = "[A-Za-z0-9+/_=-]{16,}"

    def scan(self, texts: pa.Array) -> list[list]:
        secrets: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
        for kind, pattern, group, min_length in self.shapes:
            for row, text in _iter_matching_texts(texts, pattern):
                matches = re.finditer(pattern, text, re.ASCII)
                secrets[row] += [
                    (kind, *m.span()) for m in matches if len(m[group]) >= min_length
                ]
        for row, text in _iter_matching_texts(texts, self.candidate):
            is_covered = np.zeros(len(text), bool)
            for _, start, end in secrets[row]:
                is_covered[start:end] = True
            spans = self._random_looking(text)
            secrets[row] += [
                (ENTROPY, a, b) for a, b in spans if not is_covered[a:b].all()
            ]
        return [[sorted(spans, key=lambda span: span[1]) for spans in secrets]]

    def _random_looking(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.candidate, text):
            is_allowed = any(
                re.search(pattern, match[0]) for pattern in self.allow_list
            )
            if not is_allowed and any(
                _meets_entropy_threshold(match[0], c) for c in self.classes
            ):
                yield match.span()


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of ``kind``, ``start`` and ``end``.

    Offsets are zero-based code points, ``end`` is exclusive, and a pattern's span is its full match.
    Spans are sorted by start and then by pattern order. A candidate string is reported with kind
    ``entropy`` if any window of a character class meets that class's threshold, unless it is
    allow-listed or fully covered by pattern matches. Null and empty texts have no secrets. There is
    no shuffle, so each row is processed independently regardless of its id.
    """
    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return map_texts(select_texts(docs, "doc_id"), scanner.scan, schema)


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window of ``text``, in constant time per step."""
    weights = [count * log2(count) if count else 0.0 for count in range(window + 1)]
    counts = Counter(text[:window])
    total = sum(weights[count] for count in counts.values())
    yield log2(window) - total / window
    for outgoing, incoming in zip(text, text[window:], strict=False):
        for character, delta in ((outgoing, -1), (incoming, 1)):
            total += weights[counts[character] + delta] - weights[counts[character]]
            counts[character] += delta
        yield log2(window) - total / window


def _meets_entropy_threshold(candidate: str, char_class: CharacterClass) -> bool:
    alphabet, window, min_entropy, pattern = char_class
    runs = filter(
        re.compile(pattern).search, re.findall(f"[{alphabet}]{{{window},}}", candidate)
    )
    return any(
        entropy >= min_entropy
        for run in runs
        for entropy in window_entropies(run, window)
    )


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(
        row_indices.to_pylist(), texts.take(row_indices).to_pylist(), strict=True
    )

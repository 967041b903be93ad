"""Secret scanner tests. All keys, tokens and passwords are synthetic, most from random bytes."""

import random
import re
from base64 import b32encode, b64encode
from collections import Counter
from hashlib import sha256
from math import log2
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from uuid import UUID

import pyarrow as pa
import pytest

from starmart.llm import queries
from starmart.llm.secret_scan import SecretScanner, window_entropies
from tests.helpers import row_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, corpus

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_pattern_spans(text: str) -> list[tuple]:
    """Find secret spans with permissive regexes, then filter by minimum length."""
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 8
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32),
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def scan(*texts: str) -> list[list[tuple]]:
    return SecretScanner().scan(pa.array(texts))[0]


def test_sliding_window_entropy_matches_brute_force():
    text = "".join(random.Random(1).choices("aaaabbcdefgh", k=300))
    windows = (
        Counter(text[start : start + 24]).values() for start in range(len(text) - 23)
    )
    expected = [-sum(n / 24 * log2(n / 24) for n in counts) for counts in windows]
    assert list(window_entropies(text, 24)) == pytest.approx(expected)


@pytest.mark.parametrize(
    "spell", [b64encode, b32encode, lambda raw: raw.hex().upper().encode()]
)
def test_detects_full_span_of_nearly_all_random_keys(spell):
    rng = random.Random(2)
    keys = [spell(rng.randbytes(30)).decode() for _ in range(300)]
    detections = scan(*(f"clé: {key}." for key in keys))
    assert detections.count([("entropy", 5, 5 + len(keys[0]))]) >= 294


@pytest.mark.parametrize("length", [16, 20, 24, 31])
@pytest.mark.parametrize("letters", [ascii_lowercase, ascii_uppercase, "abcdef"])
def test_detects_single_case_keys(letters, length):
    rng = random.Random(5)
    detections = scan(
        *("".join(rng.choices(letters + digits, k=length)) for _ in range(1000))
    )
    assert detections.count([("entropy", 0, length)]) >= 970


@pytest.mark.parametrize("length", [16, 24])
def test_detects_short_mixed_case_keys(length):
    rng = random.Random(6)
    keys = (
        "".join(rng.choices(f"{ascii_letters}{digits}+/", k=length))
        for _ in range(1000)
    )
    assert scan(*keys).count([("entropy", 0, length)]) >= 970


def test_ignores_short_names_and_paths():
    names = [
        "uncopyrightables",
        "Base64EncoderUtil",
        "org/wiki/k8s/Setup",
        "x7-3141592653589793",
    ]
    assert [spans for spans in scan(*names) if spans] == []


def test_ignores_long_non_secret_strings():
    rng = random.Random(3)
    non_secrets = [
        str(UUID(bytes=rng.randbytes(16))),
        "sha256-" + b64encode(rng.randbytes(32)).decode(),
        "The_quick_brown_fox_jumps_over_the_lazy_dog",
        "AbstractSingletonProxyFactoryBeanWithQuickJump2",
        "31415926535897932384626433832",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        "q7Zp2Lx9Vb4Nm8Kd3EXAMPLEr6Tw1",
    ]
    assert [spans for spans in scan(*non_secrets) if spans] == []


def test_pattern_based_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(4)
    fragments = [
        "token",
        "ToKeN",
        "to\u212aen",
        "\u017fecret",
        "api_key",
        "apikey",
        "passwd",
        "=",
        ": ",
        '"',
        " = '",
        "AKIA",
        "ZZ99ZZ99ZZ9",
        "0f" * 8,
        "abcd",
        "\U0001f4fa",
        "\n",
        " ",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=80))) for n in range(300)
    ] + EDGE_CASE_ROWS
    corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    expected = []
    for doc_id, text in rows:
        spans = find_pattern_spans(text or "")
        counts = Counter(span[0] for span in spans)
        span_strings = [":".join(map(str, s)) for s in spans]
        digest = sha256(",".join(span_strings).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                counts["assign"],
                counts["access"],
                counts["hex"],
                digest,
                span_strings,
            )
        )
    assert all(sum(row[i] for row in expected) > 3 for i in (1, 2, 3))
    actual = queries.secret_spans(spark, str(tmp_path)).collect()
    assert row_multiset(expected) == row_multiset(
        (*row[:5], re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans))
        for row in actual
    )

"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "text_hash",
    "_doc_id",
    "fingerprint",
    "component",
    "kept",
    "removed",
    "line",
    "lines",
    "number",
    "words",
    "size",
    "start",
    "row",
    "label",
    "score",
    "count",
    "place",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random words with few repeats."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuñé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, word: str = "zzz") -> str:
    """Replace the words at ``positions`` in ``text`` with ``word``."""
    return " ".join(
        word if i in positions else original
        for i, original in enumerate(text.split(" "))
    )


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\r\x0b\x0c"),
    (903, "One"),
    (904, "Two\u00a0parts É\U0001f4fa\x00 \x1c\u2028 end"),
    (905, generate_text(905, 20_000)),
    (906, generate_text(906, 60)),
    (906, generate_text(906, 60)),
    (907, generate_text(907, 60)),
    (907, generate_text(908, 60)),
    (None, generate_text(909, 60)),
    (None, None),
    (-(2**63), generate_text(910, 60)),
]


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and the ``CLASHING_COLUMNS``."""
    docs_df = make_df(spark, rows, "doc_id bigint, text string").coalesce(2)
    return docs_df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def with_extra_columns(rows: Iterable[tuple]) -> list[tuple]:
    """Extend ``rows`` with the extra column values that ``corpus`` adds."""
    return [(*row, *["extra"] * len(CLASHING_COLUMNS)) for row in rows]


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    values = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*values.values(), strict=True))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components

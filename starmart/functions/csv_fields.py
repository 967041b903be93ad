"""The fields of one CSV line, as built-in expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# What spreadsheets and data-frame libraries write for a missing value.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def split_raw_fields(line: str, separator: str) -> Column:
    """The fields of the column ``line``, quotes still on, up to the first unclosed quote."""
    if len(separator) != 1 or separator == '"':
        raise ValueError(
            f"the separator must be one character and no quote, not {separator!r}"
        )
    cut = f"\\x{{{ord(separator):x}}}"
    # A doubled quote is the end of one quoted stretch and the start of the next. The possessive
    # repeat keeps matching linear in time and flat on the stack for any line length.
    field = f'(?:"[^"]*")*+(?!")[^{cut}]*'
    return F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(f"\\G({field}){cut}"), 1
    )


def has_unclosed_quote(line: str, fields: str, separator: str) -> Column:
    """Whether the raw ``fields`` stop short of the end of ``line``."""
    return F.octet_length(F.array_join(fields, separator)) < F.octet_length(line)


def unquoted(field: Column) -> Column:
    """The text of a raw field. A quote that does not open the field is plain text."""
    stretches = F.regexp_replace(field, r'\G"([^"]*)(?:(")(?=")|")', "$1$2")
    bare = F.replace(field, F.lit('"'))
    only_enclosed = field.endswith('"') & (
        F.octet_length(field) - F.octet_length(bare) == 2
    )
    return (
        F.when(~field.startswith('"'), field)
        .when(only_enclosed, bare)
        .otherwise(stretches)
    )


def null_if_missing(text: str, tokens: Sequence[str]) -> Column:
    """The column ``text``, or null where it is one of ``tokens``."""
    listed = ", ".join(
        "'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in tokens
    )
    return F.expr(f"IF({text} IN ({listed or 'NULL'}), NULL, {text})")


def parse_integer(text: str) -> Column:
    """The 32-bit integer that the column ``text`` holds, written like 1 or 1.0; otherwise null."""
    digits = rf"regexp_extract({text}, r'^([+-]?\d+)(?:\.0+)?\z', 1)"
    return F.expr(f"try_cast(IF({text} IN ('0', '1'), {text}, {digits}) AS INT)")

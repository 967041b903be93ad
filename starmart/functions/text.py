"""Locality parsing, length validation and text normalization."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schema import MAX_TEXT_LENGTH

# Localities have the format "City, Province". The parts are never trimmed and may be empty.
_CITY = "substring_index(locality, ', ', 1)"
_AFTER_CITY = (
    "IF(contains(locality, ', '), substring(locality, instr(locality, ', ') + 2), NULL)"
)
_PROVINCE = f"substring_index({_AFTER_CITY}, ', ', 1)"


def city() -> Column:
    """Return the first part of ``locality``."""
    return F.expr(_CITY)


def province() -> Column:
    """Return the second part of ``locality``, or null if it has only one."""
    return F.expr(_PROVINCE)


def has_extra_locality_parts() -> Column:
    """Check whether ``locality`` has more than two parts; false for null."""
    return F.expr(f"contains({_AFTER_CITY}, ', ') IS TRUE")


def is_city_and_province() -> Column:
    """Check whether ``locality`` has exactly two parts; false for null."""
    return F.expr(f"contains({_AFTER_CITY}, ', ') IS FALSE")


def has_oversized_locality_part() -> Column:
    """Check whether the city or province in ``locality`` exceeds ``MAX_TEXT_LENGTH``."""
    return any_exceeds_max_length("locality") & any_exceeds_max_length(_CITY, _PROVINCE)


def any_exceeds_max_length(*exprs: str) -> Column:
    """Check whether any of ``exprs`` exceeds the warehouse's character limit; false for nulls."""
    # The byte length is available without scanning the string and rules out nearly every value.
    conditions = (
        f"octet_length({expr}) > {MAX_TEXT_LENGTH} AND length({expr}) > {MAX_TEXT_LENGTH}"
        for expr in exprs
    )
    return F.expr(f"({' OR '.join(conditions)}) IS TRUE")


def normalize_text(text_col: str) -> Column:
    """Strip accents from ``text_col``, lowercase it and trim surrounding spaces.

    Spark has no Unicode decomposition, so this is the library's only Python UDF. It is nested so
    that it is pickled by value and executors do not need the package installed.
    """
    combining_marks = re.compile("[\u0300-\u036f]")

    def normalize(value: str) -> str:
        return (
            combining_marks.sub("", unicodedata.normalize("NFD", value))
            .lower()
            .strip(" ")
        )

    return F.pandas_udf(
        lambda texts: texts.map(normalize, na_action="ignore"), "string"
    )(text_col)

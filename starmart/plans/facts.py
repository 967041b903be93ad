"""Build fact rows from attempts: aggregate first, so surrogate key lookups run on far fewer rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmart.functions.measures import HAS_OUTCOME, outcome_counts
from starmart.operators.columns import sort_for_compression
from starmart.operators.joins import all_not_null, lookup_surrogate_key
from starmart.plans.staging import filter_valid_locations, with_calendar, with_location
from starmart.schema import (
    DEVICE,
    DIMENSIONS,
    FACT_KEY,
    GRAIN,
    LOCATION,
    MEASURES,
    PLATFORM,
    TIME,
    Dimension,
)
from starmart.sources.scratch import materialize
from starmart.sources.tables import Tables

# The grain before the locality is split. A two-part locality maps one-to-one to (city, province).
RAW_GRAIN = ("device_type", "locality", "quarter", "platform")

# RAW_GRAIN with the device type and platform replaced by their surrogate keys.
KEYED_GRAIN = (DEVICE.id_column, "locality", "quarter", PLATFORM.id_column)


def count_outcomes_by_group(
    log: DataFrame, per: Sequence[str] = (), by_ids: bool = False
) -> DataFrame:
    """Count ``successes`` and ``failures``, grouped by the ``per`` columns and the fact grain.

    Rows missing any of the five grain values are excluded. With ``by_ids``, group by the log's
    ``device_id`` and ``platform_id`` instead of the names, and leave ``locality`` unsplit for the
    caller to pass through ``filter_valid_locations``.
    """
    dated = with_calendar(log).filter(all_not_null(RAW_GRAIN))
    counts = dated.groupBy(*per, *(KEYED_GRAIN if by_ids else RAW_GRAIN)).agg(
        *outcome_counts()
    )
    return (
        counts
        if by_ids
        else filter_valid_locations(counts).select(*per, *GRAIN, *MEASURES)
    )


def build_fact_groups(
    log: DataFrame,
    per: Sequence[str] = (),
    keep_failure_only: bool = False,
    by_ids: bool = False,
) -> DataFrame:
    """Return the groups to load, dropping those with no successes unless ``keep_failure_only``."""
    groups = count_outcomes_by_group(log.filter(HAS_OUTCOME), per, by_ids)
    return groups if keep_failure_only else groups.filter("successes > 0")


def with_dimension_ids(
    df: DataFrame,
    star: Tables,
    spread_by: Sequence[str] = (),
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> DataFrame:
    """Look up each dimension's surrogate key from the grain columns; null if there is no match.

    The time id is the smallest in the quarter. It is stable as the dimension grows, so a later
    load of a group matches the fact row stored by an earlier load.
    """
    for dimension in dimensions:
        dim_df = star[dimension.table]
        df = lookup_surrogate_key(
            df, dim_df, dimension.lookup, dimension.id_column, spread_by
        )
    return df


def build_fact(
    log: DataFrame, star: Tables, keep_failure_only: bool = False
) -> DataFrame:
    """Build a log's fact batch: the grain columns, both measures and the four surrogate keys."""
    return with_dimension_ids(
        build_fact_groups(log, keep_failure_only=keep_failure_only), star
    )


def build_keyed_batch(
    log: DataFrame,
    star: Tables,
    spread_by: Sequence[str],
    keep_failure_only: bool = False,
) -> DataFrame:
    """Materialize ``build_fact`` without member names. ``spread_by`` columns identify log rows.

    Names dominate shuffle size, so device types and platforms are replaced by surrogate keys before
    aggregating. The location dimension is too large to broadcast and is joined after aggregating.
    """
    keyed_log = with_dimension_ids(
        log.drop(*FACT_KEY), star, spread_by, [PLATFORM, DEVICE]
    )
    groups = build_fact_groups(
        keyed_log, keep_failure_only=keep_failure_only, by_ids=True
    )
    sort_columns = ["quarter", DEVICE.id_column, PLATFORM.id_column, *MEASURES]
    valid_groups = filter_valid_locations(
        sort_for_compression(groups, *sort_columns, "locality")
    )
    batch = with_dimension_ids(valid_groups, star, dimensions=[TIME, LOCATION])
    return materialize(
        sort_for_compression(batch, TIME.id_column, *sort_columns, LOCATION.id_column)
    )


def tag_attempts(log: DataFrame, star: Tables) -> DataFrame:
    """Return each attempt's ``seq`` and its four surrogate keys, each looked up independently."""
    lookup_values = with_location(with_calendar(log)).selectExpr(
        "seq",
        "quarter",
        "IF(extra_pieces, NULL, city) AS city",
        "province",
        "platform",
        "device_type",
    )
    return with_dimension_ids(lookup_values, star, ["seq"]).select("seq", *FACT_KEY)

"""Load a backlog of files in one batch, with the same result as loading them one at a time.

A file's counts for a group overwrite those from files with lower numbers in their names, regardless
of arrival order. This holds across runs because ``file_ledger`` lists every processed file, and
each fact records the ``first_file`` and ``last_file`` that wrote it and its number of ``loads``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.columns import sort_for_compression, union_all
from starmart.operators.joins import lookup, lookup_surrogate_key
from starmart.operators.upsert import Upsert
from starmart.plans.dimensions import load_dimensions
from starmart.plans.fact_writes import upsert_fact
from starmart.plans.facts import KEYED_GRAIN, build_fact_groups, with_dimension_ids
from starmart.plans.reports import join_dimensions
from starmart.plans.staging import (
    build_file_records,
    get_loaded_rows,
    filter_valid_locations,
    with_file_status,
)
from starmart.schema import (
    DEVICE,
    FACT,
    FACT_ID,
    FACT_KEY,
    GRAIN,
    LOCATION,
    MEASURES,
    PLATFORM,
    TIME,
)
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize, scratch_scope
from starmart.sources.tables import LogFiles, Tables
from starmart.sources.warehouse import DEFAULT_BUCKETS, Draft, Release, Warehouse

FILE_LEDGER = "file_ledger"

_LEDGER_COLUMNS = (
    "file_name string, numbers array<bigint>, reasons array<string>, status string"
)
_LATEST_FILE_UPSERT = Upsert(
    FACT_ID,
    FACT_KEY,
    (*MEASURES, "first_file", "last_file", "loads"),
    {
        **{
            n: f"IF(last_file > incoming.last_file, {n}, incoming.{n})"
            for n in MEASURES
        },
        "first_file": "least(first_file, incoming.first_file)",
        "last_file": "greatest(last_file, incoming.last_file)",
        "loads": "coalesce(loads, 0) + incoming.loads",
    },
)


def create_tables(draft: Draft) -> None:
    """Create the star schema, file ledger and fact lineage columns if they do not exist."""
    draft.create_star_schema()
    draft.create(FILE_LEDGER, _LEDGER_COLUMNS)
    draft.add_columns(
        FACT, "first_file array<bigint>, last_file array<bigint>, loads bigint"
    )


def load_backlog(
    warehouse: Warehouse, source: LogFiles, num_buckets: int = DEFAULT_BUCKETS
) -> Release:
    """Load the files in ``source`` that the ledger does not list yet, and publish the result."""
    with scratch_scope():
        draft = warehouse.draft()
        create_tables(draft)
        load_new_files(draft, source, num_buckets)
        return draft.publish()


def load_new_files(
    draft: Draft, source: LogFiles, num_buckets: int = DEFAULT_BUCKETS
) -> None:
    """Record each new file as loaded or rejected, and apply the loaded ones to ``draft``.

    Files are identified by path, and a rejected file is revalidated if it is resubmitted. Besides
    invalid content, a file is rejected if its name has no sequence number (``no_number``), or has
    the same number as an already loaded file or a valid one that sorts earlier by name
    (``repeated_number``).
    """
    file_records_df = materialize(
        _new_ledger_records(build_file_records(source), draft[FILE_LEDGER])
    )
    if file_records_df.isEmpty():
        return
    log_df = get_loaded_rows(source, file_records_df)
    order = ["file_id", *(name for name in source.order if name != "file_id")]
    run_concurrently(
        draft.spark,
        lambda: draft.append(FILE_LEDGER, file_records_df.drop("file_id")),
        lambda: load_dimensions(draft, log_df, order),
    )
    upsert_fact(
        draft,
        materialize(_latest_writes(log_df, draft, order)),
        ["first_file_id", *GRAIN],
        _LATEST_FILE_UPSERT,
        num_buckets,
        describe=lambda new_df: _with_member_names(new_df, draft),
        complete=lambda updates_df: _with_file_numbers(updates_df, file_records_df),
    )


def read_loaded_groups(release: Release) -> DataFrame:
    """Return the facts loaded from files, with dimension values, measures and lineage columns."""
    fact_df = join_dimensions(release[FACT].filter("loads > 0"), release)
    return fact_df.select(*GRAIN, *MEASURES, "first_file", "last_file", "loads")


def _new_ledger_records(incoming_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Build ledger records, skipping files already loaded or rejected for the same reasons."""
    number_window = "PARTITION BY namesake"
    file_window = f"{number_window}, file_name"
    number_owner = (
        f"min(IF(status = 'loaded', (is_new, file_name), NULL)) OVER ({number_window})"
    )
    reasons = """CASE WHEN numbers IS NULL THEN array('no_number')
                      WHEN status = 'loaded' AND owner.file_name != file_name
                      THEN array('repeated_number')
                      ELSE array() END"""
    is_processed = f"""any(NOT is_new AND status = 'loaded') OVER ({file_window})
                  OR any(NOT is_new) OVER ({file_window}, reasons)"""
    return with_file_status(
        union_all([incoming_df.withColumn("is_new", F.lit(True)), ledger_df])
        .fillna(False, "is_new")
        .withColumn("namesake", F.expr("coalesce(string(numbers), file_name)"))
        .withColumn("owner", F.expr(number_owner))
        .withColumn("reasons", F.expr(f"concat(reasons, {reasons})"))
        .withColumn("settled", F.expr(is_processed))
        .filter("NOT settled")
        .select("file_id", "file_name", "numbers", "reasons")
    )


def _latest_writes(
    log_df: DataFrame, tables: Tables, spread_by: Sequence[str]
) -> DataFrame:
    """Return each group with its dimension ids, the counts from its latest file, and its lineage.

    Strings dominate shuffle size, so device types and platforms are replaced with their ids before
    aggregation. The location dimension is too large to broadcast, so it is joined afterwards.
    """
    keyed_df = with_dimension_ids(
        log_df.drop(*FACT_KEY), tables, spread_by, [PLATFORM, DEVICE]
    )
    groups_df = (
        build_fact_groups(keyed_df, per=["file_id"], by_ids=True)
        .groupBy(*KEYED_GRAIN)
        .agg(
            *(F.max_by(measure, "file_id").alias(measure) for measure in MEASURES),
            F.expr("min(file_id) AS first_file_id"),
            F.expr("max(file_id) AS last_file_id"),
            F.expr("count(*) AS loads"),
        )
    )
    low_cardinality_columns = [
        "quarter",
        "loads",
        *MEASURES,
        "first_file_id",
        "last_file_id",
    ]
    groups_df = sort_for_compression(
        groups_df,
        *low_cardinality_columns,
        PLATFORM.id_column,
        DEVICE.id_column,
        "locality",
    )
    valid_df = filter_valid_locations(groups_df).drop("locality")
    return with_dimension_ids(valid_df, tables, dimensions=[TIME, LOCATION])


def _with_member_names(updates_df: DataFrame, tables: Tables) -> DataFrame:
    for dimension in (PLATFORM, DEVICE):
        (key_column,) = dimension.key
        updates_df = lookup_surrogate_key(
            updates_df, tables[dimension.table], [dimension.id_column], key_column
        )
    return updates_df


def _with_file_numbers(updates_df: DataFrame, file_records_df: DataFrame) -> DataFrame:
    for column in ("first_file", "last_file"):
        numbers_df = file_records_df.selectExpr(
            f"file_id AS {column}_id", f"numbers AS {column}"
        )
        updates_df = lookup(updates_df, numbers_df, [f"{column}_id"])
    return updates_df

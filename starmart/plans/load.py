"""Batch load of connection logs into the star schema.

A file with any invalid row is rejected entirely. Accepted files insert their new members into the
dimensions, and their counts overwrite the stored counts of matching groups. Everything is published
in one release. The load is idempotent: reloading the same files changes no rows or ids.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.constraints import check_all_unique, require_no_violations
from starmart.operators.joins import all_not_null
from starmart.plans.dimensions import load_dimensions
from starmart.plans.fact_writes import FACT_UPSERT, upsert_fact
from starmart.plans.facts import build_fact, build_keyed_batch
from starmart.plans.reconciliation import compare_totals
from starmart.plans.reports import join_dimensions, store_status_view
from starmart.plans.staging import build_file_records, get_loaded_rows
from starmart.schema import (
    DEVICE,
    DIMENSIONS,
    FACT,
    FACT_KEY,
    GRAIN,
    MEASURES,
    PLATFORM,
    PRIMARY_KEYS,
    STATUS_VIEW,
    TIME,
)
from starmart.session import run_concurrently
from starmart.sources.csv_export import write_export
from starmart.sources.csv_logs import CsvFormat, read_csv_logs
from starmart.sources.scratch import materialize, scratch_scope
from starmart.sources.tables import LogFiles
from starmart.sources.warehouse import Draft, Release, Warehouse

LOAD_FILES = "last_load_files"
LOAD_TOTALS = "last_load_totals"
USAGE_EXPORT = "usage_export"


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a load.

    An interrupted load with a ``name`` resumes after the dimension step when rerun on the same
    files, and restarts if they have changed. With ``strict``, the load fails without publishing if
    any file is rejected. ``keep_failure_only`` also stores groups with no successes. If
    ``export_folder`` is set, the batch is exported there after the load is published.
    """

    name: str | None = None
    strict: bool = False
    keep_failure_only: bool = False
    export_folder: str | None = None
    export_headers: Mapping[str, str] | None = None


def run_etl(
    spark: SparkSession,
    csv_folder: str,
    warehouse_location: str,
    options: LoadOptions = LoadOptions(),
    dialect: CsvFormat = CsvFormat(),
) -> Release:
    """Load all CSV logs under ``csv_folder`` into the warehouse, creating it if needed.

    Besides the star schema and its status view, the release holds ``last_load_files`` (each file's
    status and rejection reasons), ``last_load_totals`` and a CSV export in its ``export_folder``.
    """
    with scratch_scope():
        source = read_csv_logs(spark, csv_folder, dialect)
        return load_log(
            Warehouse(spark, warehouse_location), source, options, account=True
        )


def load_log(
    warehouse: Warehouse,
    source: LogFiles,
    options: LoadOptions = LoadOptions(),
    account: bool = False,
) -> Release:
    """Load ``source`` and publish it. ``account`` adds reconciliation totals and a CSV export."""
    with scratch_scope():
        validated_draft = _with_file_records(warehouse, source, options)
        log = get_loaded_rows(source, validated_draft[LOAD_FILES])
        draft = _with_dimensions(validated_draft, source, options)
        batch = build_keyed_batch(log, draft, source.order, options.keep_failure_only)

        def export_batch(folder: str) -> None:
            export_df = _with_member_names(batch, draft).select(
                *GRAIN, *MEASURES, *FACT_KEY
            )
            write_export(export_df, folder, options.export_headers)

        def write_fact() -> None:
            _upsert_counts(draft, batch)
            run_concurrently(
                draft.spark,
                lambda: _ensure_status_view(draft),
                lambda: require_no_violations(
                    _find_key_violations(draft, batch, log, options)
                ),
            )

        def write_totals_and_export() -> None:
            loaded_files = draft[LOAD_FILES].filter("status = 'loaded'")
            draft.replace(LOAD_TOTALS, compare_totals(loaded_files, batch))
            draft.notes[USAGE_EXPORT] = draft.new_folder(USAGE_EXPORT)
            export_batch(export_folder(draft))

        run_concurrently(
            draft.spark, write_fact, *([write_totals_and_export] if account else [])
        )
        release = draft.publish()
        if options.export_folder:
            export_batch(options.export_folder)
        return release


def export_folder(release: Release) -> str:
    """Return the warehouse folder that holds the export of the release's last ``run_etl``."""
    return release.warehouse.root / release.notes[USAGE_EXPORT]


def prepare_dimensions(
    warehouse: Warehouse, source: LogFiles, options: LoadOptions
) -> Draft:
    """Run the first phase of a load: validate files and load dimensions, without publishing."""
    return _with_dimensions(
        _with_file_records(warehouse, source, options), source, options
    )


def _with_file_records(
    warehouse: Warehouse, source: LogFiles, options: LoadOptions
) -> Draft:
    draft = warehouse.draft()
    draft.create_star_schema()
    file_records = draft.replace(
        LOAD_FILES, build_file_records(source, with_digest=bool(options.name))
    )
    if options.strict:
        require_no_violations(
            {"rejected file": file_records.filter("status = 'rejected'")}
        )
    return draft


def _with_dimensions(draft: Draft, source: LogFiles, options: LoadOptions) -> Draft:
    """Load the dimensions, or resume a saved draft if its name and file record digest match."""
    file_records = draft[LOAD_FILES]
    label = options.name and f"{options.name}-{_digest(file_records)}"
    if label and (saved_draft := draft.warehouse.saved_draft(label)):
        return saved_draft
    load_dimensions(draft, get_loaded_rows(source, file_records), source.order)
    if label:
        draft.save(label)
    return draft


def _digest(file_records: DataFrame) -> str:
    return (
        file_records.select(
            F.hex(F.bit_xor(F.xxhash64(F.to_json(F.struct("*")))))
        ).first()[0]
        or "0"
    )


def _upsert_counts(draft: Draft, batch: DataFrame) -> None:
    """Upsert the batch. On a rerun, diff it against the fact table and write only the changes.

    Matching file records are only a hint that a diff is worthwhile; the diff decides what to write.
    """
    if LOAD_FILES in draft.base and _digest(draft.base[LOAD_FILES]) == _digest(
        draft[LOAD_FILES]
    ):
        batch = materialize(FACT_UPSERT.outstanding(draft[FACT], batch))
        if batch.isEmpty():
            return
    upsert_fact(
        draft,
        batch,
        GRAIN,
        describe=lambda new_rows: _with_member_names(materialize(new_rows), draft),
    )


def _ensure_status_view(draft: Draft) -> None:
    """Build the view if missing. A draft drops it when a base table changes, so it is never stale."""
    if STATUS_VIEW not in draft:
        store_status_view(draft)


def _with_member_names(batch: DataFrame, draft: Draft) -> DataFrame:
    """Add dimension member names. The batch carries its own quarter, as its time id may be null."""
    return join_dimensions(
        batch, draft, [d for d in DIMENSIONS if d != TIME], "left"
    ).drop(*PLATFORM.attributes, *DEVICE.attributes)


def _find_key_violations(
    draft: Draft, batch: DataFrame, log: DataFrame, options: LoadOptions
) -> dict[str, DataFrame]:
    """Return this load's key violations. Duplicates left by earlier loads must not block it.

    The batch's ids come from the dimensions, so only a null id can violate a foreign key. Loads
    never backfill the quarter of a day stored without one, so a null time id is allowed.
    """
    primary_keys = {
        f"{table} id": draft[table].select(key) for table, key in PRIMARY_KEYS.items()
    }
    natural_keys = {d.table: draft.added(d.table).select(*d.key) for d in DIMENSIONS}
    required_ids = [name for name in FACT_KEY if name != TIME.id_column]
    has_null_id = f"NOT ({all_not_null(required_ids)})"
    orphans = batch.filter(has_null_id)
    if not orphans.isEmpty():
        # Rebuild from the log, since only it still has the names of the unmatched members.
        orphans = build_fact(log, draft, options.keep_failure_only).filter(has_null_id)
    return {
        "unique key": check_all_unique(
            {**primary_keys, **natural_keys, "batch": batch.select(*FACT_KEY)},
            primary_keys,
        ),
        "foreign key": orphans,
    }

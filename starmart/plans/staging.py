"""Stage raw attempts and validate rows and files before loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import text
from starmart.functions.dates import extract_date_parts, parse_date
from starmart.functions.measures import failure_flag, outcome_counts
from starmart.operators.columns import with_columns_evaluated_once
from starmart.operators.constraints import reasons
from starmart.operators.joins import semi_join_null_safe, anti_join_null_safe
from starmart.schema import ATTEMPT_COLUMNS, MEASURES
from starmart.session import run_concurrently
from starmart.sources.tables import LogFiles
from starmart.sources.warehouse import Warehouse

STAGED_COLUMNS = (
    "seq",
    "day",
    "month",
    "year",
    "quarter",
    "city",
    "province",
    "platform",
    "success",
    "failed",
    "device_type",
    "os",
)
QUARANTINE_TABLE = "log_quarantine"
ACCEPTED_LOG_TABLE = "accepted_log"
FILE_VALIDATION_TABLE = "file_verdicts"


def with_event_day(df: DataFrame) -> DataFrame:
    """Add ``event_day``, parsed from ``event_date``; null if the date is invalid."""
    return with_columns_evaluated_once(df, event_day=parse_date("event_date"))


def with_calendar(df: DataFrame) -> DataFrame:
    """Add ``event_day`` and its ``day``, ``month``, ``year`` and ``quarter``."""
    return with_event_day(df).withColumns(extract_date_parts("event_day"))


def with_location(df: DataFrame) -> DataFrame:
    """Split ``locality`` into ``city`` and ``province``, and add the ``extra_pieces`` flag."""
    return with_columns_evaluated_once(
        df,
        city=text.city(),
        province=text.province(),
        extra_pieces=text.has_extra_locality_parts(),
    )


def filter_valid_locations(df: DataFrame) -> DataFrame:
    """Keep rows whose ``locality`` has exactly two parts, adding ``city`` and ``province``."""
    return (
        with_location(df)
        .filter("province IS NOT NULL AND NOT extra_pieces")
        .drop("extra_pieces")
    )


def with_validation_flags(log: DataFrame) -> DataFrame:
    """Add ``bad_date``, ``bad_locality`` and ``long_text``, plus ``faulty``, true if any is set.

    Other nulls, single-part localities and unexpected success values are not validation errors.
    """
    flagged = with_columns_evaluated_once(
        log,
        bad_date=parse_date("event_date").isNull(),
        bad_locality=text.has_extra_locality_parts(),
        long_text=text.any_exceeds_max_length("platform", "device_type", "os")
        | text.has_oversized_locality_part(),
    )
    return flagged.withColumn("faulty", F.expr("bad_date OR bad_locality OR long_text"))


def get_invalid_rows(log: DataFrame) -> DataFrame:
    """Return the rows that fail validation, unchanged, with their rejection ``reasons``."""
    error_conditions = {
        name: name for name in ("bad_date", "bad_locality", "long_text")
    }
    return (
        with_validation_flags(log)
        .filter("faulty")
        .select(*log.columns, reasons(error_conditions))
    )


def stage(log: DataFrame) -> DataFrame:
    """Return the rows that pass validation, with date parts, city, province and a failure flag."""
    return (
        with_location(with_calendar(log))
        .filter("event_day IS NOT NULL AND NOT extra_pieces")
        .filter(
            ~text.any_exceeds_max_length(
                "city", "province", "platform", "device_type", "os"
            )
        )
        .withColumn("failed", failure_flag())
        .select(*STAGED_COLUMNS)
    )


def stage_with_quarantine(warehouse: Warehouse, log: DataFrame) -> DataFrame:
    """Append invalid rows to ``log_quarantine`` and return the staged valid rows."""
    with warehouse.draft() as draft:
        draft.append_unlisted(QUARANTINE_TABLE, get_invalid_rows(log))
    return stage(log)


def summarize_file_validation(log: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each file's row count, error counts by type, ``extra_aggs`` and ``accepted`` flag."""
    counts = (
        with_validation_flags(log)
        .groupBy("file_id")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(bad_date) AS bad_dates"),
            F.expr("count_if(bad_locality) AS bad_localities"),
            F.expr("count_if(long_text) AS long_texts"),
            *extra_aggs,
        )
    )
    return counts.withColumn(
        "accepted", F.expr("bad_dates + bad_localities + long_texts = 0")
    )


def build_file_records(source: LogFiles, with_digest: bool = False) -> DataFrame:
    """Build one record per file in a single pass over the rows.

    Each has the columns of ``LogFiles.files``, a ``status`` of "loaded" or "rejected", the file's
    ``successes`` and ``failures`` and, if ``with_digest`` is set, a ``digest`` of its rows.
    """
    error_conditions = {
        "bad_date": "bad_dates > 0",
        "bad_locality": "bad_localities > 0",
        "long_text": "long_texts > 0",
    }
    # xxhash64 skips nulls, so hash each column separately first to preserve its position.
    row_hash = F.xxhash64(*source.order, *map(F.xxhash64, ATTEMPT_COLUMNS))
    digest = F.bit_xor(F.when(F.lit(with_digest), row_hash))
    summary = summarize_file_validation(
        source.rows, *outcome_counts(), digest.alias("digest")
    ).select("file_id", reasons(error_conditions).alias("faults"), *MEASURES, "digest")
    if source.files is None:
        metadata_exprs = [
            "string(NULL) AS file_name",
            "array(file_id) AS numbers",
            "faults AS reasons",
        ]
    else:
        summary = source.files.join(summary, "file_id", "left")
        metadata_exprs = [
            "file_name",
            "numbers",
            "coalesce(faults, reasons) AS reasons",
        ]
    return with_file_status(
        summary.selectExpr("file_id", *metadata_exprs, *MEASURES, "digest")
    )


def with_file_status(files: DataFrame) -> DataFrame:
    """Set ``status`` to "loaded" if a file has no rejection ``reasons``, otherwise "rejected"."""
    return files.withColumn(
        "status", F.expr("IF(size(reasons) = 0, 'loaded', 'rejected')")
    )


def get_loaded_rows(source: LogFiles, file_records: DataFrame) -> DataFrame:
    """Return the rows of files marked as loaded in ``file_records``, excluding unlisted files."""
    return source.rows.join(
        file_records.filter("status = 'loaded'"), "file_id", "left_semi"
    )


def validate_files(warehouse: Warehouse, log: DataFrame) -> DataFrame:
    """Write the per-file validation summary to ``file_verdicts`` and return it.

    The same release appends the invalid rows to ``log_quarantine`` and overwrites ``accepted_log``
    with all rows of the accepted files.
    """
    with warehouse.draft() as draft:
        summary = draft.replace(FILE_VALIDATION_TABLE, summarize_file_validation(log))
        rejected = summary.filter("NOT accepted")
        invalid_rows = get_invalid_rows(semi_join_null_safe(log, rejected, ["file_id"]))
        run_concurrently(
            draft.spark,
            lambda: draft.append_unlisted(QUARANTINE_TABLE, invalid_rows),
            lambda: draft.replace(
                ACCEPTED_LOG_TABLE, anti_join_null_safe(log, rejected, ["file_id"])
            ),
        )
    return summary

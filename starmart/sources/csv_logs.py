"""Read a folder of CSV connection logs whose column layout varies by file.

Spark's CSV source applies one column order to all files and ignores unclosed quotes, so the files
are scanned once as text and tokenized into fields. Large files are split across tasks. Column
positions are resolved afterwards from one summary row per input split.

Files are sorted by the numbers in their names, compared element-wise, and then by name:
``log-2024-1-15.csv`` comes before ``log-2024-2-1.csv``, and names without a number come last. A
file too large for a single write may be delivered as a ``file_id=<id>`` folder of part files, which
are concatenated in name order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starmart.functions import csv_fields
from starmart.operators.columns import union_all, with_columns_evaluated_once
from starmart.operators.constraints import reasons
from starmart.operators.joins import broadcast_if_small
from starmart.operators.numbering import number_rows
from starmart.schema import ATTEMPT_COLUMNS
from starmart.sources.files import Folder
from starmart.sources.scratch import materialize
from starmart.sources.tables import LogFiles

# Maps each column name to its header in the source CSV files.
HEADERS = {
    "event_date": "Fecha",
    "locality": "Localidad",
    "platform": "Plataforma",
    "success": "Conexion Exitosa",
    "device_type": "Dispositivo",
    "os": "Sistema Operativo",
}

_PART_FILE_PATTERN = r"(/file_id=(-?\d+))/[^/]+$"
_MARKERS = ("_SUCCESS",)


@dataclass(frozen=True)
class CsvFormat:
    """CSV options that vary by producer. Files must be UTF-8, with one record per line."""

    separator: str = ","
    missing_tokens: Sequence[str] = csv_fields.MISSING_TOKENS


def read_csv_logs(
    spark: SparkSession, folder: str, dialect: CsvFormat = CsvFormat()
) -> LogFiles:
    """Read the well-formed files under ``folder`` and report rejection reasons for the rest."""
    return parse_lines(read_file_lines(spark.read, folder), folder, dialect)


def read_file_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read all lines under ``folder``, with their source ``path`` and input split offset."""
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).selectExpr(
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block_start",
    )


def parse_lines(
    lines_df: DataFrame, folder: str, dialect: CsvFormat = CsvFormat()
) -> LogFiles:
    """Parse complete files from ``read_file_lines`` into typed rows, numbered by ``record_no``.

    A malformed file yields no rows. Possible rejection reasons are ``not_utf8``,
    ``missing_columns``, ``too_many_fields`` and ``unclosed_quote``. Files in ``folder`` that Spark
    skips are also reported, as ``empty_file`` or, for a leading ``_`` or ``.``, as ``hidden_name``.

    ``file_id`` is the number in the file name if every well-formed file has exactly one and it is
    unique. Otherwise it is the file's rank among the well-formed files. The sort order is the same
    in both cases.
    """
    fields_df = materialize(_parse_fields(lines_df, dialect))
    splits_df = materialize(
        _summarize_splits(
            fields_df, _find_skipped_files(lines_df.sparkSession, folder), dialect
        )
    )
    is_valid = "size(reasons) = 0"
    split_count, has_missing_ids = (
        splits_df.filter(is_valid)
        .selectExpr("count(*)", "any(file_id IS NULL)")
        .first()
    )
    if has_missing_ids:
        files_df = splits_df.filter(f"opens_file AND {is_valid}").select(
            "file_name", "numbers"
        )
        ranked_df = number_rows(
            files_df, [F.asc_nulls_last("numbers"), "file_name"], "file_id"
        )
        file_ids_df = ranked_df.select("file_name", "file_id")
        splits_df = materialize(
            splits_df.drop("file_id").join(file_ids_df, "file_name", "left")
        )

    lookup_df = splits_df.filter(is_valid).select(
        "split", "file_id", "shift", *(f"{n}_at" for n in HEADERS)
    )
    projected_df = (
        fields_df.join(broadcast_if_small(lookup_df, split_count), "split")
        .filter("slot + shift > 0")
        .selectExpr(
            "file_id",
            "slot + shift AS record_no",
            *(f"get(fields, {name}_at - 1) AS {name}" for name in HEADERS),
        )
    )
    records_df = (
        projected_df.withColumns(
            {name: csv_fields.unquoted(F.col(name)) for name in HEADERS}
        )
        .withColumns(
            {n: csv_fields.null_if_missing(n, dialect.missing_tokens) for n in HEADERS}
        )
        .withColumn("success", csv_fields.parse_integer("success"))
    )
    return LogFiles(
        with_columns_evaluated_once(
            records_df, **{name: F.col(name) for name in ATTEMPT_COLUMNS}
        ),
        ("file_id", "record_no"),
        splits_df.filter("opens_file").select(
            "file_id", "file_name", "numbers", "reasons"
        ),
    )


def _parse_fields(lines_df: DataFrame, dialect: CsvFormat) -> DataFrame:
    """Tokenize each line, including headers, into raw ``fields`` and flag parse errors.

    ``slot`` is a consecutive line index within a split. It starts at an arbitrary value and is null
    for blank lines. Only candidate header lines retain their raw text, in ``heading``.
    """
    return (
        lines_df.selectExpr(
            "*", "IF(ltrim(line) = '', NULL, monotonically_increasing_id()) AS slot"
        )
        .withColumn("fields", csv_fields.split_raw_fields("line", dialect.separator))
        .withColumns(
            {
                "split": F.xxhash64("path", "block_start"),
                "heading": F.when(
                    F.col("line").contains(HEADERS["event_date"]), F.col("line")
                ),
                "width": F.array_size("fields"),
                "unclosed": csv_fields.has_unclosed_quote(
                    "line", "fields", dialect.separator
                ),
                "garbled": ~F.is_valid_utf8("line"),
            }
        )
        .drop("line")
    )


def _find_skipped_files(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``path`` of each file that Spark skips, with the reason in ``unread``."""
    folder, skip_reasons = Folder(spark, location), {}
    for name, size in folder.file_sizes().items():
        parts = name.split("/")
        is_hidden = any(
            part[:1] == "." or (part[:1] == "_" and "=" not in part) for part in parts
        )
        if (is_hidden or not size) and parts[-1] not in _MARKERS:
            skip_reasons[folder / name] = "hidden_name" if is_hidden else "empty_file"
    columns = {"path": list(skip_reasons), "unread": list(skip_reasons.values())}
    return spark.createDataFrame(
        pa.table(columns, pa.schema(dict.fromkeys(columns, pa.string())))
    )


def _with_file_identity(paths_df: DataFrame) -> DataFrame:
    """Add ``file_name`` and the ``numbers`` in it (null if there are none or any exceeds int64)."""
    is_part_file = F.col("path").rlike(_PART_FILE_PATTERN) & F.expr(
        "unread IS DISTINCT FROM 'hidden_name'"
    )
    # Strip extensions so that the digit in .bz2, for example, is not parsed as a file number.
    stem = F.regexp_replace(F.substring_index("path", "/", -1), r"\.[a-z]\w*", "")
    digit_groups = F.when(
        is_part_file, F.array(F.regexp_extract("path", _PART_FILE_PATTERN, 2))
    ).otherwise(F.regexp_extract_all(stem, F.lit(r"\d+"), 0))
    file_name = F.when(
        is_part_file, F.regexp_replace("path", _PART_FILE_PATTERN, "$1")
    ).otherwise(F.col("path"))
    has_valid_numbers = (
        "size(numbers) > 0 AND size(array_compact(numbers)) = size(numbers)"
    )
    return paths_df.withColumns(
        {"file_name": file_name, "numbers": digit_groups.try_cast("array<bigint>")}
    ).withColumn("numbers", F.expr(f"IF({has_valid_numbers}, numbers, NULL)"))


def _summarize_splits(
    fields_df: DataFrame, skipped_df: DataFrame, dialect: CsvFormat
) -> DataFrame:
    """Return one row per input split with its file, column positions and file-level errors.

    ``shift`` is the offset added to ``slot`` to get the record number. ``file_id`` is null if it
    cannot be derived from the file name.
    """
    line_stats_df = (
        fields_df.groupBy("path", "block_start", "split", "heading")
        .agg(
            F.expr("count(slot) AS lines"),
            F.expr("min(slot) AS first_slot"),
            *(F.max(name).alias(name) for name in ("width", "unclosed", "garbled")),
        )
        .withColumn("path", F.expr("url_decode(replace(path, '+', '%2B'))"))
    )
    file_number_window = "PARTITION BY namesake"
    file_window = f"{file_number_window}, file_name"
    ordered_window = (
        f"{file_window} ORDER BY length(path), path, block_start, first_slot NULLS LAST"
    )
    unbounded_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    splits_df = (
        _with_file_identity(union_all([line_stats_df, skipped_df]))
        .withColumn("namesake", F.expr("coalesce(string(numbers), file_name)"))
        .selectExpr(
            "split",
            "file_name",
            "numbers",
            f"min(file_name) OVER ({file_number_window}) = max(file_name) OVER ({file_number_window}) AS unshared",
            f"sum(lines) OVER ({ordered_window}) - lines - first_slot AS shift",
            f"row_number() OVER ({ordered_window}) = 1 AS opens_file",
            f"lag(split) OVER ({ordered_window}) IS DISTINCT FROM split AS opens_split",
            f"first(IF(lines > 0, coalesce(heading, ''), NULL), true) OVER ({unbounded_window}) AS header",
            f"IF(count(split) OVER ({unbounded_window}) = 0, unread, NULL) AS unread",
            *(
                f"max({name}) OVER ({unbounded_window}) AS {name}"
                for name in ("width", "unclosed", "garbled")
            ),
        )
        .filter("opens_file OR opens_split")
        .withColumn("header", F.regexp_replace("header", "^\ufeff", ""))
    )
    header_names = F.transform(
        csv_fields.split_raw_fields("header", dialect.separator), csv_fields.unquoted
    )
    column_positions = {
        name: f"int(array_position(names, '{header}'))"
        for name, header in HEADERS.items()
    }
    has_required_columns = (
        f"(least({', '.join(column_positions.values())}) > 0) IS TRUE"
    )
    rejection_rules = {
        "hidden_name": "unread = 'hidden_name'",
        "empty_file": "unread = 'empty_file'",
        "not_utf8": "garbled",
        "missing_columns": f"unread IS NULL AND NOT {has_required_columns}",
        "too_many_fields": f"{has_required_columns} AND width > size(names)",
        "unclosed_quote": f"{has_required_columns} AND unclosed",
    }
    return splits_df.select("*", header_names.alias("names")).select(
        "split",
        "file_name",
        "numbers",
        "shift",
        "opens_file",
        F.expr("IF(unshared AND size(numbers) = 1, numbers[0], NULL) AS file_id"),
        *(
            F.expr(f"{position} AS {name}_at")
            for name, position in column_positions.items()
        ),
        reasons(rejection_rules),
    )

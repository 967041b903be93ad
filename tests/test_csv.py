"""Tests for CSV log ingestion and CSV export. The malformed files are synthetic."""

import csv
import gzip
import itertools
import random

import pytest

from starmart import CsvFormat, read_csv_logs
from starmart.sources.csv_export import read_export, write_export
from starmart.sources.line_archive import restore_files
from tests.awkward_tables import CSV_FILES, HEADER, LINE
from tests.helpers import row_multiset, make_df, collect_tuples, write_csv

ROW = ("2023-01-05", "Alba, Norte", "Uno", 1, "TV-A", "OS-1")


def reasons(logs) -> dict:
    return {row.file_name.rsplit("/")[-1]: row.reasons for row in logs.files.collect()}


def test_reports_rejection_reason_for_each_malformed_file(spark, tmp_path):
    for file_id, lines in CSV_FILES.items():
        if file_id > 0:
            (tmp_path / f"{file_id}.csv").write_text("\n".join(lines), encoding="utf-8")
    reasons_by_file = reasons(read_csv_logs(spark, str(tmp_path)))
    assert {
        name: file_reasons
        for name, file_reasons in reasons_by_file.items()
        if file_reasons
    } == {
        "4.csv": ["missing_columns"],
        "5.csv": ["too_many_fields"],
        "6.csv": ["unclosed_quote"],
        "7.csv": ["unclosed_quote"],
        "8.csv": ["missing_columns"],
        "11.csv": ["missing_columns"],
    }
    assert reasons_by_file["3.csv"] == []


def test_file_split_across_tasks_preserves_order_and_content(
    spark, tmp_path, configure
):
    rng = random.Random(5)

    def make_text() -> str:
        return "".join(rng.choices("ab ,\"\\'ñ\t\U0001f4fa", k=rng.randint(1, 6)))

    rows = [
        (make_text(), make_text(), make_text(), number, make_text(), make_text())
        for number in range(1, 801)
    ]
    rows[400] = ('"' * 30_001, *rows[400][1:])
    write_csv(tmp_path / "7.csv", rows)
    write_csv(tmp_path / "8.csv", [*rows, (*ROW, "one too many")])
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )

    logs = read_csv_logs(spark, str(tmp_path))
    assert row_multiset(logs.rows) == row_multiset((7, row[3], *row) for row in rows)


def test_large_archived_file_is_restored_as_parts_and_read_as_one_file(
    spark, tmp_path, configure
):
    lines = [
        "",
        *[" "] * 40,
        HEADER,
        *(f"d,l,p,{number},t,o" for number in range(1, 160)),
    ]
    archive_df = make_df(
        spark, [(-9, n, line) for n, line in enumerate(lines, 1)], "csv_lines"
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    restore_files(archive_df, str(tmp_path / "logs"), min_piece_lines=10)

    assert len(list(tmp_path.glob("logs/file_id=-9/part*"))) > 4
    log_df = read_csv_logs(spark, str(tmp_path / "logs")).rows
    expected = [(-9, number, number) for number in range(1, 160)]
    assert row_multiset(
        log_df.select("file_id", "record_no", "success")
    ) == row_multiset(expected)


def test_single_number_in_file_name_is_used_as_file_id(spark, tmp_path):
    write_csv(tmp_path / "in 3" / "log+% 20240105.csv", [ROW])
    (tmp_path / "v2.csv.gz").write_bytes(gzip.compress(f"{HEADER}\n{LINE}".encode()))
    (tmp_path / "README.txt").write_text("Logs of January")
    logs = read_csv_logs(spark, str(tmp_path))
    assert row_multiset(logs.rows) == row_multiset([(2, 1, *ROW), (20240105, 1, *ROW)])
    assert "log+% 20240105.csv" in reasons(logs)


@pytest.mark.parametrize(
    "stray", [[], ["README.txt"]], ids=["alone", "beside a stray file"]
)
def test_files_are_sorted_by_numeric_name_components(spark, tmp_path, stray):
    names = [
        "east-1.csv",
        "west-1.csv",
        "log-1-100.csv",
        "log-2.csv",
        "log-10.csv",
        "log-2024-1-15.csv",
        "log-2024-2-1.csv",
        "log-2024-11-5.csv",
        "north.csv",
    ]
    for name in names:
        write_csv(tmp_path / name, [(*ROW[:-1], name)])
    for name in stray:
        (tmp_path / name).write_text("Logs of 2024")

    log_df = read_csv_logs(spark, str(tmp_path)).rows
    assert sorted(collect_tuples(log_df.select("file_id", "os"))) == list(
        enumerate(names, 1)
    )


def test_reports_rejection_reason_for_hidden_empty_and_non_utf8_files(spark, tmp_path):
    for name in ("1.csv", "_2.csv", "_upload/5.csv"):
        write_csv(tmp_path / name, [ROW])
    for name in ("3.csv", "_SUCCESS"):
        (tmp_path / name).touch()
    (tmp_path / "4.csv").write_text(
        f"{HEADER}\n{LINE.replace('Alba', 'Paraná')}", "latin-1"
    )

    logs = read_csv_logs(spark, str(tmp_path))
    assert collect_tuples(logs.rows) == [(1, 1, *ROW)]
    assert reasons(logs) == {
        "1.csv": [],
        "_2.csv": ["hidden_name"],
        "3.csv": ["empty_file"],
        "4.csv": ["not_utf8"],
        "5.csv": ["hidden_name"],
    }


def test_supports_custom_separator_and_null_values(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        HEADER.replace(",", "|") + '\n?|A, B|"x|y"|0.0|NA|it\'s\n'
    )
    log_df = read_csv_logs(spark, str(tmp_path), CsvFormat("|", ["?", "it's"])).rows
    assert collect_tuples(log_df) == [(1, 1, None, "A, B", "x|y", 0, "NA", None)]
    with pytest.raises(ValueError, match="separator"):
        read_csv_logs(spark, str(tmp_path), CsvFormat("||"))


def test_export_round_trips_special_characters_and_nulls(spark, tmp_path):
    characters = [
        "",
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "#",
        "\t",
        "\0",
        "ñ",
        "\U0001f4fa",
    ]
    texts = [
        None,
        "NULL",
        "x" * 5000,
        *map("".join, itertools.product(characters, repeat=3)),
    ]
    rows = [(text, None if n % 2 else n, text) for n, text in enumerate(texts)] + [
        (None,) * 3
    ]
    schema = "first string, n bigint, last string"
    write_export(make_df(spark, rows, schema), str(tmp_path))
    assert row_multiset(read_export(spark, str(tmp_path), schema)) == row_multiset(rows)


def test_readers_see_only_latest_complete_export(spark, tmp_path):
    for text in ("old", ' "new", too '):
        df = make_df(spark, [(text, None)], "name string, n int").coalesce(1)
        write_export(df, str(tmp_path), {"name": "Nombre"})
    (tmp_path / "export-0000000003").mkdir()

    (part_file,) = max(tmp_path.glob("export-*/_SUCCESS")).parent.glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [["Nombre", "n"], [' "new", too ', ""]]
    assert collect_tuples(
        read_export(spark, str(tmp_path), df.schema)
    ) == collect_tuples(df)

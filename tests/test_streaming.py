"""Tests that streaming results are independent of arrival order and recover from any crash."""

import re
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starmart.plans.backlog import FILE_LEDGER
from starmart.plans.staging import get_invalid_rows, stage
from starmart.queries import streams
from starmart.queries.shared_sql import LOG
from starmart.queries.workspace import read, read_log, create_working_copy
from starmart.streaming import counters, loads, replay, sessions
from starmart.streaming.replay import replay_rows
from starmart.streaming.sink import StreamTarget
from tests.helpers import (
    make_attempt,
    row_multiset,
    executed_plan,
    fetch_duckdb_rows,
    make_df,
    collect_tuples,
    make_log,
    capture_plans,
    write_csv,
)


@pytest.fixture
def out_of_order(monkeypatch):
    """Patch replays to assign rows, or whole files, to deliveries pseudo-randomly."""

    def with_random_delivery(df, order_col, num_deliveries):
        salt_cols = [] if order_col == "file_id" else [F.monotonically_increasing_id()]
        return df.withColumn(
            "delivery", F.pmod(F.xxhash64(order_col, *salt_cols), F.lit(num_deliveries))
        )

    monkeypatch.setattr(replay, "_with_delivery", with_random_delivery)


@pytest.fixture
def draining(warehouse):
    """Return a target whose streams process all available data and then stop."""
    return StreamTarget(warehouse, {"availableNow": True})


def run_batches(target, start_query, batches):
    """Run an ``availableNow`` query for each batch and return the release after each run."""
    input_dir = target.warehouse.root / "inbox"
    releases = []
    for batch_df in batches:
        batch_df.write.parquet(input_dir, mode="append")
        stream_df = batch_df.sparkSession.readStream.schema(batch_df.schema).parquet(
            input_dir
        )
        start_query(target, stream_df).awaitTermination()
        releases.append(target.warehouse.current())
    return releases


def get_table_history(warehouse, table, columns):
    """Return the rows of ``table`` in every release, oldest first."""
    release_numbers = range(1, warehouse.current().number + 1)
    return [
        row_multiset(warehouse.release(number)[table].select(*columns))
        for number in release_numbers
    ]


@pytest.mark.parametrize(
    "name",
    [
        "stream_csv_loads",
        "stream_upsert_fact",
        "stream_platform_status",
        "stream_daily_outcomes",
        "stream_retry_sessions",
    ],
)
def test_result_is_independent_of_arrival_order(spark, awkward_dir, out_of_order, name):
    expected = fetch_duckdb_rows(awkward_dir, getattr(streams, f"{name.upper()}_SQL"))
    assert row_multiset(getattr(streams, name)(spark, awkward_dir)) == row_multiset(
        expected
    )


def test_location_stream_inserts_only_new_locations(spark, data_dir, out_of_order):
    expected = fetch_duckdb_rows(
        data_dir,
        f"""WITH {LOG} SELECT city, province, min(seq) FROM parsed p
        WHERE NOT bad_locality AND greatest(0, length(city), length(province)) <= 255
            AND NOT EXISTS (FROM dim_location d
                WHERE [d.city, d.province] IS NOT DISTINCT FROM [p.city, p.province])
        GROUP BY ALL""",
    )
    ((max_id,),) = fetch_duckdb_rows(
        data_dir, "SELECT coalesce(max(location_id), 0) FROM dim_location"
    )
    actual = collect_tuples(streams.stream_dim_location(spark, data_dir))
    assert row_multiset(row[:3] for row in actual) == row_multiset(expected)
    assert sorted(row[3] - max_id for row in actual) == list(
        range(1, len(expected) + 1)
    )


def test_location_ids_are_stable(spark, awkward_dir):
    target = StreamTarget(create_working_copy(spark, awkward_dir))
    replay_rows(
        read_log(spark, awkward_dir),
        partial(loads.grow_locations, target),
        restart=True,
    )
    snapshots = get_table_history(
        target.warehouse, "dim_location", ["location_id", "city", "province"]
    )
    assert all(before <= after for before, after in zip(snapshots, snapshots[1:]))
    arrivals_df = target.warehouse.current()[loads.LOCATION_ARRIVALS]
    assert snapshots[-1] - snapshots[0] == row_multiset(
        arrivals_df.select("location_id", "city", "province")
    )


def test_fact_ids_are_stable_and_null_foreign_keys_are_rejected(spark, awkward_dir):
    target = StreamTarget(create_working_copy(spark, awkward_dir))
    counts_df = read(spark, awkward_dir, "usage_batches")
    replay_rows(counts_df, partial(loads.upsert_counts, target), restart=True)

    snapshots = get_table_history(
        target.warehouse, "fact_usage", ["usage_id", *counts_df.columns[2:6]]
    )
    assert all(before <= after for before, after in zip(snapshots, snapshots[1:]))
    assert (
        len({row[0] for row in snapshots[-1]})
        == snapshots[-1].total()
        > snapshots[0].total()
    )
    rejected_df = target.warehouse.current()[loads.REJECTED_COUNTS]
    assert row_multiset(rejected_df) == row_multiset(
        row for row in collect_tuples(counts_df) if None in row[2:6]
    )


def test_streaming_ingestion_matches_batch_staging(spark, awkward_dir, warehouse):
    target = StreamTarget(warehouse)
    log_df = read_log(spark, awkward_dir)
    replay_rows(log_df, partial(loads.ingest_log, target), restart=True)
    expected = {
        loads.STAGED_ATTEMPTS: stage(log_df),
        loads.REJECTED_ATTEMPTS: get_invalid_rows(log_df),
    }
    for table, expected_df in expected.items():
        assert row_multiset(target.appended_rows(table, expected_df)) == row_multiset(
            expected_df
        )


def test_late_attempts_are_written_to_separate_table(spark, warehouse):
    timestamps = [
        datetime(2024, 1, 12, 23, 59, 59),
        datetime(2024, 1, 13),
        datetime(2023, 1, 1),
    ]
    log_df = make_log(spark, [make_attempt(received_at=ts) for ts in timestamps])
    target = StreamTarget(warehouse)
    replay_rows(log_df, partial(counters.track_daily_outcomes, target), deliveries=2)
    assert collect_tuples(
        target.appended_rows(counters.LATE_ATTEMPTS, log_df)
    ) == collect_tuples(log_df.filter("seq = 2"))


def test_late_attempt_merges_two_sessions(spark, draining):
    noon = datetime(2024, 1, 5, 12)
    arrivals = [(1200, 0), (0, 0), (600, 1)]
    attempts = [
        make_attempt(received_at=noon + timedelta(0, seconds), success=flag)
        for seconds, flag in arrivals
    ]
    log_df = make_log(spark, attempts)
    batches = [log_df.filter(log_df.seq == seq) for seq in (1, 2, 3)]
    bursts = [
        sorted(row[3:] for row in collect_tuples(sessions.retry_bursts(release)))
        for release in run_batches(draining, sessions.track_sessions, batches)
    ]
    end_time = noon + timedelta(0, 1200)
    first_session = (noon, noon, 1, 1, False)
    last_session = (end_time, end_time, 1, 1, False)
    assert bursts == [
        [last_session],
        [first_session, last_session],
        [(noon, end_time, 3, 2, False)],
    ]


def test_session_spans_midnight_and_late_attempt_affects_only_its_partition(
    spark, draining
):
    midnight = datetime(2024, 3, 1)
    timestamps = [
        midnight + timedelta(0, seconds)
        for seconds in (-900, -300, 300, 901, 86400 * 40)
    ]
    batches = [timestamps, [datetime(2024, 1, 5, 12), midnight + timedelta(41)]]
    releases = run_batches(
        draining,
        sessions.track_sessions,
        [
            make_log(spark, [make_attempt(received_at=ts, success=0) for ts in batch])
            for batch in batches
        ],
    )

    files_before, files_after = (
        set(release[sessions.SESSIONS].inputFiles()) for release in releases
    )
    assert files_before < files_after and len(files_after - files_before) == 2
    bursts = sorted(
        row[3:6] for row in collect_tuples(sessions.retry_bursts(releases[0]))
    )
    assert bursts == [
        (timestamps[0], timestamps[2], 3),
        *((ts, ts, 1) for ts in timestamps[3:]),
    ]


def test_single_key_batch_reads_and_rewrites_only_its_bucket(spark, draining):
    initial_df = make_df(
        spark, [(n, 1, 1, n, 1, 1, 5, 0) for n in range(1, 101)], "usage_batches"
    )
    (before,) = run_batches(draining, loads.upsert_counts, [initial_df])
    fact_df = before["fact_usage"]
    (target_file,) = (
        fact_df.filter("location_id = 7").select(F.input_file_name()).first()
    )
    other_files = {Path(urlparse(uri).path) for uri in fact_df.inputFiles()}
    other_files.remove(Path(urlparse(target_file).path))
    # Temporarily corrupt the other buckets so the batch fails if it reads them.
    original_contents = {path: path.read_bytes() for path in other_files}
    for path in other_files:
        path.write_bytes(b"not Parquet")
    update_df = make_df(spark, [(200, 2, 1, 7, 1, 1, 9, 9)], "usage_batches")
    (after,) = run_batches(draining, loads.upsert_counts, [update_df])
    for path, content in original_contents.items():
        path.write_bytes(content)

    assert len(other_files) == draining.buckets - 1
    assert len(set(after["fact_usage"].inputFiles()) - set(fact_df.inputFiles())) == 1
    assert row_multiset(after["fact_usage"]) - row_multiset(fact_df) == row_multiset(
        [(7, 1, 7, 1, 1, 9, 9, 200)]
    )


def test_monthly_ranking_is_replaced_after_each_batch(spark, draining):
    first_batch = [make_attempt(platform=name) for name in "FEDCBAA"] + [
        make_attempt(platform="F", success=2)
    ]
    second_batch = [
        *[make_attempt(platform="F", success=0)] * 2,
        make_attempt(received_at=datetime(2023, 12, 31)),
    ]
    batches = [make_log(spark, first_batch), make_log(spark, second_batch)]
    releases = run_batches(draining, counters.track_top_platforms, batches)

    january = date(2024, 1, 1)
    assert [
        row_multiset(release[counters.MONTHLY_TOP_PLATFORMS]) for release in releases
    ] == [
        row_multiset(
            [(january, "A", 2, 1), *((january, name, 1, 2) for name in "BCDE")]
        ),
        row_multiset(
            [
                (january, "F", 3, 1),
                (january, "A", 2, 2),
                *((january, name, 1, 3) for name in "BCD"),
            ]
        )
        + row_multiset([(date(2023, 12, 1), "Uno", 1, 1)]),
    ]


def test_status_table_is_updated_after_each_batch(spark, draining):
    flags = [[0], [1] * 6, [0] * 4]
    batches = [
        make_log(spark, [make_attempt(success=flag) for flag in batch])
        for batch in flags
    ]
    releases = run_batches(draining, counters.track_platform_status, batches)
    assert [
        [row[5:] for row in collect_tuples(release[counters.LIVE_STATUS])]
        for release in releases
    ] == [
        [],
        [(6, 1, 7, "Actualizado")],
        [(6, 5, 11, "No actualizado")],
    ]


def test_streamed_outcomes_are_attributed_to_dimension_os(spark, draining):
    device_rows = [(2, "TV-A", "late"), (1, "TV-A", "stored"), (3, "TV-B", None)]
    devices_df = make_df(spark, device_rows, "dim_device")
    outcomes = [
        ("TV-A", 1),
        ("TV-A", 0),
        ("TV-A", 2),
        ("TV-B", 1),
        ("TV-C", 0),
        (None, 0),
    ]
    log_df = make_log(
        spark,
        [
            make_attempt(device_type=device_type, success=flag)
            for device_type, flag in outcomes
        ],
    )
    start_query = partial(counters.track_outcomes_by_os, dim_device=devices_df)
    (release,) = run_batches(draining, start_query, [log_df])
    assert row_multiset(release[counters.OUTCOMES_BY_OS]) == row_multiset(
        [(True, "stored", 1, 1), (True, None, 1, 0), (False, None, 0, 2)]
    )


def test_ledger_records_each_file_once_with_rejection_reasons(draining, tmp_path):
    row = make_attempt()[2:]
    input_dir = tmp_path / "in"
    for name in ("east-2.csv", "west-2.csv", "unnumbered.csv", "_4.csv"):
        write_csv(input_dir / name, [row])
    write_csv(input_dir / "log-2024-1-15.csv", [row] * 2)
    loads.watch_csv_folder(draining, str(input_dir)).awaitTermination()
    write_csv(input_dir / "again" / "east-2.csv", [row, row])
    write_csv(input_dir / "log-2024-11-5.csv", [row] * 3)
    write_csv(input_dir / "log-2024-2-1.csv", [row] * 4)
    # Synthetic row with an invalid date.
    write_csv(input_dir / "3.csv", [("someday", *row[1:])])
    (input_dir / "5.csv").touch()
    loads.watch_csv_folder(draining, str(input_dir)).awaitTermination()

    release = draining.warehouse.current()
    ledger_df = release[FILE_LEDGER].selectExpr(
        "substring_index(file_name, '/in/', -1)", "reasons"
    )
    assert sorted(collect_tuples(ledger_df)) == [
        ("3.csv", ["bad_date"]),
        ("5.csv", ["empty_file"]),
        ("_4.csv", ["hidden_name"]),
        ("again/east-2.csv", ["repeated_number"]),
        ("east-2.csv", []),
        ("log-2024-1-15.csv", []),
        ("log-2024-11-5.csv", []),
        ("log-2024-2-1.csv", []),
        ("unnumbered.csv", ["no_number"]),
        ("west-2.csv", ["repeated_number"]),
    ]
    assert collect_tuples(release["fact_usage"]) == [
        (1, 1, 1, 1, 1, 3, 0, [2], [2024, 11, 5], 4)
    ]


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_batch_is_applied_exactly_once_after_crash(
    spark, draining, tmp_path, monkeypatch, published
):
    spark.range(5).write.parquet(str(tmp_path / "in"))
    stream_df = (
        spark.readStream.schema("id bigint")
        .parquet(str(tmp_path / "in"))
        .groupBy()
        .count()
    )
    draft_cls = type(draining.warehouse.draft())
    original_publish = draft_cls.publish

    def failing_publish(draft):
        if published:
            original_publish(draft)
        raise ConnectionError("the cluster went away")

    def run_stream():
        append_batch = lambda draft, batch_df: draft.append("totals", batch_df)
        draining.publish_batches(
            "totals", stream_df, append_batch, "complete"
        ).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(draft_cls, "publish", failing_publish)
        run_stream()
    spark.range(2).write.parquet(str(tmp_path / "in"), mode="append")
    run_stream()
    assert sorted(collect_tuples(draining.warehouse.current()["totals"])) == [
        (5,),
        (7,),
    ]


def test_unskewed_attempts_are_shuffled_and_written_once(spark, draining, monkeypatch):
    log_df = make_log(
        spark,
        [make_attempt(locality=f"Town {n}, Norte", success=0) for n in range(400)],
    )
    plans = []
    capture_plans(monkeypatch, plans.append, lambda df: "started_at" in df.columns)
    (release,) = run_batches(draining, sessions.track_sessions, [log_df])

    assert [plan.count("Exchange") for plan in plans] == [1]
    assert sessions.retry_bursts(release).count() == 400


def test_hot_key_attempts_are_preaggregated_before_shuffle(
    spark, draining, monkeypatch
):
    noon = datetime(2024, 1, 5, 12)
    original_repartition = sessions._dealt
    row_counts = []
    hot_key_rows = [
        make_attempt(received_at=noon + timedelta(0, n), success=n % 2)
        for n in range(1200)
    ]
    unskewed_rows = [make_attempt(locality=f"Town {n}, Norte") for n in range(50)]

    def repartition_spy(*args):
        row_counts.append(original_repartition(*args).count())
        return original_repartition(*args)

    monkeypatch.setattr(sessions, "_dealt", repartition_spy)
    (release,) = run_batches(
        draining,
        sessions.track_sessions,
        [make_log(spark, hot_key_rows + unskewed_rows)],
    )

    assert row_counts == [2 + len(unskewed_rows)]
    bursts = [row[3:] for row in collect_tuples(sessions.retry_bursts(release))]
    assert bursts == [(noon, noon + timedelta(0, 1199), 1200, 600, True)]


def test_hot_keys_and_affected_days_are_detected_in_one_scan(spark, draining, tmp_path):
    log_df = make_log(
        spark, [make_attempt(locality=f"Town {n}, Norte") for n in range(10_000)]
    )
    log_df.write.parquet(str(tmp_path / "in"))
    stream_df = spark.readStream.schema(log_df.schema).parquet(str(tmp_path / "in"))
    query = sessions.track_sessions(draining, stream_df)
    query.awaitTermination()

    # Range partitioning adds two scans (sampling and shuffling); the remainder is an emptiness check.
    assert (
        sum(progress.numInputRows for progress in query.recentProgress) // 10_000 == 3
    )


def test_sessions_without_failures_are_stored_but_pruned_on_read(
    spark, draining, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    noon = datetime(2024, 1, 5, 12)
    midnight = datetime(1969, 7, 1)
    minute = timedelta(0, 60)
    # Synthetic rows with null values.
    ignored_rows = [make_attempt(locality=None, success=0), make_attempt(success=None)]
    batches = [
        [
            make_attempt(),
            make_attempt(),
            make_attempt(platform=""),
            make_attempt(received_at=midnight),
        ],
        ignored_rows,
        [make_attempt(received_at=None, success=0)],
        [make_attempt(received_at=ts - minute, success=0) for ts in (noon, midnight)],
    ]
    log_dfs = [make_log(spark, batch) for batch in batches]
    first_release, *_, last_release = run_batches(
        draining, sessions.track_sessions, log_dfs
    )

    assert collect_tuples(sessions.retry_bursts(first_release)) == []
    assert sorted(
        row[3:] for row in collect_tuples(sessions.retry_bursts(last_release))
    ) == [
        (midnight - minute, midnight, 2, 1, True),
        (noon - minute, noon, 3, 1, True),
    ]
    assert last_release[sessions.SESSIONS].agg(F.sum("attempts")).first()[0] == 7
    partition_filters = re.findall(
        r"PartitionFilters: \[(.*?)\]",
        executed_plan(sessions.retry_bursts(last_release)),
    )
    assert partition_filters and all(
        "uneventful" in filters for filters in partition_filters
    )


def test_sessions_partitioned_only_by_period_can_be_read_and_extended(spark, draining):
    (release,) = run_batches(
        draining, sessions.track_sessions, [make_log(spark, [make_attempt(success=0)])]
    )
    segments_df = release[sessions.SESSIONS].drop("uneventful")
    with draining.warehouse.draft() as draft:
        period_layout = {"period": draft.tables.pop(sessions.SESSIONS).layout["period"]}
        draft.create(sessions.SESSIONS, segments_df.schema)
        draft.rewrite_partitions(
            sessions.SESSIONS, period_layout, segments_df, lambda _: segments_df
        )
    before = draining.warehouse.current()
    (after,) = run_batches(
        draining, sessions.track_sessions, [make_log(spark, [make_attempt()], 2)]
    )

    bursts = [
        [row[5:] for row in collect_tuples(sessions.retry_bursts(r))]
        for r in (before, after)
    ]
    assert bursts == [[(1, 1, False)], [(2, 1, True)]]

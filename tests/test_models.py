"""Test the models against brute-force implementations or simple baselines on held-out data."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.models import convergence, failure_risk, forecast, missing_os, segments
from starmart.queries import models
from starmart.queries.workspace import read_log
from tests.helpers import (
    make_attempt,
    row_multiset,
    fetch_duckdb_rows,
    make_df,
    collect_tuples,
    make_log,
)


@pytest.fixture(params=["small", "sample"])
def realistic_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_failure_factors_match_reference_iterative_proportional_fitting(
    spark, data_dir
):
    dimensions = ("platform", "device", "location")
    facts = [
        (list(zip(dimensions, ids)), attempts, failures)
        for *ids, attempts, failures in fetch_duckdb_rows(
            data_dir,
            """SELECT platform_id, device_id, location_id, successes + failures, failures
            FROM fact_usage WHERE successes >= 0 AND failures >= 0""",
        )
        if None not in ids
    ]
    attempt_counts = Counter()
    failure_counts = Counter()
    for members, attempts, failures in facts:
        attempt_counts.update(dict.fromkeys(members, attempts))
        failure_counts.update(dict.fromkeys(members, failures))
    base_rate = (
        failure_counts.total() / attempt_counts.total() if attempt_counts.total() else 0
    )
    factors = dict.fromkeys(attempt_counts, 1.0)
    for dim_index in [0, 1, 2] * 10:
        expected = Counter()
        for members, attempts, _ in facts:
            other_factors = (
                factors[members[dim_index - 1]] * factors[members[dim_index - 2]]
            )
            expected[members[dim_index]] += attempts * base_rate * other_factors
        factors |= {
            member: failure_counts[member] / e if e else 1.0
            for member, e in expected.items()
        }

    assert sorted(collect_tuples(models.failure_factors(spark, data_dir))) == [
        (
            *member,
            attempt_counts[member],
            failure_counts[member],
            pytest.approx(factors[member], rel=1e-9),
        )
        for member in sorted(factors)
    ]


def test_failure_risk_beats_training_failure_rate_baseline(spark, realistic_dir):
    outcomes_sql = (
        "FROM connection_log WHERE success IN (0, 1) AND received_at {} '2024-07-01'"
    )
    ((base_rate,),) = fetch_duckdb_rows(
        realistic_dir, "SELECT avg(1 - success) " + outcomes_sql.format("<")
    )
    predictions = collect_tuples(
        models.predict_connection_failure(spark, realistic_dir)
    )
    held_out = fetch_duckdb_rows(
        realistic_dir, "SELECT seq, 1 - success " + outcomes_sql.format(">=")
    )
    assert row_multiset(row[:2] for row in predictions) == row_multiset(held_out)

    _, labels, p_failure = map(np.array, zip(*predictions))
    assert np.all((0 < p_failure) & (p_failure < 1))
    model_loss, baseline_loss = (
        -np.log(np.where(labels, p, 1 - p)).mean() for p in (p_failure, base_rate)
    )
    assert model_loss < 0.98 * baseline_loss


def test_failure_risk_has_no_label_leakage(spark, awkward_dir):
    log_df = read_log(spark, awkward_dir)
    cutoff = date(2024, 7, 1)
    flipped_after_cutoff = F.expr(
        "IF(received_at < '2024-07-01', success, 1 - success)"
    )
    flipped_df = log_df.withColumn("success", flipped_after_cutoff)
    scores_df, flipped_scores_df = (
        failure_risk.backtest(df, cutoff).drop("failed") for df in (log_df, flipped_df)
    )
    assert row_multiset(scores_df) == row_multiset(flipped_scores_df)
    feature_groups = scores_df.join(log_df, "seq").groupBy(
        "platform", "device_type", "os", "locality"
    )
    assert {
        row[-1] for row in feature_groups.agg(F.count_distinct("p_failure")).collect()
    } == {1}


@pytest.mark.parametrize(
    "flags, chance", [([], 0.5), ([1, 1, None], 0.25), ([0, 0], 0.75)]
)
def test_failure_risk_is_smoothed_when_training_data_lacks_a_class(
    spark, flags, chance
):
    train_df = make_log(spark, [make_attempt(success=flag) for flag in flags])
    scores_df = failure_risk.score_attempts(train_df, make_log(spark, [make_attempt()]))
    assert scores_df.first().p_failure == chance


def test_os_predictions_beat_first_seen_baseline(spark, realistic_dir):
    rows = fetch_duckdb_rows(
        realistic_dir, "SELECT seq, device_type, os FROM connection_log ORDER BY seq"
    )
    first_seen_os = {
        device: os for seq, device, os in reversed(rows) if seq % 10 and os is not None
    }
    test_rows = [row for row in rows if row[0] % 10 == 0 or row[2] is None]
    predictions = collect_tuples(models.predict_missing_os(spark, realistic_dir))

    assert row_multiset(row[:2] for row in predictions) == row_multiset(
        (seq, os) for seq, _, os in test_rows
    )
    assert {row[2] for row in predictions} <= {
        os for seq, _, os in rows if seq % 10
    } - {None}
    baseline_correct = sum(
        first_seen_os.get(row[1]) == row[2] for row in test_rows if None not in row
    )
    assert (
        sum(actual == predicted for _, actual, predicted in predictions)
        > baseline_correct
    )


def test_os_prediction_falls_back_from_quarter_to_device_type_to_global_mode(spark):
    q2_start = datetime(2024, 4, 1)
    q4_start = datetime(2024, 10, 1)
    train_rows = [make_attempt(os="old")] * 2 + [
        make_attempt(os="new", received_at=q2_start),
        make_attempt(os=None),
    ]
    train_rows += [make_attempt(device_type="TV-B", os="common")] * 3
    test_rows = [
        make_attempt(received_at=q2_start),
        make_attempt(received_at=q4_start),
        make_attempt(device_type=None),
    ]

    def fit_and_predict(rows):
        predictions_df = missing_os.predict_os(
            make_log(spark, rows), make_log(spark, test_rows)
        )
        return [row.predicted_os for row in predictions_df.orderBy("seq").collect()]

    assert fit_and_predict(train_rows) == ["new", "old", "common"]
    assert fit_and_predict([]) == [None] * 3


def test_forecast_beats_seasonal_naive_baseline_without_lookahead(spark, realistic_dir):
    start = date(2024, 12, 1)
    daily_counts = Counter(
        fetch_duckdb_rows(
            realistic_dir, "SELECT platform, received_at::DATE FROM connection_log"
        )
    )
    platforms = {platform for platform, day in daily_counts if day < start} - {None}
    days = [start + timedelta(offset) for offset in range(28)]
    forecasts = collect_tuples(models.forecast_platform_attempts(spark, realistic_dir))
    actual = [
        (platform, day, daily_counts[platform, day])
        for platform in platforms
        for day in days
    ]
    assert row_multiset(row[:3] for row in forecasts) == row_multiset(actual)

    last_week = {day: start + timedelta((day - start).days % 7 - 7) for day in days}
    baseline_error = sum(
        (daily_counts[p, last_week[day]] - actual) ** 2
        for p, day, actual, _ in forecasts
    )
    assert (
        sum((predicted - actual) ** 2 for *_, actual, predicted in forecasts)
        < 0.8 * baseline_error
    )
    assert min(row[3] for row in forecasts) >= 0

    history_df = read_log(spark, realistic_dir).filter("received_at < '2024-12-01'")
    history_only_forecast_df = forecast.forecast_attempts(history_df, start).drop(
        "actual_attempts"
    )
    assert row_multiset(history_only_forecast_df) == row_multiset(
        (*row[:2], row[3]) for row in forecasts
    )


@pytest.mark.parametrize(
    "received, expected", [(datetime(2024, 11, 30), 1.0), (datetime(1, 1, 2), 0.0)]
)
def test_forecast_from_single_attempt(spark, received, expected):
    log_df = make_log(spark, [make_attempt(received_at=received)])
    forecast_df = forecast.forecast_attempts(log_df, date(2024, 12, 1))
    assert [row.forecast_attempts for row in forecast_df.collect()] == [expected] * 28


def test_segments_explain_platform_mix_variance(spark, realistic_dir):
    fact_rows = fetch_duckdb_rows(
        realistic_dir,
        """SELECT location_id, dense_rank() OVER (ORDER BY platform_id), successes FROM fact_usage
        WHERE location_id IS NOT NULL AND platform_id IS NOT NULL AND successes > 0""",
    )
    counts = defaultdict(lambda: np.zeros(max(row[1] for row in fact_rows)))
    for location_id, platform_rank, successes in fact_rows:
        counts[location_id][platform_rank - 1] += successes
    assignments = collect_tuples(models.segment_locations(spark, realistic_dir))
    assert row_multiset(row[:2] for row in assignments) == row_multiset(
        (key, int(c.sum())) for key, c in counts.items()
    )

    profiles = np.array(
        [counts[location_id] / total for location_id, total, _ in assignments]
    )
    labels = np.array([row[2] for row in assignments])
    assert set(labels) == {0, 1, 2, 3}
    groups = [profiles, *(profiles[labels == segment] for segment in range(4))]
    sums_of_squares = [((group - group.mean(0)) ** 2).sum() for group in groups]
    assert sum(sums_of_squares[1:]) <= 0.85 * sums_of_squares[0]


@pytest.mark.parametrize("mixes", [1, 3, 4])
def test_segments_group_identical_platform_mixes_and_separate_rare_ones(spark, mixes):
    fact_rows = [
        (n, platform, n * platform) for n in range(1, 200) for platform in (1, 2)
    ]
    fact_rows += [(-n, p, 10**9 * p + n) for n in range(1, mixes) for p in (1, 2)]
    fact_df = make_df(
        spark, fact_rows, "location_id bigint, platform_id bigint, successes bigint"
    )
    segment_sizes = Counter(
        row.segment for row in segments.segment_locations(fact_df).collect()
    )
    assert sorted(segment_sizes.values()) == [1] * (mixes - 1) + [199]
    assert set(segment_sizes) <= {0, 1, 2, 3}


@pytest.mark.parametrize(
    "query",
    [
        models.predict_connection_failure,
        models.predict_missing_os,
        models.forecast_platform_attempts,
        models.segment_locations,
    ],
)
def test_empty_input_returns_no_predictions(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_spike_500_days_ago_affects_weekday_seasonality(spark):
    start = datetime(2024, 12, 1)
    baseline_rows = [
        make_attempt(received_at=start - timedelta(days_ago))
        for days_ago in range(1, 505)
    ]
    spike_day = start - timedelta(500)
    log_df = make_log(spark, baseline_rows + [make_attempt(received_at=spike_day)] * 72)

    forecasts = forecast.forecast_attempts(log_df, start.date(), days=7).collect()
    peak_day, *other_days = sorted(forecasts, key=lambda row: -row.forecast_attempts)
    assert peak_day.forecast_day.weekday() == spike_day.weekday()
    assert peak_day.forecast_attempts == pytest.approx(
        2 * other_days[0].forecast_attempts, rel=0.02
    )


@pytest.mark.parametrize(
    ("module", "query"),
    [
        (failure_risk, models.predict_connection_failure),
        (segments, models.segment_locations),
    ],
    ids=["regression", "clustering"],
)
def test_fit_converges_to_tolerance_and_raises_at_iteration_limit(
    spark, small_dir, monkeypatch, module, query
):
    summaries = []

    def fit_and_record_summary(estimator, df):
        model = convergence.fit_to_tolerance(estimator, df)
        summaries.append(model.summary)
        return model

    monkeypatch.setattr(module, "fit_to_tolerance", fit_and_record_summary)
    query(spark, small_dir)
    iterations = [
        summary.numIter if module is segments else summary.totalIterations
        for summary in summaries
    ]
    assert 1 < max(iterations) < convergence.ITERATION_GUARD / 5

    monkeypatch.setattr(convergence, "ITERATION_GUARD", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        query(spark, small_dir)

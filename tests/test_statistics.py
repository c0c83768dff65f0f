"""Tests for durations, concurrency, weather imputation, trends and estimates on small, hand-checkable inputs."""

from bisect import bisect_left, bisect_right
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from milepost.operators import response, risk, trends
from milepost.operators.places import find_city_spelling_variants
from milepost.operators.weather import fill_from_station
from milepost.plans.common import WITH_MASTER
from milepost.plans.quality import approx_distinct_profile
from milepost.plans.repairs import zone_aware_duration
from milepost.plans.statistics import approx_clearance_quantiles
from milepost.schema import RAW_COLUMNS
from tests.builders import (
    INF,
    NAN,
    BASE_TIME,
    make_distinct_reports,
    master,
    make_report,
    table,
)
from tests.comparison import assert_same_rows, run_sql


def test_percentiles_use_nearest_rank_across_hour_buckets(spark):
    durations = [-90, -1, 0, 30, 30, 59, 60, 61, 600, 601, 50_000]
    master_df = master(
        spark,
        [
            make_report(minutes=duration, distance_mi=float(index))
            for index, duration in enumerate(durations)
        ],
    )
    assert response.exact_clearance_percentiles(master_df).collect() == [
        ("Oakford", "AA", 11, 59.0, 601.0, 50_000.0)
    ]


def test_peak_concurrency_includes_multi_day_incidents(spark):
    next_week = BASE_TIME + timedelta(days=7)
    reports = [
        make_report(minutes=60 * 24 * 30),
        make_report(start_time=BASE_TIME + timedelta(days=2), minutes=10),
        make_report(start_time=BASE_TIME + timedelta(days=2, minutes=10)),
        make_report(start_time=next_week),
        make_report(start_time=next_week + timedelta(minutes=29)),
        make_report(start_time=next_week, minutes=-5),
        make_report(city="Never open", minutes=0),
    ]
    peaks_df = response.compute_peak_concurrency(master(spark, reports))
    assert peaks_df.collect() == [
        ("Oakford", "AA", 3, next_week + timedelta(minutes=29))
    ]


def test_zone_aware_durations_match_zoneinfo(spark, odd_dir):
    def to_utc(local_time, zone):
        return (
            local_time.replace(microsecond=0, tzinfo=ZoneInfo(zone))
            .astimezone(UTC)
            .replace(tzinfo=None)
        )

    intervals_sql = "SELECT DISTINCT id, timezone, start_time, end_time FROM incidents WHERE start_time - end_time IS NOT NULL"
    expected = []
    for *_, zone, start, end in (keys := run_sql(intervals_sql, odd_dir)):
        wall_clock_min = (
            end.replace(microsecond=0) - start.replace(microsecond=0)
        ) / timedelta(minutes=1)
        if zone in response.TIME_ZONES:
            elapsed_min = (to_utc(end, zone) - to_utc(start, zone)) / timedelta(
                minutes=1
            )
            expected.append((to_utc(start, zone), wall_clock_min, elapsed_min))
        else:
            expected.append((None, wall_clock_min, None))
    assert any(
        elapsed_min not in (None, wall_clock_min)
        for _, wall_clock_min, elapsed_min in expected
    )
    assert_same_rows(
        zone_aware_duration(spark, odd_dir),
        [key + values for key, values in zip(keys, expected)],
    )


def test_imputation_uses_latest_finite_reading_from_past_24_hours(spark):
    def make_reading(age, temperature, station="QAAA"):
        return make_report(
            weather_timestamp=BASE_TIME - age,
            temperature_f=temperature,
            airport_code=station,
            start_time=None,
        )

    day = timedelta(hours=24)
    microsecond = timedelta(microseconds=1)
    readings = [make_reading(day, 50.0), make_reading(day, 55.0)]
    readings += [
        make_reading(microsecond, INF),
        make_reading(-microsecond, 99.0),
        make_reading(microsecond, 1.0, "QB"),
    ]
    after_expiry = BASE_TIME + day + 2 * microsecond
    reports_to_impute = [
        make_report(id="found", temperature_f=NAN),
        make_report(id="stale", temperature_f=None, start_time=after_expiry),
    ]
    imputed_df = fill_from_station(table(spark, readings + reports_to_impute * 2)).drop(
        "airport_code", "start_time"
    )
    assert_same_rows(
        imputed_df,
        [
            ("found", "temperature_f", 55.0, BASE_TIME - day),
            ("stale", "temperature_f", 0.0, None),
        ],
    )


def test_monthly_trend_treats_missing_months_as_zero(spark):
    start_times = [
        datetime(2020, 1, 1),
        datetime(2020, 1, 2),
        datetime(2020, 2, 1),
        datetime(2021, 1, 1),
    ]
    trend_df = trends.monthly_trend_by_state(
        master(
            spark, [make_report(start_time=start, state=None) for start in start_times]
        )
    )
    assert trend_df.filter("year = 2021").collect() == [(None, 2021, 1, 1, 2, 0.5, 2)]


def test_surge_baseline_uses_same_weekday(spark):
    def make_reports_for_day(offset, count):
        return [
            make_report(start_time=BASE_TIME + timedelta(days=offset, seconds=second))
            for second in range(count)
        ]

    reports_by_day = [
        make_reports_for_day(0, 20),
        make_reports_for_day(7, 20),
        make_reports_for_day(14, 22),
        make_reports_for_day(8, 2),
        make_reports_for_day(15, 20),
    ]
    surges_df = trends.detect_daily_surges(
        master(spark, sum(reports_by_day, [])), weeks=2
    ).drop("surge_score")
    assert surges_df.collect() == [
        ("AA", BASE_TIME.date() + timedelta(days=15), 20, 1.0)
    ]


def test_surge_baseline_excludes_weeks_when_feed_was_inactive(spark):
    def make_daily_reports(state, days):
        start_times = (
            BASE_TIME + timedelta(days=day, seconds=second)
            for day in days
            for second in range(12)
        )
        return [make_report(state=state, start_time=start) for start in start_times]

    early_outlier = make_report(start_time=datetime(2001, 1, 1))
    reports = [
        early_outlier,
        *make_daily_reports("AA", range(70)),
        *make_daily_reports("late", range(40, 70)),
        *make_daily_reports("paused", [*range(9), 40, 41]),
    ]
    assert trends.detect_daily_surges(master(spark, reports), weeks=2).isEmpty()


def test_severe_share_lower_bound_penalizes_small_samples(spark):
    large_city_reports = (
        make_distinct_reports(60, severity=3)
        + make_distinct_reports(40)
        + make_distinct_reports(5, severity=7)
    )
    shares_df = risk.severe_share_by_city(
        master(spark, [*large_city_reports, make_report(city="Tiny", severity=4)])
    )
    first, second = shares_df.orderBy("share_low", ascending=False).collect()
    assert (
        first.city,
        first.graded_accidents,
        first.severe_share,
        second.severe_share,
    ) == ("Oakford", 100, 0.6, 1.0)
    assert (round(first.share_low, 3), round(first.share_high, 3)) == (0.502, 0.691)


def test_road_flag_relative_risk_adjusts_for_confounding_by_state(spark):
    def make_group(state, has_signal, mild_count, severe_count):
        location = {"state": state, "traffic_signal": has_signal}
        return make_distinct_reports(mild_count, **location) + make_distinct_reports(
            severe_count, severity=4, **location
        )

    low_risk_reports = make_group("AA", True, 36, 4) + make_group("AA", False, 9, 1)
    high_risk_reports = make_group("BB", True, 5, 5) + make_group("BB", False, 20, 20)
    ratios_df = risk.relative_risk_by_road_flag(
        master(spark, low_risk_reports + high_risk_reports)
    ).filter("feature IN ('traffic_signal', 'bump')")
    assert_same_rows(
        ratios_df,
        [("traffic_signal", 50, 50, 9 / 21, 1.0), ("bump", 0, 100, None, None)],
    )


def test_city_matching_normalizes_case_whitespace_and_unicode_but_keeps_accents(spark):
    variants = ["SÉVILLE", " Séville ", "Se\N{COMBINING ACUTE ACCENT}ville"]
    unmatched_reports = [
        make_report(city="Seville"),
        make_report(city="séville", state="BB"),
        make_report(city=None),
    ]
    master_df = master(
        spark,
        make_distinct_reports(2, city="Séville")
        + [make_report(city=city) for city in variants]
        + unmatched_reports,
    )
    expected = [
        ("AA", "Séville", 2, "Séville", 5),
        *(("AA", city, 1, "Séville", 5) for city in variants),
    ]
    assert_same_rows(find_city_spelling_variants(master_df), expected)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, odd_dir):
    sql = f"{WITH_MASTER} SELECT state, list(duration_min ORDER BY duration_min) FROM master GROUP BY state"
    durations_by_state = dict(run_sql(sql, odd_dir))
    for state, count, *estimates in approx_clearance_quantiles(
        spark, odd_dir
    ).collect():
        sorted_durations = durations_by_state.pop(state)
        assert count == len(sorted_durations) and estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            min_rank = bisect_left(sorted_durations, estimate) + 1
            max_rank = bisect_right(sorted_durations, estimate)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
    assert not durations_by_state


def test_approx_distinct_counts_are_within_five_percent(spark, odd_dir):
    profile = approx_distinct_profile(spark, odd_dir).collect()
    assert tuple(row.column_name for row in profile) == RAW_COLUMNS
    for name, non_null_count, approx_distinct in profile:
        ((exact_non_null_count, exact_distinct),) = run_sql(
            f"SELECT count({name}), count(DISTINCT {name}) FROM incidents", odd_dir
        )
        assert non_null_count == exact_non_null_count and abs(
            approx_distinct - exact_distinct
        ) <= max(0.05 * exact_distinct, 2)

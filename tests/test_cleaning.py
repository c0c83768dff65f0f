"""Tests for the cleaning rules that transform raw reports into master rows."""

import math
from datetime import datetime, timedelta
from itertools import product

import pytest

from milepost.operators import audits
from milepost.operators.cleaning import drop_copies, fill_gaps, standardize_columns
from milepost.operators.features import select_training_columns
from milepost.schema import (
    FIELDS,
    KEPT_COLUMNS,
    MASTER_COLUMNS,
    ML_READY_COLUMNS,
    REQUIRED_COLUMNS,
)
from tests.builders import INF, NAN, master, make_report, settings, table
from tests.comparison import assert_same_rows


def test_master_and_training_data_have_expected_columns(spark):
    master_df = master(spark, [make_report()])
    assert master_df.columns == list(MASTER_COLUMNS) and len(master_df.columns) == 38
    assert (
        select_training_columns(master_df).columns == list(ML_READY_COLUMNS)
        and len(ML_READY_COLUMNS) == 30
    )


def test_renames_headers_case_insensitively_and_preserves_unknown_columns(spark):
    raw_df = table(spark, [make_report()]).toDF(
        *(field.header.upper() for field in FIELDS)
    )
    assert standardize_columns(raw_df.selectExpr("*", "3 AS `Lanes.Shut`")).columns == [
        *KEPT_COLUMNS,
        "Lanes.Shut",
    ]


def test_deduplicates_reports_that_differ_only_in_dropped_columns(spark):
    assert (
        master(
            spark,
            [
                make_report(),
                make_report(id="R-2", source="camera", description="other"),
            ],
        ).count()
        == 1
    )


def test_dedup_treats_nans_as_equal_and_compares_strings_exactly(spark):
    cities = [
        "Oakford",
        "oakford",
        "Oakford ",
        "",
        None,
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
    ]
    reports = [make_report(city=city, distance_mi=NAN) for city in cities] * 2
    assert_same_rows(
        master(spark, reports).select("city"), [(city,) for city in cities]
    )


def test_rows_made_identical_by_imputation_are_not_deduplicated(spark):
    master_df = master(
        spark, [make_report(visibility_mi=value) for value in (None, NAN, 0.0)]
    )
    assert [row.visibility_mi for row in master_df.collect()] == [0.0] * 3


def test_dedup_distinguishes_true_false_and_null_road_flags(spark):
    flags = list(product([True, False, None], repeat=3))
    reports = [
        make_report(amenity=amenity, junction=junction, turning_loop=turning_loop)
        for amenity, junction, turning_loop in flags
    ]
    assert_same_rows(
        drop_copies(table(spark, reports * 2)).select(
            "amenity", "junction", "turning_loop"
        ),
        flags,
    )


def test_only_missing_timestamps_or_coordinates_make_report_incomplete(spark):
    incomplete = [
        *(make_report(**{name: None}) for name in REQUIRED_COLUMNS),
        make_report(start_lat=NAN, start_lng=NAN),
    ]
    edge_cases = [
        make_report(start_lat=0.0),
        make_report(start_lng=INF),
        make_report(minutes=-5),
        make_report(severity=None, city=None),
    ]
    assert master(spark, incomplete + edge_cases).count() == len(edge_cases)
    quarantined_df = audits.find_incomplete_reports(
        table(spark, incomplete + edge_cases)
    ).select("missing_columns")
    assert_same_rows(
        quarantined_df, [(name,) for name in (*REQUIRED_COLUMNS, "start_lat,start_lng")]
    )


def test_only_missing_weather_values_are_imputed(spark):
    report = make_report(
        temperature_f=NAN,
        humidity_perc=None,
        weather_condition=None,
        distance_mi=NAN,
        wind_direction=None,
    )
    row = master(spark, [report]).first()
    assert (row.temperature_f, row.humidity_perc, row.weather_condition) == (
        0.0,
        0.0,
        "Unknown",
    )
    assert math.isnan(row.distance_mi) and row.wind_direction is None
    assert fill_gaps(
        table(spark, [make_report(weather_condition="")]).select("weather_condition")
    ).first() == ("",)


def test_cleaning_outcome_counts_reconcile_with_raw_row_count(spark):
    reports = (
        [make_report()] * 3
        + [make_report(end_time=None)] * 2
        + [make_report(severity=4)]
    )
    assert tuple(audits.count_cleaning_outcomes(table(spark, reports)).first()) == (
        6,
        3,
        3,
        1,
        2,
    )


def test_time_features_for_every_hour_of_a_week(spark):
    sunday = datetime(2021, 6, 13, 0, 59, 59)
    master_df = master(
        spark,
        [make_report(start_time=sunday + timedelta(hours=hour)) for hour in range(168)],
    )
    expected = [
        (
            2021,
            6,
            day,
            hour,
            int(7 <= hour <= 9 or 16 <= hour <= 18),
            int(day in (1, 7)),
        )
        for day, hour in product(range(1, 8), range(24))
    ]
    assert_same_rows(
        master_df.select(
            "year", "month", "day_of_week", "hour", "is_rush_hour", "is_weekend"
        ),
        expected,
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_durations_use_whole_wall_clock_seconds_in_any_session_time_zone(spark, zone):
    expected_durations = {
        (datetime(2021, 3, 14, 2, 30), datetime(2021, 3, 14, 3, 30)): 60.0,
        (datetime(2021, 11, 7, 0, 30), datetime(2021, 11, 7, 2, 30)): 120.0,
        (datetime(2021, 1, 1, 0, 0, 0, 999_999), datetime(2021, 1, 1, 0, 0, 30)): 0.5,
        (datetime(1969, 12, 31, 23, 59, 30, 500_000), datetime(1970, 1, 1)): 0.5,
        (datetime(2021, 1, 2), datetime(2021, 1, 1)): -1440.0,
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        master_df = master(
            spark,
            [
                make_report(start_time=start, end_time=end)
                for start, end in expected_durations
            ],
        )
        assert_same_rows(
            master_df.select("hour", "duration_min"),
            [
                (start.hour, minutes)
                for (start, _), minutes in expected_durations.items()
            ],
        )

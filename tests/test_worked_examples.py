"""Test named queries on small synthetic datasets against expected results computed by hand rather than with SQL."""

from datetime import datetime, timedelta
from math import sqrt

import pytest

from milepost.operators.history import master_as_of
from milepost.plans import PLANS
from milepost.schema import FIELDS, KEPT_COLUMNS
from tests.builders import (
    HEADER,
    INF,
    NAN,
    BASE_TIME,
    csv_line,
    make_delivery_record,
    make_distinct_reports,
    make_report,
    write_tables,
)
from tests.comparison import assert_same_rows

SUNDAY_NIGHT = datetime(2021, 6, 20, 23, 59, 59, 999_999)
# Yields four master rows: the first three reports are duplicates, the fourth differs from them only by a null,
# and the last is dropped as incomplete.
INCIDENTS = [
    make_report(id="R-9"),
    make_report(id="R-10", street="Elm Street"),
    make_report(id="R-10"),
    make_report(id="R-2", precipitation_in=None),
    make_report(
        90,
        id="R-3",
        severity=4,
        start_time=SUNDAY_NIGHT,
        city=None,
        traffic_signal=True,
        distance_mi=-1.0,
    )
    | {"temperature_f": 40.0, "start_lat": -0.001},
    make_report(
        -10,
        id="R-4",
        severity=7,
        state=None,
        traffic_signal=None,
        distance_mi=INF,
        temperature_f=NAN,
    )
    | {"weather_condition": None, "start_lng": 181.0, "county": ""},
    make_report(id="R-5", severity=None, start_lat=NAN, humidity_perc=INF, county=" "),
]


def make_upload(upload_id, header, object_key=None, day=1):
    object_key = object_key or f"file {upload_id}"
    return {
        "upload_id": upload_id,
        "object_key": object_key,
        "uploaded_at": datetime(2023, 4, day),
        "header": header,
    }


def make_upload_lines(upload_id, *lines):
    return [
        {"upload_id": upload_id, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=2)
    ]


KEPT_HEADER = ",".join(field.header for field in FIELDS if field.kept)
UPLOADS = [
    make_upload(1, f"\ufeff{HEADER.upper()}"),
    make_upload(2, f'{KEPT_HEADER},"Lanes",'),
    make_upload(3, "City,city,x"),
    make_upload(4, None),
]
UPLOAD_LINES = [
    *make_upload_lines(
        1,
        csv_line(make_report()),
        "",
        csv_line(make_report(id="R-2")),
        csv_line(make_report(severity="5.0")),
        "cut,off",
    ),
    *make_upload_lines(
        2,
        *(
            f"{csv_line(make_report(end_time=None), KEPT_COLUMNS)},{extra_fields}"
            for extra_fields in ('007,"a,b"', "7,")
        ),
    ),
    *make_upload_lines(3, "a,b,c"),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    tables = {"incidents": INCIDENTS, "uploads": UPLOADS, "upload_lines": UPLOAD_LINES}
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), **tables)
    return lambda query_name: PLANS[query_name](spark, data_dir)


# Query name -> (total row count, filter condition, expected rows matching the filter).
EXPECTED_RESULTS = {
    "profile_raw": (
        46,
        "column_name IN ('severity', 'start_lat', 'county')",
        [
            ("severity", 3, "int", 7, 1, 0, 0),
            ("start_lat", 6, "double", 7, 0, 1, 0),
            ("county", 14, "string", 7, 0, 0, 1),
        ],
    ),
    "profile_master": (
        17,
        "column_name IN ('distance_mi', 'temperature_f')",
        [
            ("distance_mi", 4, 3, -1.0, 0.25, -1 / 6, sqrt(50) / 12),
            ("temperature_f", 4, 4, 0.0, 70.0, 45.0, sqrt(825)),
        ],
    ),
    "validate_incidents": (6, "failed_rows != 1", [("repeated_id", 2, 7)]),
    "duplicate_groups": (
        1,
        "true",
        [("R-10", "R-9", BASE_TIME, "Oakford", "AA", 3, 2)],
    ),
    "fill_audit": (
        7,
        "filled_rows > 0",
        [
            ("temperature_f", 1, 0, 60.0, 45.0),
            ("precipitation_in", 1, 3, 0.0, 0.0),
            ("weather_condition", 1, 0, None, None),
        ],
    ),
    "day_hour_heatmap": (168, "NOT total_accidents <=> 0", [(4, 12, 3), (1, 23, 1)]),
    "day_hour_matrix": (
        7,
        "day_of_week <= 2",
        [(1, "Sunday", *[0] * 23, 1), (2, "Monday", *[0] * 24)],
    ),
    "weather_by_severity": (
        3,
        "true",
        [("Fair", 2, 2, 2 / 3), ("Fair", 4, 1, 1 / 3), ("Unknown", 7, 1, 1.0)],
    ),
    "infrastructure_audit": (
        3,
        "true",
        [(False, 2, 0.25), (True, 1, -1.0), (None, 1, None)],
    ),
    "road_feature_impact": (
        15,
        "feature = 'bump' OR flag_value IS NOT FALSE",
        [
            ("bump", False, 4, 3.75, 35.0),
            ("traffic_signal", True, 1, 4.0, 90.0),
            ("traffic_signal", None, 1, 7.0, -10.0),
        ],
    ),
    "dashboard_cube": (
        38,
        "rolled_up IN (7, 15)",
        [
            (7, "AA", *[None] * 3, 3, 8 / 3, 50.0),
            (7, *[None] * 4, 1, 7.0, -10.0),
            (15, *[None] * 4, 4, 3.75, 35.0),
        ],
    ),
    "place_rollup": (
        8,
        "city IS NULL AND level IN ('city', 'total')",
        [
            ("city", "AA", "Ash", None, 1, 4.0, 90.0),
            ("total", None, None, None, 4, 3.75, 35.0),
        ],
    ),
    "geo_zoom_levels": (
        18,
        "zoom = 3",
        [(3, 320, -800, 2, 2.0), (3, -1, -800, 1, 4.0)],
    ),
    "approx_frequent_spots": (2, "true", [(10_240, -25_600, 2), (-1, -25_600, 1)]),
    "top_cities_per_state": (
        3,
        "true",
        [
            ("AA", "Oakford", 1, 2, 2 / 3),
            ("AA", None, 2, 1, 1 / 3),
            (None, "Oakford", 1, 1, 1.0),
        ],
    ),
    "severity_correlations": (
        8,
        "pair_count < 4",
        [
            ("temperature_f", 3, -1.0),
            ("precipitation_in", 3, None),
            ("distance_mi", 3, -1.0),
        ],
    ),
    "class_distribution": (
        3,
        "true",
        [(2, 2, 0.5, 0.75), (4, 1, 0.25, 1.5), (7, 1, 0.25, None)],
    ),
    "csv_header_check": (
        4,
        "true",
        [
            (1, 46, 0, 0, 0, 0, True, True),
            (2, 33, 0, 15, 2, 0, False, True),
            (3, 3, 30, 15, 1, 1, False, False),
            (4, 0, 31, 15, 0, 0, False, False),
        ],
    ),
    "csv_schema_inference": (
        79,
        "lower(header_name) IN ('severity', 'end_time', 'lanes')",
        [
            (1, 3, "SEVERITY", "double", 3),
            (1, 5, "END_TIME", "timestamp", 3),
            (2, 1, "Severity", "int", 2),
            (2, 3, "End_Time", "string", 0),
            (2, 32, "Lanes", "int", 2),
        ],
    ),
    "upload_run_status": (
        4,
        "status = 'SUCCESS' OR error IS NULL OR lines_read IS NOT NULL",
        [
            (1, "file 1", "SUCCESS", None, 4, 2, 1, 1),
            (2, "file 2", "SUCCESS", None, 2, 0, 0, 0),
        ],
    ),
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_expected_results(run, name):
    row_count, condition, expected = EXPECTED_RESULTS[name]
    rows = run(name).selectExpr("*", condition).collect()
    assert len(rows) == row_count
    assert_same_rows([row[:-1] for row in rows if row[-1]], expected)


def test_unknown_columns_pass_through_unchanged(run):
    result_df = run("drop_and_rename").select(
        "upload_id", "distance_mi", "extra_fields"
    )
    assert_same_rows(
        result_df,
        [
            (1, 0.25, None),
            (1, 0.25, None),
            (2, 0.25, "Lanes=007|=a,b"),
            (2, 0.25, "Lanes=7|="),
        ],
    )


def test_distance_baseline_breaks_ties_by_lowest_severity_and_falls_back_to_majority_class(
    spark, tmp_path
):
    train_samples = [(0.2, 3), (0.9, 1), (1.0, 2), (1.5, 2), (NAN, 4)]
    holdout_samples = [(0.5, 3), (1.9, 2), (None, 4), (9.0, 4)]
    reports = [
        make_report(distance_mi=miles, severity=severity)
        for miles, severity in train_samples
    ]
    reports += [
        make_report(distance_mi=miles, severity=severity, start_time=SUNDAY_NIGHT)
        for miles, severity in holdout_samples
    ]
    expected = [
        (1, 0, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.5, 1 / 3),
        (2, 1, 0, 1, 0, 0, 0.5, 1.0, 2 / 3, 0.5, 1 / 3),
        (3, 1, 1, 0, 0, 0, 0.0, 0.0, 0.0, 0.5, 1 / 3),
        (4, 2, 0, 1, 0, 1, 1.0, 0.5, 2 / 3, 0.5, 1 / 3),
    ]
    assert_same_rows(
        PLANS["baseline_metrics"](spark, write_tables(tmp_path, incidents=reports)),
        expected,
    )


def test_reporting_delay_excludes_redeliveries_and_corrections(spark, tmp_path):
    new_incident = {"id": "new", "start_time": datetime(2023, 3, 31, 12)}
    records = [
        make_delivery_record(0, 1),
        make_delivery_record(0, 2, severity=3),
        make_delivery_record(0, 3, **new_incident),
        make_delivery_record(9, 4, **new_incident | {"id": "a copy"}),
        make_delivery_record(5, 5, **new_incident, severity=4),
        make_delivery_record(20, 6, **new_incident | {"id": "late", "city": "Elm"}),
    ]
    delay_df = PLANS["reporting_delay"](
        spark,
        write_tables(tmp_path, incidents=[make_report()], incident_deliveries=records),
    )
    assert_same_rows(
        delay_df.filter("within_days IN (1, 7, 365)"),
        [(1, 1, 0.5, 0), (7, 1, 0.5, 1), (365, 2, 1.0, 1)],
    )


def test_patterns_include_all_condition_subsets_meeting_min_support(spark, tmp_path):
    shared_conditions = {
        "sunrise_sunset": None,
        "weather_condition": "Fog",
        "stop": True,
    }
    reports = make_distinct_reports(
        11, severity=4, bump=True, **shared_conditions
    ) + make_distinct_reports(10, visibility_mi=None, **shared_conditions)
    reports += make_distinct_reports(12) + make_distinct_reports(30, severity=None)
    lift = (11 / 21) / (11 / 33)
    fog_stop_patterns = [("Fog", ""), ("Fog", "stop"), (None, "stop")]
    expected = [
        (weather, None, None, flags, 21, 11, lift)
        for weather, flags in fog_stop_patterns
    ]
    expected.append((None, "Normal (>5mi)", None, "", 23, 11, (11 / 23) / (11 / 33)))
    assert_same_rows(
        PLANS["severe_condition_patterns"](
            spark, write_tables(tmp_path, incidents=reports)
        ),
        expected,
    )


def test_record_stays_active_while_any_current_file_contains_it(spark, tmp_path):
    ash_line = csv_line(make_report(city="Ash"))
    elm_line = csv_line(make_report(city="Elm"))
    uploads = [
        make_upload(1, HEADER, "a"),
        make_upload(2, HEADER, "b"),
        make_upload(3, HEADER, "a", day=2),
    ]
    uploads += [
        make_upload(5, "unusable", "b", day=3),
        make_upload(4, HEADER, "a", day=4),
    ]
    lines = (
        make_upload_lines(1, ash_line, elm_line, elm_line)
        + make_upload_lines(2, elm_line)
        + make_upload_lines(3, ash_line)
        + make_upload_lines(5, elm_line)
        + make_upload_lines(4, ash_line, elm_line)
    )
    history_df = PLANS["master_history"](
        spark, write_tables(tmp_path, uploads=uploads, upload_lines=lines)
    )
    expected = [("Ash", 1, 2, None), ("Elm", 1, 3, 5), ("Elm", 4, 3, None)]
    assert_same_rows(
        history_df.select("city", "added_by", "line_no", "removed_by"), expected
    )
    snapshot_counts = [
        master_as_of(history_df, upload["uploaded_at"], upload["upload_id"]).count()
        for upload in uploads
    ]
    assert snapshot_counts == [2, 2, 2, 1, 2]


def test_export_infers_extra_column_types_across_files_without_overwriting_columns(
    spark, tmp_path
):
    line = csv_line(make_report())
    timestamp_str = "2020-01-01 00:00:00.123456789"
    uploads = [
        make_upload(1, f"{HEADER},Year,seen `at`.,É,é"),
        make_upload(2, f"{HEADER},YEAR,, Open"),
    ]
    lines = make_upload_lines(
        1, f"{line},1,,,", f"{line},,,,", f"{line},,{timestamp_str},7,x"
    )
    lines += make_upload_lines(2, f"{line},1.0,,", f"{line},,-,TRUE")
    export_df = PLANS["clean_export"](
        spark, write_tables(tmp_path, uploads=uploads, upload_lines=lines)
    )
    expected = [
        ("year", "double", 1.0, None, None),
        (None, None, None, None, None),
        (
            "seen `at`.",
            "timestamp",
            None,
            datetime(2020, 1, 1) + timedelta(microseconds=123_456),
            None,
        ),
        ("É", "int", 7.0, None, None),
        ("é", "string", None, None, "x"),
        ("", "string", None, None, "-"),
        (" open", "boolean", 1.0, None, None),
    ]
    assert_same_rows(
        export_df.filter("year = 2021").select(export_df.columns[-5:]), expected
    )

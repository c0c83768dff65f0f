"""Tests for published summaries and SQL reports: thresholds, sort order and query parameters."""

import csv

import pytest

from milepost.jobs.publish import write_summary
from milepost.operators import reports, summaries
from tests.builders import (
    NAN,
    get_data_file_mtimes,
    make_distinct_reports,
    master,
    make_report,
)
from tests.comparison import assert_same_rows


def test_count_thresholds_are_exclusive(spark):
    master_df = master(
        spark,
        make_distinct_reports(10, city="Ten", weather_condition="Twenty")
        + make_distinct_reports(10, city=None, weather_condition="Twenty")
        + make_distinct_reports(11, city="Eleven", weather_condition=None)
        + make_distinct_reports(
            10, city="Ten", state="BB", weather_condition="Unknown"
        ),
    )
    assert_same_rows(summaries.WEATHER_IMPACT.of(master_df), [("Unknown", 2.0, 21)])
    assert_same_rows(
        summaries.SLOWEST_CITIES.of(master_df), [("Eleven", "AA", 30.0, 11)]
    )


def test_mean_severity_ignores_nulls_but_includes_out_of_range_values(spark):
    signal_records = [
        make_report(severity=severity, traffic_signal=True, minutes=10)
        for severity in (None, 1, 9)
    ]
    master_df = master(
        spark, [*signal_records, make_report(severity=None, traffic_signal=None)]
    )
    assert_same_rows(
        summaries.TRAFFIC_SIGNALS.of(master_df),
        [(True, 3, 5.0, 10.0), (None, 1, None, 30.0)],
    )


def test_summaries_from_shared_aggregates_match_direct_aggregation(spark):
    master_df = master(
        spark,
        make_distinct_reports(25, city=None, state=None)
        + make_distinct_reports(12, traffic_signal=None),
    )
    shared_aggregates = summaries.compute_shared_aggregates(master_df)
    for summary in summaries.SUMMARIES:
        assert_same_rows(summary.of_shared(shared_aggregates), summary.of(master_df))


def test_summary_is_written_as_single_sorted_file_with_nulls_last(spark, tmp_path):
    severity_by_weather = {"Fog": 3, "Rain": None, "Snow": 4, "Fair": 3}
    records = sum(
        (
            make_distinct_reports(21, weather_condition=condition, severity=severity)
            for condition, severity in severity_by_weather.items()
        ),
        [],
    )
    summary = summaries.WEATHER_IMPACT
    write_summary(summary, summary.of(master(spark, records)), str(tmp_path))

    (filename,) = get_data_file_mtimes(tmp_path)
    header, *rows = csv.reader((tmp_path / filename).read_text().splitlines())
    assert header == ["weather_condition", "avg_severity", "total_accidents"]
    assert [row[0] for row in rows] == ["Snow", "Fair", "Fog", "Rain"]


def test_top_cities_break_ties_by_name_with_nulls_last(spark):
    locations = [(None, "AA"), ("B", None), ("B", "AA"), ("a", "AA"), ("A", "BB")]
    master_df = master(
        spark,
        [make_report(city=city, state=state) for city, state in locations]
        + make_distinct_reports(2, city="Z"),
    )
    top_cities = [
        (row.city, row.state)
        for row in reports.TOP_CITIES.of(master_df, top=5).collect()
    ]
    assert top_cities == [
        ("Z", "AA"),
        ("A", "BB"),
        ("B", "AA"),
        ("B", None),
        ("a", "AA"),
    ]


def test_most_dangerous_states_require_more_than_100_incidents(spark):
    records = make_distinct_reports(
        100, state="XX", severity=4
    ) + make_distinct_reports(101, state="YY", severity=None)
    master_df = master(spark, records + make_distinct_reports(101, state="ZZ"))
    assert reports.MOST_DANGEROUS_STATES.of(master_df).collect() == [
        ("ZZ", 2.0, 101),
        ("YY", None, 101),
    ]


def test_low_visibility_bucket_bounds_are_inclusive(spark):
    severity_by_visibility = {None: 4, NAN: 4, 0.99: 4, 1.0: 1, 5.0: 1, 5.01: 2}
    master_df = master(
        spark,
        [
            make_report(visibility_mi=miles, severity=severity)
            for miles, severity in severity_by_visibility.items()
        ],
    )
    expected = [
        ("Very Low (<1mi)", 4.0, 3),
        ("Normal (>5mi)", 2.0, 1),
        ("Low (1-5mi)", 1.0, 2),
    ]
    assert reports.SEVERITY_BY_VISIBILITY.of(master_df).collect() == expected


def test_calendar_reports_are_sorted(spark):
    start_time = make_report()["start_time"]
    master_df = master(
        spark,
        [
            *make_distinct_reports(2),
            make_report(start_time=start_time.replace(month=1, day=3)),
        ],
    )
    assert reports.COUNT_BY_DAY_NAME.of(master_df).collect() == [
        ("Wednesday", 2),
        ("Sunday", 1),
    ]
    assert reports.MONTHLY_TREND.of(master_df).collect() == [(1, 1), (6, 2)]


def test_parameter_binding_prevents_sql_injection(spark):
    master_df = master(spark, [make_report(city="O'Hara"), make_report()])
    sql = "SELECT count(*) FROM master_clean WHERE city = :city"
    assert reports.run_sql(master_df, sql, {"city": "O'Hara"}).first()[0] == 1
    assert reports.run_sql(master_df, sql, {"city": "' OR '' = '"}).first()[0] == 0


def test_unknown_parameter_raises_value_error(spark):
    with pytest.raises(ValueError, match="no parameter bottom"):
        reports.TOP_CITIES.of(master(spark, []), bottom=3)

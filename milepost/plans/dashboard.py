"""Aggregates for the dashboard's charts and filters, computed from the incident history."""

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs.dashboard import get_dashboard_stats, refresh_dashboard
from milepost.jobs.publish import MASTER
from milepost.operators import marts
from milepost.operators.tallies import PARTIAL_AGG_INPUT_COLUMNS
from milepost.plans.common import ON_MAP_SQL, WITH_MASTER, read_master
from milepost.schema import ROAD_FLAGS
from milepost.sources.csv_datasets import write_csv
from milepost.sources.workspace import new_scratch_path


def city_inefficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean clearance time and incident count per city, for the treemap."""
    return marts.city_clearance(
        read_master(spark, data_dir, "city", "state", "duration_min")
    )


CITY_INEFFICIENCY_SQL = f"""{WITH_MASTER}
SELECT city, state, avg(duration_min) AS avg_duration_min, count(*) AS total_accidents FROM master GROUP BY ALL"""


def day_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by day of week and hour, for the heatmap."""
    return marts.day_hour_counts(read_master(spark, data_dir, "day_of_week", "hour"))


DAY_HOUR_HEATMAP_SQL = f"""{WITH_MASTER},
week AS (SELECT range::INT AS day_of_week, unnest(range(24))::INT AS hour FROM range(1, 8))
SELECT day_of_week, hour, count(start_time) AS total_accidents
FROM week LEFT JOIN master USING (day_of_week, hour) GROUP BY ALL"""


def day_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the heatmap counts to one row per day and one column per hour."""
    return marts.pivot_day_hour(read_master(spark, data_dir, "day_of_week", "hour"))


DAY_HOUR_MATRIX_SQL = f"""{WITH_MASTER},
week AS (SELECT range::INT AS day_of_week, dayname(DATE '2022-12-31' + range::INT) AS day_name FROM range(1, 8))
SELECT day_of_week, day_name, {", ".join(f"count(*) FILTER (hour = {hour}) AS h{hour:02d}" for hour in range(24))}
FROM week LEFT JOIN master USING (day_of_week) GROUP BY ALL"""


def weather_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by weather condition and severity, for the stacked bar chart."""
    return marts.severity_mix_by_weather(
        read_master(spark, data_dir, "weather_condition", "severity")
    )


WEATHER_BY_SEVERITY_SQL = f"""{WITH_MASTER}
SELECT weather_condition, severity, count(*) AS total_accidents,
    count(*) / sum(count(*)) OVER (PARTITION BY weather_condition) AS share
FROM master GROUP BY weather_condition, severity"""


def infrastructure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean length of road affected with and without a traffic signal nearby, for the audit chart."""
    return marts.distance_by_signal(
        read_master(spark, data_dir, "traffic_signal", "distance_mi")
    )


INFRASTRUCTURE_AUDIT_SQL = f"""{WITH_MASTER}
SELECT traffic_signal, count(*) AS total_accidents, avg(distance_mi) FILTER (isfinite(distance_mi)) AS avg_distance_mi
FROM master GROUP BY ALL"""


def road_feature_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incident count, severity and clearance time with and without each of the 13 road features nearby."""
    return marts.aggregate_by_road_flag(
        read_master(spark, data_dir, *ROAD_FLAGS, *PARTIAL_AGG_INPUT_COLUMNS)
    )


ROAD_FEATURE_IMPACT_SQL = f"""{WITH_MASTER},
flags AS (SELECT *, unnest({list(ROAD_FLAGS)}) AS feature, unnest([{", ".join(ROAD_FLAGS)}]) AS flag_value FROM master)
SELECT feature, flag_value, count(*) AS accident_count, avg(severity) AS avg_severity,
    avg(duration_min) AS avg_clearance_time
FROM flags GROUP BY ALL"""


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the metrics for every combination of the state, weather, rush-hour and signal filters."""
    return marts.build_filter_cube(
        read_master(spark, data_dir, *marts.CUBE_DIMENSIONS, *PARTIAL_AGG_INPUT_COLUMNS)
    )


DASHBOARD_CUBE_SQL = f"""{WITH_MASTER}
SELECT grouping(state, weather_condition, is_rush_hour, traffic_signal)::INT AS rolled_up,
    state, weather_condition, is_rush_hour, traffic_signal,
    count(*) AS total_accidents, avg(severity) AS avg_severity, avg(duration_min) AS avg_duration_min
FROM master GROUP BY CUBE (state, weather_condition, is_rush_hour, traffic_signal) HAVING count(*) > 0"""


def place_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the metrics to city, county, state and national level, for drill-down."""
    return marts.rollup_by_place(
        read_master(spark, data_dir, *marts.PLACE_LEVELS, *PARTIAL_AGG_INPUT_COLUMNS)
    )


PLACE_ROLLUP_SQL = f"""{WITH_MASTER}
SELECT ['city', 'county', 'state', 'total'][bit_count(grouping(state, county, city)) + 1] AS level, state, county, city,
    count(*) AS total_accidents, avg(severity) AS avg_severity, avg(duration_min) AS avg_duration_min
FROM master GROUP BY ROLLUP (state, county, city) HAVING count(*) > 0"""


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the master dataset, rebuild the five dashboard tables from that copy, and return their sizes."""
    output_dir = output_dir or new_scratch_path(spark, "dashboard")
    write_csv(read_master(spark, data_dir), f"{output_dir}/{MASTER}")
    refresh_dashboard(spark, output_dir, f"{output_dir}/dashboard")
    return get_dashboard_stats(spark, f"{output_dir}/dashboard")


DASHBOARD_REFRESH_SQL = f"""{WITH_MASTER}
SELECT 'geo_risk_grid' AS mart, count(DISTINCT row(floor(start_lat * 4), floor(start_lng * 4))) AS row_count,
    count(*) AS incident_count
FROM master WHERE {ON_MAP_SQL}
UNION ALL SELECT 'city_inefficiency', count(DISTINCT row(city, state)), count(*) FROM master
UNION ALL SELECT 'day_hour_heatmap', 168, count(*) FROM master
UNION ALL SELECT 'weather_by_severity', count(DISTINCT row(weather_condition, severity)), count(*) FROM master
UNION ALL SELECT 'infrastructure_audit', count(DISTINCT row(traffic_signal)), count(*) FROM master"""

"""Data quality repairs: weather imputation, DST-aware durations, city name normalization and entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from milepost.operators.matching import find_matching_pairs, cluster_reports
from milepost.operators.places import find_city_spelling_variants
from milepost.operators.response import compute_dst_aware_durations
from milepost.operators.weather import fill_from_station
from milepost.plans.common import ON_MAP_SQL, WITH_MASTER, read_incidents, read_master
from milepost.schema import WEATHER_MEASURES


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weather measures with the station's latest reading in the prior 24 hours, defaulting to zero."""
    return fill_from_station(read_incidents(spark, data_dir))


WEATHER_GAP_FILL_SQL = f"""
WITH long AS (
    SELECT id, airport_code, start_time, weather_timestamp,
        unnest({list(WEATHER_MEASURES)}) AS measure, unnest([{", ".join(WEATHER_MEASURES)}]) AS value
    FROM incidents WHERE airport_code IS NOT NULL
),
gaps AS (
    SELECT DISTINCT id, airport_code, start_time, measure FROM long
    WHERE start_time IS NOT NULL AND coalesce(isnan(value), true)
),
readings AS (
    SELECT airport_code, measure, weather_timestamp AS time, max(value) AS value FROM long
    WHERE isfinite(value) AND weather_timestamp IS NOT NULL GROUP BY ALL
)
SELECT gaps.*, if(time >= start_time - INTERVAL 24 HOURS, value, 0) AS filled_value,
    if(time >= start_time - INTERVAL 24 HOURS, time, NULL) AS reading_time
FROM gaps ASOF LEFT JOIN readings
    ON gaps.airport_code = readings.airport_code AND gaps.measure = readings.measure AND start_time >= time"""


def zone_aware_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's clearance time in elapsed minutes, correcting for daylight saving time transitions."""
    return compute_dst_aware_durations(read_incidents(spark, data_dir))


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a city across aggregate rows, and map each to the most frequent spelling."""
    return find_city_spelling_variants(read_master(spark, data_dir, "state", "city"))


CITY_SPELLING_VARIANTS_SQL = f"""{WITH_MASTER},
spellings AS (
    SELECT state, city, count(*) AS total_accidents, nfc_normalize(lower(trim(city, ' '))) AS name
    FROM master WHERE city IS NOT NULL GROUP BY state, city
)
SELECT state, city, total_accidents, first(city ORDER BY total_accidents DESC, city) OVER same AS usual_spelling,
    sum(total_accidents) OVER same::BIGINT AS city_accidents
FROM spellings WINDOW same AS (PARTITION BY state, name) QUALIFY count(*) OVER same > 1"""


def cross_source_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of reports from different sources that start within 10 minutes and 0.1 miles of each other."""
    return find_matching_pairs(read_incidents(spark, data_dir))


_MATCHING_CTES = f"""
located AS (
    SELECT id, source, epoch_us(start_time) AS us, radians(start_lat) AS lat, radians(start_lng) AS lng
    FROM incidents WHERE {ON_MAP_SQL}
),
links AS (
    SELECT a.id AS id_a, b.id AS id_b, min(abs(a.us - b.us)) / 1e6 AS seconds_apart
    FROM located a JOIN located b ON b.us BETWEEN a.us - 600000000 AND a.us + 600000000
    WHERE a.id != b.id AND a.source != b.source AND 2 * 3958.8 * asin(sqrt(least(1,
        sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ** 2))) <= 0.1
    GROUP BY ALL
)"""
CROSS_SOURCE_MATCHES_SQL = (
    f"WITH {_MATCHING_CTES} SELECT * FROM links WHERE id_a < id_b"
)


def duplicate_report_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group matching reports into connected components and return each matched report's cluster ID and size."""
    return cluster_reports(read_incidents(spark, data_dir))


DUPLICATE_REPORT_CLUSTERS_SQL = f"""WITH RECURSIVE {_MATCHING_CTES},
reached(id, other) AS (
    SELECT id_a, id_a FROM links UNION SELECT id, id_b FROM reached JOIN links ON other = id_a
)
SELECT id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY id"""

"""Publish the incident history as CSV datasets. Each plan reads its output back and returns it."""

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs.publish import (
    MASTER,
    ML_READY,
    publish,
    read_dataset,
    read_summaries,
    write_summary,
)
from milepost.operators import summaries
from milepost.operators.features import select_training_columns
from milepost.plans.common import WITH_MASTER, read_incidents, read_master
from milepost.schema import ML_EXCLUDED_COLUMNS, RAW_SCHEMA
from milepost.sources.csv_datasets import read_csv, write_csv
from milepost.sources.tables import repartition_if_small
from milepost.sources.workspace import new_scratch_path


def _publish_rows(name: str, df: DataFrame, output_dir: str | None) -> DataFrame:
    output_dir = output_dir or new_scratch_path(df.sparkSession, name)
    write_csv(df, f"{output_dir}/{name}")
    return read_dataset(df.sparkSession, output_dir, name)


def _publish_summary(
    summary: summaries.Summary,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    output_dir = output_dir or new_scratch_path(spark, summary.name)
    write_summary(
        summary, summary.of(read_master(spark, data_dir, *summary.reads)), output_dir
    )
    return read_dataset(spark, output_dir, summary.name)


def master_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the master dataset: deduplicated, complete incidents with imputed weather values and time features."""
    return _publish_rows(MASTER, read_master(spark, data_dir), output_dir)


MASTER_CLEAN_SQL = f"{WITH_MASTER} SELECT * FROM master"


def ml_ready(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the training dataset: the master rows with only the columns that a severity model may use."""
    return _publish_rows(
        ML_READY, select_training_columns(read_master(spark, data_dir)), output_dir
    )


ML_READY_SQL = (
    f"{WITH_MASTER} SELECT * EXCLUDE ({', '.join(ML_EXCLUDED_COLUMNS)}) FROM master"
)


def state_hotspots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the incident count per state, in descending order."""
    return _publish_summary(summaries.STATE_HOTSPOTS, spark, data_dir, output_dir)


STATE_HOTSPOTS_SQL = (
    f"{WITH_MASTER} SELECT state, count(*) AS count FROM master GROUP BY ALL"
)


def rush_hour_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the incident count and mean severity during and outside rush hours."""
    return _publish_summary(summaries.RUSH_HOUR_IMPACT, spark, data_dir, output_dir)


RUSH_HOUR_IMPACT_SQL = f"""{WITH_MASTER}
SELECT is_rush_hour, count(*) AS total_accidents, avg(severity) AS avg_severity FROM master GROUP BY ALL"""


def weather_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the weather conditions with over 20 incidents, ordered by descending mean severity."""
    return _publish_summary(summaries.WEATHER_IMPACT, spark, data_dir, output_dir)


WEATHER_IMPACT_SQL = f"""{WITH_MASTER}
SELECT weather_condition, avg(severity) AS avg_severity, count(*) AS total_accidents
FROM master GROUP BY ALL HAVING count(*) > 20"""


def traffic_signals_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish incident count, mean severity and mean clearance time with and without a traffic signal nearby."""
    return _publish_summary(summaries.TRAFFIC_SIGNALS, spark, data_dir, output_dir)


TRAFFIC_SIGNALS_ANALYSIS_SQL = f"""{WITH_MASTER}
SELECT traffic_signal, count(*) AS accident_count, avg(severity) AS avg_severity,
    avg(duration_min) AS avg_clearance_time
FROM master GROUP BY ALL"""


def slowest_cities_to_clear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cities with over 10 incidents, ordered by descending mean clearance time."""
    return _publish_summary(summaries.SLOWEST_CITIES, spark, data_dir, output_dir)


SLOWEST_CITIES_SELECT = """
SELECT city, state, avg(duration_min) AS avg_duration_min, count(*) AS total_accidents
FROM master GROUP BY ALL HAVING count(*) > 10"""
SLOWEST_CITIES_TO_CLEAR_SQL = WITH_MASTER + SLOWEST_CITIES_SELECT


def publish_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the history once, publish all seven datasets, and return the union of the summaries."""
    output_dir = output_dir or new_scratch_path(spark, "published")
    publish(read_incidents(spark, data_dir), output_dir)
    return read_summaries(spark, output_dir)


SUMMARIES_SELECT = """
SELECT 'state_hotspots' AS summary, state AS group_value, NULL::VARCHAR AS group_state,
    count(*) AS total_accidents, NULL::DOUBLE AS avg_severity, NULL::DOUBLE AS avg_duration_min
FROM master GROUP BY state
UNION ALL
SELECT 'rush_hour_impact', is_rush_hour::VARCHAR, NULL, count(*), avg(severity), NULL
FROM master GROUP BY is_rush_hour
UNION ALL
SELECT 'weather_impact', weather_condition, NULL, count(*), avg(severity), NULL
FROM master GROUP BY weather_condition HAVING count(*) > 20
UNION ALL
SELECT 'traffic_signals_analysis', traffic_signal::VARCHAR, NULL, count(*), avg(severity), avg(duration_min)
FROM master GROUP BY traffic_signal
UNION ALL
SELECT 'slowest_cities_to_clear', city, state, count(*), NULL, avg(duration_min)
FROM master GROUP BY city, state HAVING count(*) > 10"""
PUBLISH_DATASETS_SQL = WITH_MASTER + SUMMARIES_SELECT


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw history to CSV losslessly and read it back."""
    path = f"{output_dir or new_scratch_path(spark, 'export')}/incidents"
    write_csv(repartition_if_small(read_incidents(spark, data_dir)), path)
    return read_csv(spark, path, RAW_SCHEMA)


CSV_ROUND_TRIP_SQL = "SELECT * FROM incidents"

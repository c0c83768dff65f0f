"""Input readers shared by most plans, and their DuckDB SQL equivalents."""

from pyspark.sql import DataFrame, SparkSession

from milepost.operators.features import build_master, build_master_columns
from milepost.schema import KEPT_COLUMNS, WEATHER_MEASURES
from milepost.sources.tables import read_table


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw incident history."""
    return read_table(spark, data_dir, "incidents")


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental records that the feeds delivered after the historical load."""
    return read_table(spark, data_dir, "incident_deliveries")


def read_archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the archived uploads and their lines."""
    return read_table(spark, data_dir, "uploads"), read_table(
        spark, data_dir, "upload_lines"
    )


def read_master(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Build the master dataset from the incident history, with the given columns (all by default)."""
    history_df = read_incidents(spark, data_dir)
    return (
        build_master_columns(history_df, columns)
        if columns
        else build_master(history_df)
    )


KEPT_SQL = ", ".join(KEPT_COLUMNS)
COMPLETE_SQL = """(
    start_time IS NOT NULL AND end_time IS NOT NULL
    AND NOT coalesce(isnan(start_lat), true) AND NOT coalesce(isnan(start_lng), true)
)"""
ON_MAP_SQL = "abs(start_lat) <= 90 AND abs(start_lng) <= 180"


def build_cleaning_ctes(source_table: str, *extra_columns: str) -> str:
    """Return SQL defining the ``measured`` (before imputation) and ``master`` CTEs over a table of raw reports."""
    fill_exprs = ", ".join(
        f"CASE WHEN NOT isnan({name}) THEN {name} ELSE 0 END AS {name}"
        for name in WEATHER_MEASURES
    )
    return f"""
measured AS (SELECT DISTINCT {", ".join([KEPT_SQL, *extra_columns])} FROM {source_table} WHERE {COMPLETE_SQL}),
master AS (
    SELECT * REPLACE ({fill_exprs}, coalesce(weather_condition, 'Unknown') AS weather_condition),
        year(start_time)::INT AS year,
        month(start_time)::INT AS month,
        hour(start_time)::INT AS hour,
        dayofweek(start_time)::INT + 1 AS day_of_week,
        date_diff('second', date_trunc('second', start_time), date_trunc('second', end_time)) / 60 AS duration_min,
        (hour(start_time) BETWEEN 7 AND 9 OR hour(start_time) BETWEEN 16 AND 18)::INT AS is_rush_hour,
        (isodow(start_time) >= 6)::INT AS is_weekend
    FROM measured
)"""


WITH_MASTER = f"WITH {build_cleaning_ctes('incidents')}"

"""Rebuild the data marts for the five dashboard views from the published master dataset."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from milepost.concurrency import map_concurrently
from milepost.jobs.publish import MASTER, read_dataset
from milepost.operators.maps import risk_grid
from milepost.operators.marts import (
    city_clearance,
    day_hour_counts,
    distance_by_signal,
    severity_mix_by_weather,
)
from milepost.sources.tables import write_table
from milepost.sources.workspace import scratch_space

MARTS = {
    "geo_risk_grid": risk_grid,
    "city_inefficiency": city_clearance,
    "day_hour_heatmap": day_hour_counts,
    "weather_by_severity": severity_mix_by_weather,
    "infrastructure_audit": distance_by_signal,
}
_DASHBOARD_COLUMNS = (
    "severity",
    "start_lat",
    "start_lng",
    "distance_mi",
    "city",
    "state",
    "weather_condition",
    "traffic_signal",
    "hour",
    "day_of_week",
    "duration_min",
)


def refresh_dashboard(
    spark: SparkSession, published_dir: str, dashboard_dir: str
) -> None:
    """Overwrite the five Parquet tables in ``dashboard_dir``. The CSV is parsed once, for the required columns only."""
    with scratch_space(spark) as scratch:
        master_df = scratch.table(
            read_dataset(spark, published_dir, MASTER).select(*_DASHBOARD_COLUMNS)
        )
        map_concurrently(
            spark,
            lambda name: write_table(MARTS[name](master_df), f"{dashboard_dir}/{name}"),
            MARTS,
        )


def get_dashboard_stats(spark: SparkSession, dashboard_dir: str) -> DataFrame:
    """Return the row count and incident count for each stored dashboard table."""

    def get_mart_stats(name: str) -> DataFrame:
        mart_df = spark.read.schema("total_accidents bigint").parquet(
            f"{dashboard_dir}/{name}"
        )
        incident_count_expr = "coalesce(sum(total_accidents), 0) AS incident_count"
        return mart_df.selectExpr(
            f"'{name}' AS mart", "count(*) AS row_count", incident_count_expr
        )

    return reduce(DataFrame.union, map(get_mart_stats, MARTS))

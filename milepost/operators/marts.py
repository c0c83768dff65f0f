"""Data marts for the dashboard's charts and filters. The map tables are in ``operators.maps``."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.clock import DAY_NAMES, day_name
from milepost.functions.missing import finite_or_null
from milepost.operators.summaries import SLOWEST_CITIES
from milepost.operators.tallies import (
    merge_partial_aggregates,
    mean_duration,
    mean_severity,
    merge_agg_exprs,
    compute_partial_aggregates,
    volume,
)
from milepost.schema import ROAD_FLAGS

HOURS = range(24)
PLACE_LEVELS = ("state", "county", "city")
CUBE_DIMENSIONS = ("state", "weather_condition", "is_rush_hour", "traffic_signal")


def city_clearance(master: DataFrame) -> DataFrame:
    """Compute mean clearance time and incident count per city, with no minimum incident count."""
    return replace(SLOWEST_CITIES, more_than=0).of(master)


def day_hour_counts(master: DataFrame) -> DataFrame:
    """Count incidents for each of the 168 hours of the week, zero-filling hours with no incidents."""
    counts = master.groupBy("day_of_week", "hour").count()
    week_hours = master.sparkSession.range(
        0, len(DAY_NAMES) * len(HOURS), numPartitions=1
    )
    zero_counts = week_hours.selectExpr(
        f"int(id div {len(HOURS)} + 1)", f"int(mod(id, {len(HOURS)}))", "0L"
    )
    return (
        counts.union(zero_counts)
        .groupBy("day_of_week", "hour")
        .agg(F.sum("count").alias("total_accidents"))
    )


def pivot_day_hour(master: DataFrame) -> DataFrame:
    """Pivot hourly incident counts to one row per day of the week, with columns ``h00`` to ``h23``."""
    hour_columns = [f"h{hour:02d}" for hour in HOURS]
    counts = day_hour_counts(master).withColumn(
        "column", F.format_string("h%02d", "hour")
    )
    pivoted = (
        counts.groupBy("day_of_week")
        .pivot("column", hour_columns)
        .sum("total_accidents")
    )
    return pivoted.select("day_of_week", day_name().alias("day_name"), *hour_columns)


def severity_mix_by_weather(master: DataFrame) -> DataFrame:
    """Count incidents by weather condition and severity, with each severity's share of the condition total."""
    condition_total = F.sum("incidents").over(Window.partitionBy("weather_condition"))
    share = (F.col("incidents") / condition_total).alias("share")
    return compute_partial_aggregates(master, "weather_condition", "severity").select(
        "weather_condition", "severity", volume(), share
    )


def distance_by_signal(master: DataFrame) -> DataFrame:
    """Compute mean affected road length with and without a traffic signal, ignoring non-finite distances."""
    return master.groupBy("traffic_signal").agg(
        F.count("*").alias("total_accidents"),
        F.expr(f"avg({finite_or_null('distance_mi')}) AS avg_distance_mi"),
    )


def aggregate_by_road_flag(master: DataFrame) -> DataFrame:
    """Compute incident count, mean severity and mean clearance time for each value of each road flag.

    Rows are pre-aggregated by flag combination, so the unpivot replicates only a few aggregate rows 13 times.
    """
    partials = compute_partial_aggregates(master, *ROAD_FLAGS)
    measure_columns = [
        column for column in partials.columns if column not in ROAD_FLAGS
    ]
    unpivoted = partials.unpivot(
        measure_columns, list(ROAD_FLAGS), "feature", "flag_value"
    )
    metrics = (
        volume("accident_count"),
        mean_severity(),
        mean_duration("avg_clearance_time"),
    )
    return merge_partial_aggregates(unpivoted, "feature", "flag_value").select(
        "feature", "flag_value", *metrics
    )


def build_filter_cube(master: DataFrame) -> DataFrame:
    """Compute the dashboard's measures for every combination of its four filters.

    ``rolled_up`` has a bit set for each unapplied filter, with the first filter in the most significant bit.
    This distinguishes subtotal nulls from nulls in the data. The cube runs on partial aggregates, not raw rows.
    """
    partials = compute_partial_aggregates(master, *CUBE_DIMENSIONS)
    totals = partials.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *merge_agg_exprs(partials)
    )
    return totals.select(
        "rolled_up", *CUBE_DIMENSIONS, volume(), mean_severity(), mean_duration()
    )


def rollup_by_place(master: DataFrame) -> DataFrame:
    """Roll up the measures by city, county, state and grand total, with ``level`` identifying the grain."""
    level = (
        F.when(F.grouping("state") == 1, "total")
        .when(F.grouping("county") == 1, "state")
        .when(F.grouping("city") == 1, "county")
        .otherwise("city")
    )
    partials = compute_partial_aggregates(master, *PLACE_LEVELS)
    totals = partials.rollup(*PLACE_LEVELS).agg(
        level.alias("level"), *merge_agg_exprs(partials)
    )
    return totals.select(
        "level", *PLACE_LEVELS, volume(), mean_severity(), mean_duration()
    )

"""Imputation of missing weather values from the same station's latest reading."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.missing import finite_or_null, is_missing, missing
from milepost.operators.shapes import with_time_buckets
from milepost.schema import WEATHER_DEFAULTS, WEATHER_MEASURES
from milepost.sources.workspace import checkpoint_to_shared_dir

_STATION_TIME_KEYS = ["airport_code", "start_time"]
_STATION_BUCKET_KEYS = ["airport_code", "stretch"]


def fill_from_station(raw: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """Return one row per report and missing measure, with the station's latest reading and its timestamp.

    Only readings at the incident's start or up to ``max_age_hours`` earlier qualify. Timestamp ties go to the
    higher value. If no reading qualifies, the value is the measure's default and the timestamp is null.
    """
    with_station = raw.filter("airport_code IS NOT NULL")
    incomplete = with_station.filter("start_time IS NOT NULL").filter(
        is_missing(*WEATHER_MEASURES)
    )
    reports = incomplete.groupBy("id", *_STATION_TIME_KEYS).agg(
        *(
            F.expr(f"bool_or({missing(name)}) AS lacks_{name}")
            for name in WEATHER_MEASURES
        )
    )
    latest = _get_latest_readings(_build_station_timeline(with_station, incomplete))

    def build_stack_row(name: str) -> str:
        reading = f"if(start_time - {name}.time <= make_dt_interval(0, {max_age_hours}), {name}, NULL)"
        return f"'{name}', lacks_{name}, coalesce({reading}.value, {WEATHER_DEFAULTS[name]}), {reading}.time"

    stack_rows = ", ".join(map(build_stack_row, WEATHER_MEASURES))
    stack_expr = f"stack({len(WEATHER_MEASURES)}, {stack_rows}) AS (measure, lacking, filled_value, reading_time)"
    return (
        reports.join(latest, _STATION_TIME_KEYS)
        .selectExpr("id", *_STATION_TIME_KEYS, stack_expr)
        .filter("lacking")
        .drop("lacking")
    )


def _build_station_timeline(raw: DataFrame, incomplete: DataFrame) -> DataFrame:
    """Return one row per station and ``time`` with its max finite readings, time bucket and lookup flag (``asks``)."""
    values = [f"{finite_or_null(name)} AS {name}" for name in WEATHER_MEASURES]
    readings = raw.selectExpr(
        "airport_code", "weather_timestamp AS time", *values
    ).filter("time IS NOT NULL")
    lookups = incomplete.selectExpr(
        "airport_code", "start_time AS time", "true AS asks"
    )
    events = readings.unionByName(lookups, allowMissingColumns=True)
    max_exprs = (F.max(name).alias(name) for name in ("asks", *WEATHER_MEASURES))
    return with_time_buckets(
        events.groupBy("airport_code", "time").agg(*max_exprs), "time", events
    )


def _get_latest_readings(timeline: DataFrame) -> DataFrame:
    """Return each measure's latest ``(time, value)``, or null, per station and lookup time (an as-of join).

    Readings are forward-filled along the timeline to avoid a range join. Filling within time buckets spreads
    a skewed station across many tasks; only each bucket's last row is then propagated to later buckets.
    """
    bucket_window = Window.partitionBy(*_STATION_BUCKET_KEYS).orderBy("time")
    fill_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    fill_exprs = {
        name: F.expr(
            f"last(if({name} IS NULL, NULL, struct(time, {name} AS value)), true)"
        ).over(fill_window)
        for name in WEATHER_MEASURES
    }
    is_last = F.lead("time").over(bucket_window).isNull()
    filled = timeline.withColumns(fill_exprs | {"is_last": is_last})
    checkpointed = checkpoint_to_shared_dir(filled.filter("asks OR is_last"))

    prior_window = (
        Window.partitionBy("airport_code")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_readings = [
        F.last(name, ignorenulls=True).over(prior_window).alias(f"earlier_{name}")
        for name in WEATHER_MEASURES
    ]
    lookups = checkpointed.filter("asks").join(
        checkpointed.filter("is_last").select(*_STATION_BUCKET_KEYS, *prior_readings),
        _STATION_BUCKET_KEYS,
    )
    latest_exprs = [
        f"coalesce({name}, earlier_{name}) AS {name}" for name in WEATHER_MEASURES
    ]
    return lookups.selectExpr("airport_code", "time AS start_time", *latest_exprs)

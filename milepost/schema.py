"""Incident schema: column definitions, CSV header names and per-column cleaning rules."""

from typing import NamedTuple


class Field(NamedTuple):
    """A column definition in the raw incident schema."""

    name: str
    header: str
    type: str
    kept: bool


# Incident CSV columns in standard order: table column name, CSV header name,
# Spark type, and whether the column is kept after cleaning.
FIELDS = (
    Field("id", "ID", "string", False),
    Field("source", "Source", "string", False),
    Field("severity", "Severity", "int", True),
    Field("start_time", "Start_Time", "timestamp_ntz", True),
    Field("end_time", "End_Time", "timestamp_ntz", True),
    Field("start_lat", "Start_Lat", "double", True),
    Field("start_lng", "Start_Lng", "double", True),
    Field("end_lat", "End_Lat", "double", False),
    Field("end_lng", "End_Lng", "double", False),
    Field("distance_mi", "Distance(mi)", "double", True),
    Field("description", "Description", "string", False),
    Field("street", "Street", "string", False),
    Field("city", "City", "string", True),
    Field("county", "County", "string", True),
    Field("state", "State", "string", True),
    Field("zipcode", "Zipcode", "string", False),
    Field("country", "Country", "string", False),
    Field("timezone", "Timezone", "string", False),
    Field("airport_code", "Airport_Code", "string", False),
    Field("weather_timestamp", "Weather_Timestamp", "timestamp_ntz", False),
    Field("temperature_f", "Temperature(F)", "double", True),
    Field("wind_chill_f", "Wind_Chill(F)", "double", False),
    Field("humidity_perc", "Humidity(%)", "double", True),
    Field("pressure_in", "Pressure(in)", "double", True),
    Field("visibility_mi", "Visibility(mi)", "double", True),
    Field("wind_direction", "Wind_Direction", "string", True),
    Field("wind_speed_mph", "Wind_Speed(mph)", "double", True),
    Field("precipitation_in", "Precipitation(in)", "double", True),
    Field("weather_condition", "Weather_Condition", "string", True),
    Field("amenity", "Amenity", "boolean", True),
    Field("bump", "Bump", "boolean", True),
    Field("crossing", "Crossing", "boolean", True),
    Field("give_way", "Give_Way", "boolean", True),
    Field("junction", "Junction", "boolean", True),
    Field("no_exit", "No_Exit", "boolean", True),
    Field("railway", "Railway", "boolean", True),
    Field("roundabout", "Roundabout", "boolean", True),
    Field("station", "Station", "boolean", True),
    Field("stop", "Stop", "boolean", True),
    Field("traffic_calming", "Traffic_Calming", "boolean", True),
    Field("traffic_signal", "Traffic_Signal", "boolean", True),
    Field("turning_loop", "Turning_Loop", "boolean", True),
    Field("sunrise_sunset", "Sunrise_Sunset", "string", True),
    Field("civil_twilight", "Civil_Twilight", "string", False),
    Field("nautical_twilight", "Nautical_Twilight", "string", False),
    Field("astronomical_twilight", "Astronomical_Twilight", "string", False),
)

RAW_COLUMNS = tuple(field.name for field in FIELDS)
KEPT_COLUMNS = tuple(field.name for field in FIELDS if field.kept)
DROPPED_COLUMNS = tuple(field.name for field in FIELDS if not field.kept)
ROAD_FLAGS = tuple(field.name for field in FIELDS if field.type == "boolean")

# Valid severity levels, from least to most severe. Reports may also contain out-of-range values.
SEVERITIES = (1, 2, 3, 4)

# Columns required to determine when and where an incident occurred.
REQUIRED_COLUMNS = ("start_time", "end_time", "start_lat", "start_lng")

# Defaults used to impute missing weather values during cleaning.
WEATHER_DEFAULTS = {
    "temperature_f": 0.0,
    "humidity_perc": 0.0,
    "pressure_in": 0.0,
    "visibility_mi": 0.0,
    "wind_speed_mph": 0.0,
    "precipitation_in": 0.0,
    "weather_condition": "Unknown",
}
WEATHER_MEASURES = tuple(
    name for name, default in WEATHER_DEFAULTS.items() if isinstance(default, float)
)

# Derived columns added to the master dataset, with their types.
TIME_FEATURES = {
    "year": "int",
    "month": "int",
    "hour": "int",
    "day_of_week": "int",
    "duration_min": "double",
    "is_rush_hour": "int",
    "is_weekend": "int",
}
MASTER_COLUMNS = (*KEPT_COLUMNS, *TIME_FEATURES)

# Master columns excluded from the severity model: nearly constant, known only after clearance
# (data leakage), or too specific to one time and place to generalize.
ML_EXCLUDED_COLUMNS = (
    "roundabout",
    "turning_loop",
    "duration_min",
    "start_time",
    "end_time",
    "city",
    "county",
    "year",
)
ML_READY_COLUMNS = tuple(
    name for name in MASTER_COLUMNS if name not in ML_EXCLUDED_COLUMNS
)

COLUMN_TYPES = {field.name: field.type for field in FIELDS} | TIME_FEATURES


def build_schema_ddl(columns: tuple[str, ...]) -> str:
    """Build a Spark DDL schema string for the given raw or master columns."""
    return ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)


RAW_SCHEMA = build_schema_ddl(RAW_COLUMNS)
MASTER_SCHEMA = build_schema_ddl(MASTER_COLUMNS)
ML_READY_SCHEMA = build_schema_ddl(ML_READY_COLUMNS)
DELIVERY_SCHEMA = f"record_no bigint, delivered_at timestamp_ntz, {RAW_SCHEMA}"
STORAGE_EVENT_SCHEMA = (
    "event_id bigint, event_time timestamp_ntz, event_name string, object_key string, "
    "size_bytes bigint, upload_id bigint"
)

"""Builders for small test inputs. All reports, locations and files are synthetic."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from milepost.operators.features import build_master
from milepost.schema import DELIVERY_SCHEMA, FIELDS, RAW_SCHEMA, ROAD_FLAGS
from milepost.sources.tables import TABLE_SCHEMAS

Record = dict[str, object]

NAN, INF = float("nan"), float("inf")
BASE_TIME = datetime(2021, 6, 16, 12)
HEADER = ",".join(field.header for field in FIELDS)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULT_REPORT = dict.fromkeys(field.name for field in FIELDS) | dict.fromkeys(
    ROAD_FLAGS, False
)
_DEFAULT_REPORT |= {
    "id": "R-1",
    "source": "patrol",
    "severity": 2,
    "start_time": BASE_TIME,
    "start_lat": 40.0,
    "start_lng": -100.0,
    "distance_mi": 0.25,
    "city": "Oakford",
    "county": "Ash",
    "state": "AA",
    "timezone": "US/Central",
    "airport_code": "QAAA",
    "temperature_f": 70.0,
    "humidity_perc": 50.0,
    "pressure_in": 30.0,
    "visibility_mi": 10.0,
    "wind_direction": "N",
    "wind_speed_mph": 5.0,
    "precipitation_in": 0.0,
    "weather_condition": "Fair",
    "sunrise_sunset": "Day",
}


def make_report(minutes: float = 30, **overrides: object) -> Record:
    """Build a valid raw report lasting ``minutes``, with optional field overrides."""
    start = overrides.get("start_time") or BASE_TIME
    return (
        _DEFAULT_REPORT | {"end_time": start + timedelta(minutes=minutes)} | overrides
    )


def make_distinct_reports(count: int, **overrides: object) -> list[Record]:
    """Build ``count`` reports with sequential IDs and start times one second apart."""
    return [
        make_report(
            **{"id": f"R-{n}", "start_time": BASE_TIME + timedelta(seconds=n)}
            | overrides
        )
        for n in range(count)
    ]


def make_delivery_record(day: int, record_no: int, **overrides: object) -> Record:
    """Build a report record delivered ``day`` days after the first delivery."""
    return make_report(**overrides) | {
        "record_no": record_no,
        "delivered_at": datetime(2023, 4, 1) + timedelta(days=day),
    }


def make_arrow_table(records: Iterable[Mapping[str, object]], schema: str) -> pa.Table:
    """Build an Arrow table from records and a flat Spark DDL schema. Missing fields are null."""
    columns = [column.split() for column in schema.split(",")]
    return pa.Table.from_pylist(
        list(records),
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns]),
    )


def table(
    spark: SparkSession,
    records: Iterable[Mapping[str, object]],
    schema: str = RAW_SCHEMA,
) -> DataFrame:
    """Create a DataFrame from records, using the raw report schema by default."""
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Write all input tables as Parquet and return the directory. Unspecified tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def deliveries(spark: SparkSession, records: Iterable[Record]) -> DataFrame:
    """Create a DataFrame from records using the delivery schema."""
    return table(spark, records, DELIVERY_SCHEMA)


def master(spark: SparkSession, reports: Iterable[Record]) -> DataFrame:
    """Build the master DataFrame from raw reports."""
    return build_master(table(spark, reports))


def csv_line(record: Record, columns: Sequence[str] = tuple(_DEFAULT_REPORT)) -> str:
    """Format a record as a CSV line. Values are serialised with ``str``, so numeric fields can be given as text."""
    values = (
        "" if record[name] is None else str(record[name]).replace("nan", "NaN")
        for name in columns
    )
    return ",".join(
        '"' + value.replace('"', '""') + '"' if {",", '"'} & set(value) else value
        for value in values
    )


def write_reports_csv(
    path: Path, reports: Iterable[Record], header: str = HEADER
) -> None:
    """Write reports to a CSV file, overwriting any existing file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in [header, *map(csv_line, reports)]),
        encoding="utf-8",
    )


def get_data_file_mtimes(data_dir: Path | str) -> dict[str, int]:
    """Return the modification time of each data file under the directory, keyed by relative path."""
    files = (path for path in Path(data_dir).rglob("[!._]*") if path.is_file())
    return {str(path.relative_to(data_dir)): path.stat().st_mtime_ns for path in files}


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

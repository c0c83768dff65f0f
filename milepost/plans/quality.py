"""Data quality profiles and audits of the incident history, before and after cleaning."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import audits, profiling
from milepost.operators.cleaning import select_unimputed_columns
from milepost.plans.common import (
    COMPLETE_SQL,
    KEPT_SQL,
    WITH_MASTER,
    read_deliveries,
    read_incidents,
    read_master,
)
from milepost.schema import (
    COLUMN_TYPES,
    FIELDS,
    MASTER_COLUMNS,
    WEATHER_DEFAULTS,
    WEATHER_MEASURES,
)
from milepost.sources.tables import write_table
from milepost.sources.workspace import new_scratch_path

_NUMERIC_COLUMNS = tuple(
    name for name in MASTER_COLUMNS if COLUMN_TYPES[name] in ("int", "double")
)


def _union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL ".join(queries)


def profile_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print a preview of the raw reports, and return each column's type and missing value counts."""
    raw_df = read_incidents(spark, data_dir)
    raw_df.show(profiling.PREVIEW_ROWS)
    return profiling.profile_missing_values(raw_df)


PROFILE_RAW_SQL = _union_all(
    f"""SELECT '{field.name}' AS column_name, {position} AS position, '{field.type}' AS data_type,
        count(*) AS row_count, count(*) FILTER ({field.name} IS NULL) AS null_count,
        count(*) FILTER ({field.type == "double"} AND {field.name}::VARCHAR LIKE '%nan') AS nan_count,
        count(*) FILTER ({field.name}::VARCHAR = '') AS empty_count
    FROM incidents"""
    for position, field in enumerate(FIELDS, start=1)
)


def profile_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max, mean and standard deviation of each numeric master column."""
    return profiling.profile_numeric_columns(
        read_master(spark, data_dir, *_NUMERIC_COLUMNS)
    )


PROFILE_MASTER_SQL = WITH_MASTER + _union_all(
    f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(x) AS value_count, min(x) AS min_value,
        max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS stddev_value
    FROM (SELECT CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS x FROM master)"""
    for name in _NUMERIC_COLUMNS
)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality, to distinguish id, categorical and constant columns."""
    return profiling.profile_cardinality(read_incidents(spark, data_dir))


def validate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw reports that violate each validation rule. Cleaning does not enforce these rules."""
    return audits.count_rule_violations(read_incidents(spark, data_dir))


VALIDATE_INCIDENTS_SQL = _union_all(
    f"SELECT '{rule}' AS rule, count(*) FILTER ({violation_sql}) AS failed_rows, count(*) AS checked_rows FROM incidents"
    for rule, violation_sql in {
        "severity_range": "severity < 1 OR severity > 4",
        "end_before_start": "end_time < start_time",
        "position_range": (
            "abs(start_lat) > 90 AND NOT isnan(start_lat) OR abs(start_lng) > 180 AND NOT isnan(start_lng)"
        ),
        "negative_distance": "distance_mi < 0",
        "humidity_range": "humidity_perc < 0 OR humidity_perc > 100 AND NOT isnan(humidity_perc)",
        "repeated_id": "id IN (SELECT id FROM incidents GROUP BY id HAVING count(*) > 1)",
    }.items()
)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports that cleaning reads, drops as duplicates, drops as incomplete and retains."""
    return audits.count_cleaning_outcomes(read_incidents(spark, data_dir))


STAGE_COUNTS_SQL = f"""{WITH_MASTER},
counts AS (
    SELECT (SELECT count(*) FROM incidents) AS raw_rows,
        (SELECT count(*) FROM (SELECT DISTINCT {KEPT_SQL} FROM incidents)) AS distinct_rows,
        (SELECT count(*) FROM master) AS clean_rows
)
SELECT raw_rows, distinct_rows, raw_rows - distinct_rows AS duplicates_removed,
    distinct_rows - clean_rows AS incomplete_removed, clean_rows
FROM counts"""


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate reports in the raw data, before cleaning drops their ids."""
    return audits.find_duplicate_groups(read_incidents(spark, data_dir))


DUPLICATE_GROUPS_SQL = f"""
SELECT min(id) AS first_id, max(id) AS last_id, start_time, city, state, count(*) AS copies,
    count(DISTINCT id) AS distinct_ids
FROM incidents GROUP BY {KEPT_SQL} HAVING count(*) > 1"""


def incomplete_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write reports missing a timestamp or coordinate to a quarantine table, listing the missing columns for each."""
    incomplete_df = audits.find_incomplete_reports(read_incidents(spark, data_dir))
    return write_table(
        incomplete_df,
        f"{output_dir or new_scratch_path(spark, 'quarantine')}/incomplete_rows",
    )


INCOMPLETE_ROWS_SQL = f"""
SELECT *, concat_ws(',',
    CASE WHEN start_time IS NULL THEN 'start_time' END,
    CASE WHEN end_time IS NULL THEN 'end_time' END,
    CASE WHEN coalesce(isnan(start_lat), true) THEN 'start_lat' END,
    CASE WHEN coalesce(isnan(start_lng), true) THEN 'start_lng' END) AS missing_columns
FROM incidents WHERE NOT {COMPLETE_SQL}"""


def fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the imputed values in each weather column and measure their effect on its mean."""
    return audits.measure_imputation_impact(
        select_unimputed_columns(
            read_incidents(spark, data_dir), tuple(WEATHER_DEFAULTS)
        )
    )


FILL_AUDIT_SQL = WITH_MASTER + _union_all(
    [
        *(f"""
            SELECT '{name}' AS column_name, count(*) FILTER (coalesce(isnan({name}), true)) AS filled_rows,
                count(*) FILTER ({name} = 0) AS default_rows, avg({name}) FILTER (isfinite({name})) AS mean_measured,
                (SELECT avg({name}) FROM master WHERE isfinite({name})) AS mean_filled
            FROM measured""" for name in WEATHER_MEASURES),
        """SELECT 'weather_condition', count(*) - count(weather_condition),
            count(*) FILTER (weather_condition = 'Unknown'), NULL, NULL
        FROM measured""",
    ]
)


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of incidents delivered within a day, week or month, to show when daily counts are final."""
    return audits.compute_arrival_curve(
        read_deliveries(spark, data_dir), read_incidents(spark, data_dir)
    )


REPORTING_DELAY_SQL = f"""
WITH reports AS (
    SELECT start_time, delivered_at,
        row_number() OVER (PARTITION BY {KEPT_SQL} ORDER BY delivered_at NULLS FIRST, record_no) = 1 AS is_original,
        row_number() OVER (PARTITION BY id ORDER BY delivered_at NULLS FIRST, record_no) = 1 AS is_new
    FROM (FROM incidents UNION ALL BY NAME FROM incident_deliveries) WHERE {COMPLETE_SQL}
),
arrivals AS (FROM reports WHERE is_original AND delivered_at IS NOT NULL)
SELECT within_days, count(*) FILTER (is_new) AS arrived_incidents,
    count(*) FILTER (is_new) / (SELECT nullif(count(*), 0) FROM arrivals WHERE is_new) AS arrived_share,
    count(*) FILTER (NOT is_new) AS arrived_corrections
FROM (SELECT unnest({list(audits.ARRIVAL_DAYS)}) AS within_days)
LEFT JOIN arrivals ON delivered_at <= start_time + to_days(within_days) GROUP BY within_days"""

"""Derive time features and build the master and training datasets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import minutes_between
from milepost.operators.cleaning import (
    deduplicate_incidents,
    drop_incomplete,
    fill_gaps,
)
from milepost.operators.fingerprint import deduplicate_by_fingerprint, with_fingerprint
from milepost.schema import ML_EXCLUDED_COLUMNS

# Hours of the day that count as rush hour, and weekend day numbers (1 is Sunday).
RUSH_HOURS = (7, 8, 9, 16, 17, 18)
WEEKEND_DAYS = (1, 7)


def _membership_flag(expr: str, values: Sequence[int]) -> Column:
    return F.expr(f"if({expr} IN ({', '.join(map(str, values)) or 'NULL'}), 1, 0)")


def with_time_features(
    rows: DataFrame, rush_hours: Sequence[int] = RUSH_HOURS
) -> DataFrame:
    """Add the date parts of ``start_time``, the clearance time and the rush-hour and weekend flags."""
    start_time = F.col("start_time")
    return rows.withColumns(
        {
            "year": F.year(start_time),
            "month": F.month(start_time),
            "hour": F.hour(start_time),
            "day_of_week": F.dayofweek(start_time),
            "duration_min": minutes_between("start_time", "end_time"),
            "is_rush_hour": _membership_flag("hour(start_time)", rush_hours),
            "is_weekend": _membership_flag("dayofweek(start_time)", WEEKEND_DAYS),
        }
    )


def finish_master(measured: DataFrame) -> DataFrame:
    """Convert each complete row to a master row by imputing missing values and adding time features."""
    return measured.transform(fill_gaps).transform(with_time_features)


def build_master(raw: DataFrame) -> DataFrame:
    """Build the 38-column master dataset from raw reports, with one row per distinct, complete incident."""
    return finish_master(deduplicate_incidents(raw))


def build_fingerprinted_master(raw: DataFrame) -> DataFrame:
    """Build one master row per complete report, with a fingerprint for later deduplication."""
    return (
        raw.transform(drop_incomplete)
        .transform(with_fingerprint)
        .transform(finish_master)
    )


def build_master_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build only the given master columns, which is much cheaper than selecting them from ``build_master``.

    Spark cannot prune columns through a full-row deduplication, so the caller lists them up front.
    """
    return deduplicate_by_fingerprint(build_fingerprinted_master(raw), columns)


def select_training_columns(master: DataFrame) -> DataFrame:
    """Drop the master columns that must be excluded from severity model training."""
    return master.drop(*ML_EXCLUDED_COLUMNS)

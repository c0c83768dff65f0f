"""Arithmetic on wall-clock timestamps.

Incident timestamps are local, with no time zone (``timestamp_ntz``). ``unix_timestamp``, ``date_trunc`` and
``timestampdiff`` can convert them through the session time zone, which shifts values that fall in a daylight
saving gap. Subtracting two ``timestamp_ntz`` values avoids that conversion, so these helpers use subtraction.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered to match Spark's dayofweek, where 1 is Sunday.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

# An origin in year 1 keeps every offset positive, so truncating fractional seconds always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def to_whole_seconds(col_name: str) -> Column:
    """Return the whole wall-clock seconds from a fixed origin to the timestamp column."""
    return F.expr(f"bigint({col_name} - {_ORIGIN})")


def truncate_to_second(col_name: str) -> Column:
    """Truncate the timestamp column to whole seconds."""
    return F.expr(_ORIGIN) + to_whole_seconds(col_name).cast("interval second")


def minutes_between(start_col: str, end_col: str) -> Column:
    """Return the wall-clock minutes between two timestamp columns, each truncated to whole seconds."""
    return F.expr(
        f"(bigint({end_col} - {_ORIGIN}) - bigint({start_col} - {_ORIGIN})) / 60"
    )


def to_fractional_seconds(col_name: str) -> Column:
    """Like ``to_whole_seconds``, but return a double accurate to a few hundredths of a millisecond."""
    return F.expr(f"double(cast({col_name} - {_ORIGIN} AS decimal(18, 6)))")


def day_name(day_of_week: str = "day_of_week") -> Column:
    """Return the English name for day 1 (Sunday) to 7 (Saturday), regardless of locale; null for other values."""
    return F.get(F.lit(list(DAY_NAMES)), F.col(day_of_week) - 1)

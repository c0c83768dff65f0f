"""The five standard SQL reports over the master data, and support for ad hoc queries."""

import threading
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import DAY_NAMES
from milepost.schema import MASTER_COLUMNS

MASTER_VIEW = "master_clean"

# The temp view is session-scoped, so no other thread may replace it until the query is resolved.
_view_lock = threading.Lock()


def run_sql(
    master: DataFrame, query: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Register the master data as the temp view ``master_clean`` and run a SQL query against it.

    Named markers such as ``:state`` are bound to ``parameters`` and never interpolated into the query.
    """
    with _view_lock:
        master.createOrReplaceTempView(MASTER_VIEW)
        return master.sparkSession.sql(query, args=dict(parameters or {}))


@dataclass(frozen=True)
class Report:
    """A named SQL query with its required master columns and default parameter values."""

    name: str
    text: str
    reads: tuple[str, ...] = MASTER_COLUMNS
    defaults: Mapping[str, object] = field(default_factory=dict)

    def of(self, master: DataFrame, **overrides: object) -> DataFrame:
        """Run the report on the master data, applying any parameter overrides."""
        if unknown := overrides.keys() - self.defaults.keys():
            raise ValueError(
                f"{self.name} has no parameter {', '.join(sorted(unknown))}"
            )
        return run_sql(master, self.text, {**self.defaults, **overrides})


def _visibility_band_sql(lower_bound: object, upper_bound: object) -> str:
    return f"CASE WHEN visibility_mi < {lower_bound} THEN 0 WHEN visibility_mi <= {upper_bound} THEN 1 ELSE 2 END"


def visibility_category() -> Column:
    """Return the visibility band label used in the report. Null visibility is treated as normal."""
    bands = SEVERITY_BY_VISIBILITY.defaults
    return F.get(
        F.lit(bands["band_names"]),
        F.expr(_visibility_band_sql(bands["low_from"], bands["low_to"])),
    )


TOP_CITIES = Report(
    "top_cities_by_count",
    """
    SELECT city, state, count(*) AS accident_count
    FROM master_clean
    GROUP BY ALL
    ORDER BY accident_count DESC, city NULLS LAST, state NULLS LAST
    LIMIT :top
    """,
    reads=("city", "state"),
    defaults={"top": 10},
)

COUNT_BY_DAY_NAME = Report(
    "count_by_day_name",
    """
    SELECT element_at(:day_names, day_of_week) AS day_name, count(*) AS total_accidents
    FROM master_clean
    GROUP BY day_of_week
    ORDER BY total_accidents DESC, day_of_week
    """,
    reads=("day_of_week",),
    defaults={"day_names": list(DAY_NAMES)},
)

MOST_DANGEROUS_STATES = Report(
    "most_dangerous_states",
    """
    SELECT state, avg(severity) AS avg_severity, count(*) AS total
    FROM master_clean
    GROUP BY ALL
    HAVING total > :more_than
    ORDER BY avg_severity DESC NULLS LAST, state NULLS LAST
    LIMIT :top
    """,
    reads=("state", "severity"),
    defaults={"more_than": 100, "top": 5},
)

SEVERITY_BY_VISIBILITY = Report(
    "severity_by_visibility",
    f"""
    SELECT get(:band_names, band) AS visibility_category, avg(severity) AS avg_severity, count(*) AS count
    FROM (SELECT severity, {_visibility_band_sql(":low_from", ":low_to")} AS band FROM master_clean)
    GROUP BY band
    ORDER BY avg_severity DESC NULLS LAST, band
    """,
    reads=("visibility_mi", "severity"),
    # The three visibility bands in ascending order, and the inclusive bounds of the middle band in miles.
    defaults={
        "band_names": ["Very Low (<1mi)", "Low (1-5mi)", "Normal (>5mi)"],
        "low_from": 1,
        "low_to": 5,
    },
)

MONTHLY_TREND = Report(
    "monthly_trend",
    "SELECT month, count(*) AS total_accidents FROM master_clean GROUP BY ALL ORDER BY month",
    reads=("month",),
)

REPORTS = (
    TOP_CITIES,
    COUNT_BY_DAY_NAME,
    MOST_DANGEROUS_STATES,
    SEVERITY_BY_VISIBILITY,
    MONTHLY_TREND,
)

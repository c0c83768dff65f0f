"""Partial aggregates: the counts and sums used to derive volume, mean severity and mean clearance time.

Unlike means, counts and sums are additive. They can be rolled up to coarser groups or merged with
new months and late-arriving data without rescanning the incidents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each partial aggregate's SQL and required master column. Sums are whole numbers stored as doubles: they cannot
# overflow and are exact below 2**53, so means do not depend on Spark's summation order.
_PARTIAL_AGGS = {
    "incidents": ("count(*)", None),
    "graded": ("count(severity)", "severity"),
    "severity_sum": ("sum(double(severity))", "severity"),
    "duration_sum_s": ("sum(rint(duration_min * 60))", "duration_min"),
}
PARTIAL_AGG_SCHEMA = (
    "incidents bigint, graded bigint, severity_sum double, duration_sum_s double"
)
PARTIAL_AGG_INPUT_COLUMNS = ("severity", "duration_min")


def partial_agg_exprs(master: DataFrame) -> list[Column]:
    """Return the partial aggregate expressions whose input columns are present in ``master``."""
    available = {None, *master.columns}
    return [
        F.expr(f"{sql} AS {name}")
        for name, (sql, required) in _PARTIAL_AGGS.items()
        if required in available
    ]


def merge_agg_exprs(partials: DataFrame) -> list[Column]:
    """Return expressions that sum the partial aggregate columns in ``partials``."""
    return [
        F.expr(f"sum({name}) AS {name}")
        for name in partials.columns
        if name in _PARTIAL_AGGS
    ]


def compute_partial_aggregates(master: DataFrame, *keys: str) -> DataFrame:
    """Compute partial aggregates of the master data by ``keys``. Null keys form their own group."""
    return master.groupBy(*keys).agg(*partial_agg_exprs(master))


def merge_partial_aggregates(partials: DataFrame, *keys: str) -> DataFrame:
    """Roll up finer-grained partial aggregates to ``keys``."""
    return partials.groupBy(*keys).agg(*merge_agg_exprs(partials))


def volume(alias: str = "total_accidents") -> Column:
    """Return the incident count from partial aggregates."""
    return F.expr(f"incidents AS {alias}")


def mean_severity(alias: str = "avg_severity") -> Column:
    """Return the mean of non-null severities from partial aggregates, or null if there are none."""
    return F.expr(f"try_divide(severity_sum, graded) AS {alias}")


def mean_duration(alias: str = "avg_duration_min") -> Column:
    """Return the mean clearance time in minutes from partial aggregates."""
    return F.expr(f"try_divide(duration_sum_s, incidents) / 60 AS {alias}")

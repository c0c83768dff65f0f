"""SQL reports on the master data of the incident history."""

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import reports
from milepost.plans.common import WITH_MASTER, read_master


def _run_report(
    report: reports.Report, spark: SparkSession, data_dir: str, **overrides: object
) -> DataFrame:
    return report.of(read_master(spark, data_dir, *report.reads), **overrides)


def top_cities_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by incident count."""
    return _run_report(reports.TOP_CITIES, spark, data_dir)


TOP_CITIES_BY_COUNT_SQL = f"""{WITH_MASTER}
SELECT city, state, count(*) AS accident_count FROM master GROUP BY city, state
QUALIFY row_number() OVER (ORDER BY count(*) DESC, city, state) <= 10"""


def count_by_day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by day of the week, sorted by count in descending order."""
    return _run_report(reports.COUNT_BY_DAY_NAME, spark, data_dir)


COUNT_BY_DAY_NAME_SQL = f"""{WITH_MASTER}
SELECT dayname(start_time) AS day_name, count(*) AS total_accidents FROM master GROUP BY ALL"""


def most_dangerous_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five states by average severity, among those with more than 100 incidents."""
    return _run_report(reports.MOST_DANGEROUS_STATES, spark, data_dir)


MOST_DANGEROUS_STATES_SQL = f"""{WITH_MASTER},
states AS (SELECT state, avg(severity) AS avg_severity, count(*) AS total FROM master GROUP BY ALL)
SELECT * FROM states WHERE total > 100 QUALIFY row_number() OVER (ORDER BY avg_severity DESC, state) <= 5"""


def severity_by_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean severity in three visibility buckets. Missing visibility, imputed as 0, counts as very low."""
    return _run_report(reports.SEVERITY_BY_VISIBILITY, spark, data_dir)


SEVERITY_BY_VISIBILITY_SQL = f"""{WITH_MASTER}
SELECT if(visibility_mi < 1, 'Very Low (<1mi)', if(visibility_mi <= 5, 'Low (1-5mi)', 'Normal (>5mi)'))
        AS visibility_category,
    avg(severity) AS avg_severity, count(*) AS count
FROM master GROUP BY ALL"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by calendar month across all years to show seasonality."""
    return _run_report(reports.MONTHLY_TREND, spark, data_dir)


MONTHLY_TREND_SQL = (
    f"{WITH_MASTER} SELECT month, count(*) AS total_accidents FROM master GROUP BY ALL"
)


SEVERE_SHARE_BY_DAYLIGHT = reports.Report(
    "severe_share_by_daylight",
    """
    SELECT state, sunrise_sunset, count(*) AS total_accidents,
        count_if(severity >= :severe_from) / count(*) AS severe_share
    FROM master_clean
    GROUP BY ALL
    ORDER BY severe_share DESC, state NULLS LAST, sunrise_sunset NULLS LAST
    """,
    reads=("state", "sunrise_sunset", "severity"),
    defaults={"severe_from": 3},
)


def ad_hoc_sql_report(
    spark: SparkSession,
    data_dir: str,
    report: reports.Report = SEVERE_SHARE_BY_DAYLIGHT,
    **parameters: object,
) -> DataFrame:
    """Run a custom SQL report. Defaults to each state's share of severe incidents by day and by night."""
    return _run_report(report, spark, data_dir, **parameters)


AD_HOC_SQL_REPORT_SQL = f"""{WITH_MASTER}
SELECT state, sunrise_sunset, count(*) AS total_accidents, count(*) FILTER (severity >= 3) / count(*) AS severe_share
FROM master GROUP BY ALL"""

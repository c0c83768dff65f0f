"""Rankings, trends and response statistics of the incident history."""

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import patterns, response, risk, trends
from milepost.operators.cleaning import select_unimputed_columns
from milepost.plans.common import WITH_MASTER, read_incidents, read_master
from milepost.schema import ROAD_FLAGS, WEATHER_MEASURES


def top_cities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top ten cities by incident count, with their share of the state total."""
    return trends.rank_cities_by_state(read_master(spark, data_dir, "state", "city"))


TOP_CITIES_PER_STATE_SQL = f"""{WITH_MASTER}
SELECT state, city, row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, city)::INT AS city_rank,
    count(*) AS accident_count, count(*) / sum(count(*)) OVER (PARTITION BY state) AS state_share
FROM master GROUP BY state, city QUALIFY city_rank <= 10"""


def state_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by state and month, with a year-over-year comparison and a rolling 12-month total."""
    return trends.monthly_trend_by_state(
        read_master(spark, data_dir, "state", "year", "month")
    )


STATE_MONTHLY_TREND_SQL = f"""{WITH_MASTER},
months AS (SELECT state, year, month, year * 12 + month AS number, count(*) AS n FROM master GROUP BY ALL)
SELECT a.state, a.year, a.month, a.n AS total_accidents,
    coalesce(max(b.n) FILTER (a.number - b.number = 12), 0) AS year_ago_accidents,
    a.n / max(b.n) FILTER (a.number - b.number = 12) AS year_ratio,
    sum(b.n) FILTER (a.number - b.number BETWEEN 0 AND 11)::BIGINT AS twelve_month_accidents
FROM months a JOIN months b ON a.state IS NOT DISTINCT FROM b.state
GROUP BY a.state, a.year, a.month, a.n"""


def surge_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a state's incident count spiked above its weekday baseline, e.g. from a storm or feed error."""
    return trends.detect_daily_surges(
        read_master(spark, data_dir, "state", "start_time")
    )


SURGE_DAYS_SQL = f"""{WITH_MASTER},
days AS (SELECT state, start_time::DATE AS day, count(*) AS n FROM master GROUP BY ALL),
lookups AS (SELECT *, day - 7 * unnest(range(1, 9))::INT AS earlier FROM days),
compared AS (
    SELECT a.state, a.day, a.n AS total_accidents, avg(coalesce(b.n, 0)) AS usual_accidents,
        2 * sqrt(total_accidents + 0.375) - 2 * sqrt(usual_accidents + 0.375) AS surge_score
    FROM lookups a LEFT JOIN days b ON a.state IS NOT DISTINCT FROM b.state AND a.earlier = b.day
    GROUP BY a.state, a.day, a.n
)
SELECT * FROM compared c WHERE surge_score >= 3
    AND EXISTS (FROM days d WHERE d.state IS NOT DISTINCT FROM c.state AND c.day - d.day BETWEEN 1 AND 55)
    AND EXISTS (FROM days d WHERE d.state IS NOT DISTINCT FROM c.state AND c.day - d.day BETWEEN 56 AND 112)"""


def severe_condition_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent combinations of weather, visibility, daylight, time and road features, with their severity lift."""
    return patterns.mine_condition_patterns(
        read_master(spark, data_dir, *patterns.PATTERN_COLUMNS)
    )


_FLAG_CHOICES_SQL = ", ".join(
    f"unnest(if({flag}::BOOLEAN, ['{flag}', NULL], [NULL])) AS choice_{flag}(chosen)"
    for flag in patterns.FLAGS
)
SEVERE_CONDITION_PATTERNS_SQL = f"""{WITH_MASTER},
graded AS (
    SELECT *, CASE WHEN visibility_mi < 1 THEN 'Very Low (<1mi)' WHEN visibility_mi <= 5 THEN 'Low (1-5mi)'
        ELSE 'Normal (>5mi)' END AS band
    FROM master WHERE severity BETWEEN 1 AND 4
),
subsets AS (
    SELECT severity, w.chosen AS weather_condition, v.chosen AS visibility_category, s.chosen AS sunrise_sunset,
        concat_ws(',', {", ".join(f"choice_{flag}.chosen" for flag in patterns.FLAGS)}) AS flags
    FROM graded, unnest([weather_condition, NULL]) w(chosen), unnest([band, NULL]) v(chosen),
        unnest(if(sunrise_sunset IS NULL, [NULL], [sunrise_sunset, NULL])) s(chosen), {_FLAG_CHOICES_SQL}
)
SELECT * EXCLUDE (severity), count(*) AS total_accidents, count(*) FILTER (severity >= 3) AS severe_accidents,
    avg((severity >= 3)::INT) / (SELECT nullif(avg((severity >= 3)::INT), 0) FROM graded) AS lift
FROM subsets WHERE flags != '' OR coalesce(weather_condition, visibility_category, sunrise_sunset) IS NOT NULL
GROUP BY weather_condition, visibility_category, sunrise_sunset, flags HAVING count(*) > 20"""


def clearance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 clearance times, which are robust to outliers, per city with over 10 incidents."""
    return response.exact_clearance_percentiles(
        read_master(spark, data_dir, "city", "state", "duration_min")
    )


CLEARANCE_PERCENTILES_SQL = f"""{WITH_MASTER},
cities AS (
    SELECT city, state, count(*) AS n, list(duration_min ORDER BY duration_min) AS sorted FROM master GROUP BY ALL
)
SELECT city, state, n AS total_accidents, sorted[ceil(n * 50 / 100)::INT] AS p50_min,
    sorted[ceil(n * 90 / 100)::INT] AS p90_min, sorted[ceil(n * 99 / 100)::INT] AS p99_min
FROM cities WHERE n > 10"""


def approx_clearance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 clearance times per state without sorting."""
    return response.approx_clearance_percentiles(
        read_master(spark, data_dir, "state", "duration_min")
    )


def severity_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate severity with each weather measure, the affected distance and the clearance time."""
    columns = ("severity", *WEATHER_MEASURES, "distance_mi", "start_time", "end_time")
    return trends.correlate_with_severity(
        select_unimputed_columns(read_incidents(spark, data_dir), columns)
    )


SEVERITY_CORRELATIONS_SQL = f"""{WITH_MASTER},
timed AS (
    SELECT *, date_diff('second', date_trunc('second', start_time), date_trunc('second', end_time)) / 60 AS duration_min
    FROM measured WHERE severity IS NOT NULL
)""" + "\nUNION ALL".join(
    f"""
    SELECT '{name}' AS measure, count(*) AS pair_count,
        CASE WHEN count(DISTINCT severity) > 1 AND count(DISTINCT {name}) > 1 THEN corr(severity, {name}) END
            AS correlation
    FROM timed WHERE isfinite({name})""" for name in trends.CORRELATED_MEASURES
)


def peak_open_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's peak number of concurrent incidents and the time it was first reached."""
    return response.compute_peak_concurrency(
        read_master(spark, data_dir, "city", "state", "start_time", "end_time")
    )


PEAK_OPEN_INCIDENTS_SQL = f"""{WITH_MASTER},
changes AS (
    SELECT city, state, unnest([start_time, end_time]) AS instant, unnest([1, -1]) AS change
    FROM master WHERE end_time > start_time
),
levels AS (
    SELECT city, state, sum(change) OVER (PARTITION BY city, state ORDER BY instant)::BIGINT AS peak_open,
        instant AS peak_time
    FROM changes
)
SELECT * FROM levels QUALIFY row_number() OVER (PARTITION BY city, state ORDER BY peak_open DESC, peak_time) = 1"""


def city_severe_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's share of severe incidents, with a 95% Wilson confidence interval."""
    return risk.severe_share_by_city(
        read_master(spark, data_dir, "city", "state", "severity")
    )


CITY_SEVERE_SHARE_SQL = f"""{WITH_MASTER},
cities AS (
    SELECT city, state, count(*) AS n, avg((severity >= 3)::INT) AS p, 1.96e0 ** 2 / n AS t
    FROM master WHERE severity BETWEEN 1 AND 4 GROUP BY city, state
)
SELECT city, state, n AS graded_accidents, p AS severe_share,
    (p + t / 2 - sqrt(p * (1 - p) * t + t * t / 4)) / (1 + t) AS share_low,
    (p + t / 2 + sqrt(p * (1 - p) * t + t * t / 4)) / (1 + t) AS share_high
FROM cities"""


def road_feature_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative risk of a severe incident per road feature, stratified by state, daylight and rush hour."""
    return risk.relative_risk_by_road_flag(
        read_master(
            spark, data_dir, *risk.STRATIFICATION_COLUMNS, *ROAD_FLAGS, "severity"
        )
    )


ROAD_FEATURE_RISK_SQL = f"""{WITH_MASTER},
flags AS (
    SELECT *, (severity >= 3)::INT AS severe,
        unnest({list(ROAD_FLAGS)}) AS feature, unnest([{", ".join(ROAD_FLAGS)}]) AS near
    FROM master WHERE severity BETWEEN 1 AND 4
),
weighted AS (
    SELECT *, avg(near::INT) OVER (PARTITION BY feature, state, sunrise_sunset, is_rush_hour) AS near_share FROM flags
)
SELECT feature, count(*) FILTER (near) AS near_accidents, count(*) FILTER (NOT near) AS away_accidents,
    avg(severe) FILTER (near) / nullif(avg(severe) FILTER (NOT near), 0) AS crude_ratio,
    sum(if(near, severe * (1 - near_share), 0)) / nullif(sum(if(NOT near, severe * near_share, 0)), 0) AS adjusted_ratio
FROM weighted GROUP BY feature"""

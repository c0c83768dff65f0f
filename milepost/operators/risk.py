"""Severe incident risk, accounting for sampling error and confounding.

The published summaries compare unadjusted means. These are noisy for small cities and confound the effect
of a road feature with other properties of the locations and times at which it occurs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.schema import ROAD_FLAGS, SEVERITIES

SEVERE_THRESHOLD = 3
STRATIFICATION_COLUMNS = ("state", "sunrise_sunset", "is_rush_hour")


def count_severe_incidents(master: DataFrame, *keys: str) -> DataFrame:
    """Count each group's incidents with a valid severity of 1 to 4 (``graded``) and those that are ``severe``."""
    grouped = master.filter(F.col("severity").isin(*SEVERITIES)).groupBy(*keys)
    return grouped.agg(
        F.count("*").alias("graded"),
        F.count_if(F.col("severity") >= SEVERE_THRESHOLD).alias("severe"),
    )


def severe_share_by_city(master: DataFrame, z: float = 1.96) -> DataFrame:
    """Compute each city's severe share of incidents with a valid severity, and its Wilson score interval.

    Sorting by ``share_low`` accounts for sample size, so small cities need not be filtered out.
    The default ``z`` gives a 95% confidence interval.
    """
    total, severe = F.col("graded"), F.col("severe")
    share = severe / total
    centre = (severe + z**2 / 2) / (total + z**2)
    margin = z * F.sqrt(severe * (1 - share) + z**2 / 4) / (total + z**2)
    return count_severe_incidents(master, "city", "state").select(
        "city",
        "state",
        total.alias("graded_accidents"),
        share.alias("severe_share"),
        F.greatest(centre - margin, F.lit(0.0)).alias("share_low"),
        F.least(centre + margin, F.lit(1.0)).alias("share_high"),
    )


def relative_risk_by_road_flag(
    master: DataFrame, stratify_by: Sequence[str] = STRATIFICATION_COLUMNS
) -> DataFrame:
    """Compute the relative risk of an incident being severe near each road feature versus away from it.

    ``crude_ratio`` compares all incidents. ``adjusted_ratio`` compares them within each ``stratify_by`` stratum
    and pools the results with Mantel-Haenszel weights. Incidents with a null flag are excluded for that feature.
    """
    counts = count_severe_incidents(master, *stratify_by, *ROAD_FLAGS)
    flag_counts = counts.unpivot(
        [*stratify_by, "graded", "severe"], list(ROAD_FLAGS), "feature", "is_near"
    )
    strata = (
        flag_counts.groupBy("feature", *stratify_by)
        .agg(
            F.expr("sum(if(is_near, graded, 0)) AS near"),
            F.expr("sum(if(is_near, severe, 0)) AS near_severe"),
            F.expr("sum(if(NOT is_near, graded, 0)) AS away"),
            F.expr("sum(if(NOT is_near, severe, 0)) AS away_severe"),
        )
        .withColumn("near_share", F.expr("try_divide(near, near + away)"))
    )
    return strata.groupBy("feature").agg(
        F.expr("sum(near) AS near_accidents"),
        F.expr("sum(away) AS away_accidents"),
        F.expr(
            "try_divide(double(sum(near_severe)) * sum(away), double(sum(away_severe)) * sum(near)) AS crude_ratio"
        ),
        F.expr(
            "try_divide(sum(near_severe * (1 - near_share)), sum(away_severe * near_share)) AS adjusted_ratio"
        ),
    )

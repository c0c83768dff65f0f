"""Rankings, trends and correlations. Window functions run over aggregated rows, never individual incidents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.missing import finite_or_null
from milepost.operators.features import with_time_features
from milepost.operators.shapes import join_null_safe, aggregate_and_unpivot
from milepost.operators.tallies import compute_partial_aggregates, volume
from milepost.schema import WEATHER_MEASURES

CORRELATED_MEASURES = (*WEATHER_MEASURES, "distance_mi", "duration_min")


def rank_cities_by_state(master: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each state's top cities by incident count, with their share of the state total.

    State totals are joined in rather than computed over the ranking window, so each task can limit its
    output to ``top_n`` cities per state before the shuffle.
    """
    city_totals = compute_partial_aggregates(master, "state", "city")
    state_totals = city_totals.groupBy("state").agg(
        F.sum("incidents").alias("in_state")
    )
    window = Window.partitionBy("state").orderBy(
        F.desc("incidents"), F.asc_nulls_last("city")
    )
    top_cities = city_totals.withColumn(
        "city_rank", F.row_number().over(window)
    ).filter(F.col("city_rank") <= top_n)
    return join_null_safe(top_cities, state_totals, ["state"]).select(
        "state",
        "city",
        "city_rank",
        volume("accident_count"),
        F.expr("incidents / in_state AS state_share"),
    )


def monthly_trend_by_state(master: DataFrame) -> DataFrame:
    """Count incidents per state and month, with a year-over-year comparison and a rolling 12-month total.

    The windows use range frames over month numbers, so a month without incidents counts as zero and is not skipped.
    """
    month_window = Window.partitionBy("state").orderBy(F.expr("year * 12 + month"))
    prior_year_count = F.sum("incidents").over(month_window.rangeBetween(-12, -12))
    return compute_partial_aggregates(master, "state", "year", "month").select(
        "state",
        "year",
        "month",
        volume(),
        F.coalesce(prior_year_count, F.lit(0)).alias("year_ago_accidents"),
        (F.col("incidents") / prior_year_count).alias("year_ratio"),
        F.sum("incidents")
        .over(month_window.rangeBetween(-11, 0))
        .alias("twelve_month_accidents"),
    )


def detect_daily_surges(
    master: DataFrame, weeks: int = 8, min_score: float = 3.0
) -> DataFrame:
    """Find days when a state's incident count far exceeds its same-weekday mean over the previous ``weeks``.

    Days without incidents count as zero, so a day is scored only if the state's feed was active throughout: it must
    have reported both during the baseline period and in the equally long period ending on the baseline's first day.
    A count's standard deviation is about its square root, so ``surge_score`` is the difference between the Anscombe
    transforms of the count and the baseline. By chance alone it exceeds 3 about once in 700 days.
    """
    daily_totals = compute_partial_aggregates(
        master.withColumn("day", F.col("start_time").cast("date")), "state", "day"
    )
    epoch_day = F.unix_date("day")
    baseline_window = (
        Window.partitionBy("state", F.dayofweek("day"))
        .orderBy(epoch_day)
        .rangeBetween(-7 * weeks, -1)
    )
    with_baseline = daily_totals.withColumn(
        "usual_accidents",
        F.coalesce(F.sum("incidents").over(baseline_window), F.lit(0)) / weeks,
    )
    score = 2 * (
        F.sqrt(F.col("incidents") + 3 / 8) - F.sqrt(F.col("usual_accidents") + 3 / 8)
    )
    day_window = Window.partitionBy("state").orderBy(epoch_day)
    frames = (
        day_window.rangeBetween(-14 * weeks, -7 * weeks),
        day_window.rangeBetween(1 - 7 * weeks, -1),
    )
    with_feed_status = with_baseline.withColumn(
        "was_running", F.least(*(F.count("*").over(frame) for frame in frames)) > 0
    )
    surges = with_feed_status.filter(F.col("was_running") & (score >= min_score))
    return surges.select(
        "state", "day", volume(), "usual_accidents", score.alias("surge_score")
    )


def correlate_with_severity(incidents: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between severity and each measure, over rows where both are present.

    Expects incidents before imputation, since imputed zeros would be treated as real readings.
    """
    pair_exprs, statistics = [], {}
    for name in CORRELATED_MEASURES:
        severity_col = f"severity_with_{name}"
        pair_exprs += [
            f"{finite_or_null(name)} AS {name}",
            f"if({finite_or_null(name)} IS NULL, NULL, double(severity)) AS {severity_col}",
        ]
        # Computed explicitly because corr() raises under ANSI mode when either column is constant.
        pearson = f"try_divide(covar_pop({name}, {severity_col}), stddev_pop({name}) * stddev_pop({severity_col}))"
        both_vary = (
            f"min({name}) < max({name}) AND min({severity_col}) < max({severity_col})"
        )
        statistics[name] = {
            "pair_count": f"count({name})",
            "correlation": f"if({both_vary}, {pearson}, NULL)",
        }
    with_severity = with_time_features(incidents.filter("severity IS NOT NULL"))
    return aggregate_and_unpivot(
        with_severity.selectExpr(*pair_exprs), "measure", statistics
    )

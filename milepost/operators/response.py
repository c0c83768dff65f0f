"""Incident clearance times and peak concurrency.

Exact percentiles and running counts require sorting each city's incidents, and the data is skewed: one
city may hold a third of the rows. Both operators therefore split each city into buckets, sort only within
a bucket, and propagate running totals using one row per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.clock import truncate_to_second, minutes_between
from milepost.operators.shapes import with_time_buckets, join_null_safe

CITY_KEYS = ("city", "state")
PERCENTILES = (50, 90, 99)
TIME_ZONES = ("US/Eastern", "US/Central", "US/Mountain", "US/Pacific")


def _running_sum(column: str, partition_by: Sequence[str], order_by: str) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(column).over(window)


def exact_clearance_percentiles(
    master: DataFrame,
    keys: Sequence[str] = CITY_KEYS,
    percentiles: Sequence[int] = PERCENTILES,
    count_threshold: int = 10,
) -> DataFrame:
    """Compute nearest-rank clearance time percentiles for groups with more than ``count_threshold`` rows.

    A histogram of one-hour duration buckets locates the target ranks. Only buckets containing a target
    rank are sorted, and each has at most 3,600 distinct durations.
    """
    bucket_keys = (*keys, "hours")
    durations = (
        master.groupBy(*keys, "duration_min")
        .count()
        .withColumn("hours", F.expr("floor(duration_min / 60)"))
    )
    bucket_counts = durations.groupBy(*bucket_keys).agg(F.sum("count").alias("in_hour"))
    bucket_offsets = bucket_counts.withColumns(
        {
            "before": _running_sum("in_hour", keys, "hours") - F.col("in_hour"),
            "total_accidents": F.sum("in_hour").over(Window.partitionBy(*keys)),
        }
    )
    ranks = {pct: f"(total_accidents * {pct} + 99) div 100" for pct in percentiles}
    contains_rank = " OR ".join(
        f"{rank} - before BETWEEN 1 AND in_hour" for rank in ranks.values()
    )
    target_buckets = bucket_offsets.filter(
        f"total_accidents > {count_threshold} AND ({contains_rank})"
    )

    cumulative_count = F.col("before") + _running_sum(
        "count", bucket_keys, "duration_min"
    )
    ranked = join_null_safe(durations, target_buckets, bucket_keys).withColumn(
        "reached", cumulative_count
    )
    agg_exprs = [
        f"min(if(reached >= {rank}, duration_min, NULL)) AS p{pct}_min"
        for pct, rank in ranks.items()
    ]
    return ranked.groupBy(*keys, "total_accidents").agg(*map(F.expr, agg_exprs))


def approx_clearance_percentiles(
    master: DataFrame,
    keys: Sequence[str] = ("state",),
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate clearance time percentiles with mergeable sketches; relative rank error is about ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "duration_min", [pct / 100 for pct in percentiles], accuracy
    )
    aggregated = master.groupBy(*keys).agg(
        F.count("*").alias("total_accidents"), quantiles.alias("quantiles")
    )
    return aggregated.selectExpr(
        *keys,
        "total_accidents",
        *(f"quantiles[{index}] AS p{pct}_min" for index, pct in enumerate(percentiles)),
    )


def compute_peak_concurrency(
    master: DataFrame, keys: Sequence[str] = CITY_KEYS
) -> DataFrame:
    """Return each group's peak number of concurrent incidents and the time it was first reached.

    Uses a sweep line: each incident adds +1 at its start and -1 at its end, regardless of duration. Deltas with
    the same timestamp are summed first, so an incident that ends as another starts does not overlap it.
    """
    events_expr = "stack(2, start_time, 1, end_time, -1) AS (instant, change)"
    events = master.filter("end_time > start_time").selectExpr(*keys, events_expr)
    deltas = with_time_buckets(
        events.groupBy(*keys, "instant").agg(F.sum("change").alias("change")),
        "instant",
        events,
    )
    earliest_peak = F.expr("min(struct(-open AS negated, instant)) AS peak")
    bucket_stats = (
        deltas.withColumn("open", _running_sum("change", (*keys, "stretch"), "instant"))
        .groupBy(*keys, "stretch")
        .agg(F.sum("change").alias("net"), earliest_peak)
    )
    bucket_offset = _running_sum("net", keys, "stretch") - F.col("net")
    bucket_peaks = bucket_stats.select(
        *keys, (bucket_offset - F.col("peak.negated")).alias("open"), "peak.instant"
    )
    group_peaks = bucket_peaks.groupBy(*keys).agg(earliest_peak)
    return group_peaks.selectExpr(
        *keys, "-peak.negated AS peak_open", "peak.instant AS peak_time"
    )


def compute_dst_aware_durations(
    raw: DataFrame, time_zones: Sequence[str] = TIME_ZONES
) -> DataFrame:
    """Compute each report's wall-clock and elapsed clearance times, which differ across a DST transition.

    Nonexistent or ambiguous local times use the offset in effect before the transition. Elapsed time
    is null for reports outside ``time_zones``.
    """
    source_tz = F.when(F.col("timezone").isin(*time_zones), F.col("timezone"))
    keys = ("id", "timezone", "start_time", "end_time")
    intervals = (
        raw.select(*keys)
        .filter("start_time IS NOT NULL AND end_time IS NOT NULL")
        .distinct()
    )
    utc_intervals = intervals.withColumns(
        {
            f"{bound}_utc": F.convert_timezone(
                source_tz, F.lit("UTC"), truncate_to_second(f"{bound}_time")
            )
            for bound in ("start", "end")
        }
    )
    return utc_intervals.select(
        *keys,
        "start_utc",
        minutes_between("start_time", "end_time").alias("duration_min"),
        minutes_between("start_utc", "end_utc").alias("elapsed_min"),
    )

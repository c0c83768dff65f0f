"""Measure feature drift between a model's training data and recent incidents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.missing import finite_or_null
from milepost.learning.examples import FEATURES
from milepost.sources.workspace import checkpoint_to_shared_dir

# Bin width for each continuous feature, in that feature's unit. Other features get one bin per distinct value.
BIN_WIDTHS = {
    "start_lat": 2.0,
    "start_lng": 2.0,
    "distance_mi": 0.5,
    "temperature_f": 10.0,
    "humidity_perc": 10.0,
    "pressure_in": 0.5,
    "visibility_mi": 1.0,
    "wind_speed_mph": 5.0,
    "precipitation_in": 0.125,
}


def compute_feature_drift(history_df: DataFrame, recent_df: DataFrame) -> DataFrame:
    """Compare each feature's distribution in historical and recent master rows, adjusting for seasonality.

    The history is reweighted to match the recent mix of calendar months, so normal seasonal variation is not
    reported as drift; ``history_rows`` counts the historical rows in those months. ``shift`` is the total variation
    distance, from 0 to 1: the fraction of recent rows that would have to change bins for the distributions to match.
    ``unseen_share`` is the fraction in bins absent from the entire history. Both are null if there is nothing to
    compare. Missing and infinite values share one bin.
    """
    # Hash the bins so that all features share one compact data type.
    bins_expr = f"posexplode(array({', '.join(f'xxhash64({_bin_expr(name)})' for name in FEATURES)})) AS (index, bin)"
    combined_df = history_df.selectExpr("month", bins_expr, "false AS recent").union(
        recent_df.selectExpr("month", bins_expr, "true")
    )
    count_aggs = F.count_if(~F.col("recent")).alias("before"), F.count_if(
        "recent"
    ).alias("after")
    monthly_df = checkpoint_to_shared_dir(
        combined_df.groupBy("month", "index", "bin").agg(*count_aggs)
    )
    # The tables broadcast below are small: one row per calendar month or per feature.
    weights_df = monthly_df.groupBy("month").agg(
        F.expr("coalesce(try_divide(sum(after), sum(before)), 0) AS weight")
    )
    counts_df = checkpoint_to_shared_dir(
        monthly_df.join(F.broadcast(weights_df), "month")
        .groupBy(F.get(F.lit(list(FEATURES)), "index").alias("feature"), "bin")
        .agg(
            F.sum("before").alias("before"),
            F.sum("after").alias("after"),
            F.expr("sum(before * weight) AS expected"),
            F.expr("sum(if(weight > 0, before, 0)) AS in_season"),
        )
    )
    totals_df = counts_df.groupBy("feature").agg(
        F.sum("in_season").alias("history_rows"),
        F.sum("after").alias("recent_rows"),
        F.sum("expected").alias("whole"),
    )
    share_diff = F.try_divide("after", "recent_rows") - F.try_divide(
        "expected", "whole"
    )
    unseen_count = F.expr("sum(if(before = 0, after, 0))")
    return (
        counts_df.join(F.broadcast(totals_df), "feature")
        .groupBy("feature", "history_rows", "recent_rows")
        .agg(
            (F.sum(F.abs(share_diff)) / 2).alias("shift"),
            F.when(
                F.col("history_rows") > 0, F.try_divide(unseen_count, "recent_rows")
            ).alias("unseen_share"),
        )
    )


def _bin_expr(name: str) -> str:
    return (
        f"floor({finite_or_null(name)} / {BIN_WIDTHS[name]})"
        if name in BIN_WIDTHS
        else name
    )

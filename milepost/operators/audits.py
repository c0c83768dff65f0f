"""Data quality audits of the rows that cleaning drops, modifies or retains, plus feed health metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.missing import finite_or_null, is_missing, missing
from milepost.operators.cleaning import drop_incomplete
from milepost.operators.fingerprint import FINGERPRINT_COLUMNS, with_fingerprint
from milepost.operators.shapes import aggregate_and_unpivot
from milepost.schema import REQUIRED_COLUMNS, WEATHER_DEFAULTS, WEATHER_MEASURES
from milepost.sources.workspace import checkpoint_to_shared_dir

# SQL predicates that are true when a row violates the rule. Spark orders NaN above every number, so
# upper-bound checks first replace it with an in-range value.
ROW_RULES = {
    "severity_range": "severity NOT BETWEEN 1 AND 4",
    "end_before_start": "end_time < start_time",
    "position_range": "abs(nanvl(start_lat, 0)) > 90 OR abs(nanvl(start_lng, 0)) > 180",
    "negative_distance": "distance_mi < 0",
    "humidity_range": "nanvl(humidity_perc, 0) NOT BETWEEN 0 AND 100",
}
ARRIVAL_DAYS = (1, 2, 3, 7, 14, 30, 90, 365)


def count_rule_violations(
    raw: DataFrame, rules: Mapping[str, str] = ROW_RULES
) -> DataFrame:
    """Count the rows that violate each rule and the rows that have a duplicate id.

    The duplicate check uses a separate scan so that only ids are shuffled.
    """
    rule_aggs = {
        name: {"failed_rows": f"count_if({rule})", "checked_rows": "count(*)"}
        for name, rule in rules.items()
    }
    duplicate_aggs = {
        "failed_rows": "coalesce(sum(nullif(count, 1)), 0)",
        "checked_rows": "coalesce(sum(count), 0)",
    }
    duplicate_counts = aggregate_and_unpivot(
        raw.groupBy("id").count(), "rule", {"repeated_id": duplicate_aggs}
    )
    return aggregate_and_unpivot(raw, "rule", rule_aggs).union(duplicate_counts)


def count_cleaning_outcomes(raw: DataFrame) -> DataFrame:
    """Return a one-row summary that counts each raw row as duplicate, incomplete or clean, using a single shuffle."""
    distinct = (
        with_fingerprint(raw)
        .groupBy(
            *FINGERPRINT_COLUMNS, is_missing(*REQUIRED_COLUMNS).alias("incomplete")
        )
        .count()
    )
    return distinct.selectExpr(
        "coalesce(sum(count), 0) AS raw_rows",
        "count(*) AS distinct_rows",
        "coalesce(sum(count), 0) - count(*) AS duplicates_removed",
        "count_if(incomplete) AS incomplete_removed",
        "count_if(NOT incomplete) AS clean_rows",
    )


def find_duplicate_groups(raw: DataFrame) -> DataFrame:
    """Return the groups of raw reports that cleaning deduplicates into one row, with a summary of the affected ids.

    Most reports have unique times and coordinates, so a scan of those four columns filters them out first.
    The rest are pre-aggregated by id, so a very large group is spread across tasks and never collected into a list.
    """
    detail_columns = ("start_time", "city", "state")
    keyed = with_fingerprint(raw).withColumn("spot", F.xxhash64(*REQUIRED_COLUMNS))
    duplicate_keys = checkpoint_to_shared_dir(
        keyed.groupBy("spot").count().filter("count > 1").select("spot")
    )
    id_counts = (
        keyed.join(duplicate_keys, "spot")
        .groupBy(*FINGERPRINT_COLUMNS, *detail_columns, "id")
        .count()
    )
    groups = id_counts.groupBy(*FINGERPRINT_COLUMNS, *detail_columns).agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.sum("count").alias("copies"),
        F.count("*").alias("distinct_ids"),
    )
    return groups.filter("copies > 1").select(
        "first_id", "last_id", *detail_columns, "copies", "distinct_ids"
    )


def find_incomplete_reports(raw: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning drops as incomplete, listing their missing fields in ``missing_columns``."""
    missing_columns = F.concat_ws(
        ",", *(F.when(is_missing(name), name) for name in REQUIRED_COLUMNS)
    )
    return raw.filter(is_missing(*REQUIRED_COLUMNS)).withColumn(
        "missing_columns", missing_columns
    )


def measure_imputation_impact(df: DataFrame) -> DataFrame:
    """Report how often each weather column is imputed with its default, and its mean before and after imputation."""

    def build_aggs(name: str, default: float | str) -> dict[str, str]:
        counts = {
            "filled_rows": f"count_if({missing(name)})",
            "default_rows": f"count_if({name} = {default!r})",
        }
        if name not in WEATHER_MEASURES:
            return counts | {
                "mean_measured": "double(NULL)",
                "mean_filled": "double(NULL)",
            }
        imputed = f"if({missing(name)}, {default}, {finite_or_null(name)})"
        return counts | {
            "mean_measured": f"avg({finite_or_null(name)})",
            "mean_filled": f"avg({imputed})",
        }

    column_aggs = {
        name: build_aggs(name, default) for name, default in WEATHER_DEFAULTS.items()
    }
    return aggregate_and_unpivot(df, "column_name", column_aggs)


def compute_feed_health(deliveries: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """Compute volume, completeness and lateness metrics per delivery and source for batch or streaming raw records."""
    is_late = F.expr(
        f"delivered_at - start_time > make_dt_interval(0, {late_after_hours})"
    )
    return deliveries.groupBy("delivered_at", "source").agg(
        F.count("*").alias("received_rows"),
        F.count_if(is_missing(*REQUIRED_COLUMNS)).alias("incomplete_rows"),
        F.count_if(is_missing(*WEATHER_DEFAULTS)).alias("weather_gap_rows"),
        F.count_if(is_late).alias("late_rows"),
    )


def compute_arrival_curve(
    deliveries: DataFrame, history: DataFrame, days: Sequence[int] = ARRIVAL_DAYS
) -> DataFrame:
    """Count the new incidents and, separately, the corrections that arrived within each threshold in ``days``.

    Latency is measured from an incident's start to its first delivery. Incomplete records and duplicates of delivered
    or historical records are excluded. A record whose id already had a complete report counts as a correction.
    """
    records, existing = (
        with_fingerprint(drop_incomplete(df)) for df in (deliveries, history)
    )
    sort_key = "delivered_at, record_no"
    earliest = records.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.expr(f"min(struct({sort_key}, start_time)) AS first")
    )
    arrivals = earliest.join(
        existing.select(*FINGERPRINT_COLUMNS).distinct(),
        list(FINGERPRINT_COLUMNS),
        "anti",
    ).select("first.*")
    first_per_id = records.groupBy("id").agg(
        F.expr(f"min(struct({sort_key})).record_no AS record_no")
    )
    new_ids = first_per_id.join(
        existing.select("id").distinct(), "id", "anti"
    ).selectExpr("record_no", "true AS is_new")

    latency_predicates = {
        limit: f"delivered_at - start_time <= make_dt_interval({limit})"
        for limit in days
    }
    curve_aggs = {
        limit: {
            "arrived_incidents": f"count_if(is_new AND {predicate})",
            "arrived_share": f"try_divide(count_if(is_new AND {predicate}), count(is_new))",
            "arrived_corrections": f"count_if(is_new IS NULL AND {predicate})",
        }
        for limit, predicate in latency_predicates.items()
    }
    return aggregate_and_unpivot(
        arrivals.join(new_ids, "record_no", "left"), "within_days", curve_aggs
    )

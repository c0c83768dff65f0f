"""Frequent itemset mining for combinations of conditions associated with severe incidents."""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.reports import visibility_category
from milepost.operators.risk import count_severe_incidents
from milepost.schema import ROAD_FLAGS
from milepost.sources.workspace import checkpoint_to_shared_dir

FLAGS = tuple(sorted([*ROAD_FLAGS, "is_rush_hour", "is_weekend"]))
PATTERN_COLUMNS = (
    "severity",
    "weather_condition",
    "visibility_mi",
    "sunrise_sunset",
    *FLAGS,
)

_CATEGORICAL_COLUMNS = ("weather_condition", "visibility_category", "sunrise_sunset")
_CONDITIONS_PER_STEP = 6


def mine_condition_patterns(
    master: DataFrame, support_threshold: int = 20
) -> DataFrame:
    """Return every condition set shared by more than ``support_threshold`` graded incidents, with its ``lift``.

    Lift is the pattern's severe incident rate divided by the overall rate. Incidents are first counted by their
    full condition set. The counts are then rolled up to smaller subsets in batches of conditions, aggregating
    after each batch, so an incident with all 18 conditions is never exploded into its 262,144 subsets.
    """
    bitmask = " | ".join(
        f"if(boolean({name}), {1 << bit}, 0)" for bit, name in enumerate(FLAGS)
    )
    encoded = master.withColumns(
        {"flags": F.expr(bitmask), "visibility_category": visibility_category()}
    )
    counts = checkpoint_to_shared_dir(
        count_severe_incidents(encoded, *_CATEGORICAL_COLUMNS, "flags")
    )
    baseline_rate = counts.selectExpr("try_divide(sum(severe), sum(graded))").scalar()

    # Each condition is a pair: its column, and that column's value with the condition masked out.
    conditions = [("flags", f"(flags & ~{1 << bit})") for bit in range(len(FLAGS))]
    conditions += [(name, "NULL") for name in _CATEGORICAL_COLUMNS]
    for batch in batched(conditions, _CONDITIONS_PER_STEP):
        for column, masked in batch:
            variants = (
                f"if({column} <=> {masked}, array({column}), array({column}, {masked}))"
            )
            counts = counts.withColumn(column, F.explode(F.expr(variants)))
        counts = counts.groupBy(*_CATEGORICAL_COLUMNS, "flags").agg(
            F.sum("graded").alias("graded"), F.sum("severe").alias("severe")
        )

    flag_names = ", ".join(
        f"if(flags & {1 << bit} != 0, '{name}', NULL)" for bit, name in enumerate(FLAGS)
    )
    return counts.filter(
        f"graded > {support_threshold} AND (flags != 0 OR coalesce({', '.join(_CATEGORICAL_COLUMNS)}) IS NOT NULL)"
    ).select(
        *_CATEGORICAL_COLUMNS,
        F.expr(f"concat_ws(',', {flag_names}) AS flags"),
        F.col("graded").alias("total_accidents"),
        F.col("severe").alias("severe_accidents"),
        F.try_divide(F.col("severe") / F.col("graded"), baseline_rate).alias("lift"),
    )

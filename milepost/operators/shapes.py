"""DataFrame helpers shared by several operators."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.functions.clock import to_fractional_seconds
from milepost.functions.names import literal
from milepost.sources.workspace import checkpoint_to_shared_dir


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, as in a ``groupBy``, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    right = right.withColumnsRenamed(aliases)
    condition = reduce(
        and_, (left[key].eqNullSafe(right[alias]) for key, alias in aliases.items())
    )
    return left.join(right, condition, how).drop(*aliases.values())


def with_group_totals(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Add group-level aggregates to each row, tolerating skewed keys. ``df`` is read twice.

    A window would send a whole group to one task. Here the totals are aggregated map-side and joined
    back. They are checkpointed first because adaptive execution splits a skewed join only when neither
    side has an aggregate between its shuffle and the join.
    """
    return df.join(checkpoint_to_shared_dir(df.groupBy(key).agg(*agg_exprs)), key)


def with_time_buckets(
    df: DataFrame, time_column: str, reference_df: DataFrame
) -> DataFrame:
    """Add each row's time bucket index as the ``stretch`` column, without shuffling ``df``.

    Boundaries are quantiles of the same column in ``reference_df``, which should be cheap to read and have a similar
    time distribution. This spreads a group across many buckets, even if it is a burst within one second.
    """
    search_depth = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    num_buckets = 2**search_depth
    seconds = to_fractional_seconds(time_column)
    probabilities = F.expr(
        f"array({', '.join(f'{index / num_buckets}D' for index in range(num_buckets))})"
    )
    boundaries = reference_df.agg(
        F.percentile_approx(seconds, probabilities, 100 * num_buckets)
    ).scalar()
    bucketed = df.withColumns({"_moment": seconds, "stretch": F.lit(0)})
    for bit in reversed(range(search_depth)):
        in_upper_half = F.get(boundaries, F.col("stretch") + 2**bit) <= F.col("_moment")
        bucketed = bucketed.withColumn(
            "stretch", F.col("stretch") + F.when(in_upper_half, 2**bit).otherwise(0)
        )
    return bucketed.drop("_moment")


def aggregate_and_unpivot(
    df: DataFrame, label: str, aggregates: Mapping[str | int, Mapping[str, str]]
) -> DataFrame:
    """Return one row per entry in ``aggregates``, with its SQL aggregates evaluated over all of ``df``.

    Everything is computed in one scan without a shuffle by key, and empty input still produces every row.
    """
    structs = [
        ", ".join(
            [
                f"{literal(name)} AS {label}",
                *(f"{sql} AS {column}" for column, sql in columns.items()),
            ]
        )
        for name, columns in aggregates.items()
    ]
    return df.selectExpr(
        f"array(struct({'), struct('.join(structs)})) AS items"
    ).selectExpr("inline(items)")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values that Spark can read without starting Python workers."""
    struct = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)

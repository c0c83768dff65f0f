"""Column profiles. Each takes one scan and shuffles a single row per task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from milepost.functions.missing import finite_or_null
from milepost.functions.names import literal, quoted
from milepost.operators.shapes import aggregate_and_unpivot

PREVIEW_ROWS = 5
_SKETCH_SHARDS = 256


def describe(df: DataFrame, title: str, row_count: int) -> None:
    """Print a DataFrame's row count, schema and first rows."""
    print(f"{title}: {row_count:,} rows")
    df.printSchema()
    df.show(PREVIEW_ROWS)


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and counts of nulls, NaNs and empty strings."""
    metrics = {
        name: {
            "position": str(position),
            "data_type": literal(data_type),
            "row_count": "count(*)",
            "null_count": f"count(*) - count({quoted(name)})",
            "nan_count": (
                f"count_if(isnan({quoted(name)}))" if data_type == "double" else "0L"
            ),
            "empty_count": (
                f"count_if({quoted(name)} = '')" if data_type == "string" else "0L"
            ),
        }
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    }
    return aggregate_and_unpivot(df, "column_name", metrics)


def profile_numeric_columns(df: DataFrame) -> DataFrame:
    """Compute the min, max, mean and population standard deviation of each numeric column's finite values."""
    columns = {
        field.name: quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    }
    metrics = {
        name: {
            "row_count": "count(*)",
            "value_count": f"count({column})",
            "min_value": f"min({column})",
            "max_value": f"max({column})",
            "mean_value": f"avg({column})",
            "stddev_value": f"stddev_pop({column})",
        }
        for name, column in columns.items()
    }
    finite_values = df.selectExpr(
        *(f"{finite_or_null(column)} AS {column}" for column in columns.values())
    )
    return aggregate_and_unpivot(finite_values, "column_name", metrics)


def profile_cardinality(df: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return each column's non-null count and approximate distinct count.

    A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%. ``approx_count_distinct``
    at that precision would need over 1,600 aggregation buffer fields per column. Merging the sketches of
    all tasks would overload a single task, so they are merged per shard first.
    """
    partial_exprs, metrics = [], {}
    for index, (name, data_type) in enumerate(df.dtypes):
        column = quoted(name)
        sketch_column = f"seen_{index}"
        if data_type == "boolean":
            sketch_expr = f"bit_or(int({column}) + 1)"
            estimate_expr = f"bigint(bit_count(bit_or({sketch_column})))"
        else:
            # Hash first because the sketch does not support doubles or timestamps, and ignores empty strings.
            sketch_expr = f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {precision_bits})"
            estimate_expr = f"hll_sketch_estimate(hll_union_agg({sketch_column}))"
        partial_exprs += [
            f"count({column}) AS values_{index}",
            f"{sketch_expr} AS {sketch_column}",
        ]
        metrics[name] = {
            "value_count": f"coalesce(sum(values_{index}), 0)",
            "distinct_estimate": f"coalesce({estimate_expr}, 0)",
        }
    by_shard = df.withColumn("_shard", F.spark_partition_id() % _SKETCH_SHARDS).groupBy(
        "_shard"
    )
    return aggregate_and_unpivot(
        by_shard.agg(*map(F.expr, partial_exprs)), "column_name", metrics
    )

"""Export examples as labels and one-hot encoded feature vectors for use with any training framework.

Each distinct categorical value gets a vector position. Cardinality is unbounded, so the feature index is
stored as a table and joined, whereas ``StringIndexer`` would collect it to the driver.
"""

from itertools import accumulate

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StructType

from milepost.learning.examples import (
    FEATURES,
    NUMERIC_FEATURES,
    CATEGORICAL_FEATURES,
    as_number,
)
from milepost.operators.shapes import join_null_safe, create_literal_df
from milepost.sources.workspace import scratch_space

FEATURE_INDEX_SCHEMA = "source_column string, category string, position int"
_INDEX_SHARDS = 256


def write_vectors(examples: DataFrame, export_dir: str) -> None:
    """Write ``vectors`` (one per example, with severity as ``label``) and their feature index, ``positions``."""
    spark = examples.sparkSession
    with scratch_space(spark) as scratch:
        df = scratch.table(examples.selectExpr("severity", *FEATURES))
        categories_df = df.unpivot(
            [], list(CATEGORICAL_FEATURES), "source_column", "category"
        ).distinct()
        vector_size = _write_feature_index(
            scratch.table(categories_df), f"{export_dir}/positions"
        )
        index_df = read_feature_index(spark, export_dir)
        for name in CATEGORICAL_FEATURES:
            lookup_df = index_df.filter(F.col("source_column") == name)
            df = join_null_safe(
                df,
                lookup_df.selectExpr(f"category AS {name}", f"position AS at_{name}"),
                [name],
            )

        one_hot_indices = ", ".join(f"at_{name}" for name in CATEGORICAL_FEATURES)
        values = ", ".join(
            [*map(as_number, NUMERIC_FEATURES), *["1D"] * len(CATEGORICAL_FEATURES)]
        )
        # This struct matches Spark ML's storage schema for a sparse vector.
        vector_expr = f"""struct(
            0Y AS type,
            {vector_size} AS size,
            concat(sequence(0, {len(NUMERIC_FEATURES) - 1}), sort_array(array({one_hot_indices}))) AS indices,
            array({values}) AS values
        )"""
        vectors_df = df.selectExpr("severity AS label", f"{vector_expr} AS features")
        vectors_df.write.parquet(f"{export_dir}/vectors", mode="overwrite")


def _write_feature_index(categories_df: DataFrame, path: str) -> int:
    """Write a contiguous feature index and return its size. Categories are indexed per shard, then offset."""
    sharded_df = categories_df.withColumn(
        "shard", F.pmod(F.hash("category"), _INDEX_SHARDS)
    )
    shard_sizes = dict(sharded_df.groupBy("shard").count().collect())
    offsets = list(
        accumulate(
            (shard_sizes.get(shard, 0) for shard in range(_INDEX_SHARDS)),
            initial=len(NUMERIC_FEATURES),
        )
    )

    index_in_shard = (
        F.row_number().over(
            Window.partitionBy("shard").orderBy("source_column", "category")
        )
        - 1
    )
    position = F.expr(f"array({', '.join(map(str, offsets))})[shard]") + index_in_shard
    numeric_rows = [(name, None, index) for index, name in enumerate(NUMERIC_FEATURES)]
    numeric_df = create_literal_df(
        categories_df.sparkSession, numeric_rows, FEATURE_INDEX_SCHEMA
    )
    numeric_df.union(
        sharded_df.select("source_column", "category", position)
    ).write.parquet(path, mode="overwrite")
    return offsets[-1]


def read_feature_index(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the mapping from vector position to source column and, for categorical features, category."""
    return spark.read.schema(FEATURE_INDEX_SCHEMA).parquet(f"{export_dir}/positions")


def read_vectors(
    spark: SparkSession, export_dir: str, vector_type: DataType = VectorUDT()
) -> DataFrame:
    """Read the exported ``label`` and ``features`` columns, with features as Spark ML vectors by default."""
    schema = StructType().add("label", IntegerType()).add("features", vector_type)
    return spark.read.schema(schema).parquet(f"{export_dir}/vectors")


def compute_feature_stats(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute the nonzero count and mean of each position across all exported vectors."""
    vectors_df = read_vectors(spark, export_dir, VectorUDT.sqlType())
    entries_df = vectors_df.selectExpr(
        "inline(arrays_zip(features.indices, features.values)) AS (position, value)"
    )
    totals_df = entries_df.groupBy("position").agg(
        F.expr("count_if(value != 0) AS nonzero"), F.sum("value").alias("total")
    )
    mean = F.try_divide("total", vectors_df.agg(F.count("*")).scalar())
    index_df = read_feature_index(spark, export_dir)
    return index_df.join(totals_df, "position", "left").select(
        *index_df.columns,
        F.expr("coalesce(nonzero, 0) AS nonzero_rows"),
        mean.alias("mean_value"),
    )

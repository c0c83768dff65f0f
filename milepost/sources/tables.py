"""Plain Parquet tables. Each input table is a file or directory named ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from milepost.schema import DELIVERY_SCHEMA, RAW_SCHEMA, STORAGE_EVENT_SCHEMA

TABLE_SCHEMAS = {
    "incidents": RAW_SCHEMA,
    "incident_deliveries": DELIVERY_SCHEMA,
    "uploads": "upload_id bigint, object_key string, uploaded_at timestamp_ntz, header string",
    "upload_lines": "upload_id bigint, line_no bigint, line string",
    "storage_events": STORAGE_EVENT_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores, ahead of work that costs far more per row than a shuffle.

    An input that already has enough partitions is returned unchanged, so large inputs are never shuffled here.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() < 2 * parallelism
        else df
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads from it."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)

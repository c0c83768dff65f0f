"""Convert object store notifications into run requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from milepost.streaming.cleaning import deduplicate_within_partitions
from milepost.streaming.runner import build_append_writer

LANDING_PREFIX = "raw_data/"
REQUEST_SCHEMA = (
    "event_id bigint, event_time timestamp_ntz, object_key string, size_bytes bigint"
)


def requests_writer(
    events: DataFrame, output_dir: str, landing_prefix: str = LANDING_PREFIX
) -> DataStreamWriter:
    """Append one run request per PUT under the landing prefix, even if its notification is duplicated or late.

    PUTs elsewhere, such as the jobs' own outputs, are ignored; otherwise each run would trigger another.
    """
    put_events = events.filter(
        (F.col("event_name") == "PUT") & F.col("object_key").startswith(landing_prefix)
    )
    requests = deduplicate_within_partitions(
        put_events.select("event_id", "event_time", "object_key", "size_bytes"),
        ["event_id"],
    )
    return build_append_writer(
        requests.dropDuplicates(["event_id"]), output_dir, "run_requests"
    )


def read_requests(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the run requests committed by ``requests_writer``."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(f"{output_dir}/run_requests")


def requests_by_file(requests: DataFrame) -> DataFrame:
    """Return the request count, first and last PUT times, and total bytes for each file."""
    return requests.groupBy("object_key").agg(
        F.count("*").alias("runs_requested"),
        F.min("event_time").alias("first_put"),
        F.max("event_time").alias("last_put"),
        F.sum("size_bytes").alias("total_bytes"),
    )

"""Helpers for reading file streams, building stream writers and starting streaming queries.

Each streaming job returns a writer configured with its sink and checkpoint location. ``drain``
processes the available input and stops, as a scheduled job would; ``start`` can keep it running.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from milepost.operators.shapes import create_literal_df
from milepost.sources.csv_datasets import get_read_options

# Deduplication state outgrows the heap, so default to RocksDB unless the session configures another state store.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class BatchState:
    """A state table that each micro-batch rebuilds from the previous batch's output.

    Batches alternate between two directories, so a retried batch reads the same input and overwrites its own output.
    """

    spark: SparkSession
    path: str
    schema: str

    def before(self, batch_id: int) -> DataFrame:
        """Return the state written by the previous batch, or an empty DataFrame for the first batch."""
        if not batch_id:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{(batch_id - 1) % 2}"
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the state produced by the given batch."""
        df.write.parquet(f"{self.path}/{batch_id % 2}", mode="overwrite")


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet or CSV files arriving in a directory as a stream with the given schema.

    A CSV header that does not match the schema fails the stream instead of loading data into the wrong columns.
    """
    options = get_read_options() if file_format == "csv" else {}
    if files_per_batch is not None:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(input_dir)
    )


def build_checkpointed_writer(
    stream_df: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Build a stream writer that checkpoints under the output directory."""
    return stream_df.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )


def build_append_writer(
    stream_df: DataFrame, output_dir: str, table: str
) -> DataStreamWriter:
    """Build a stream writer that appends to a Parquet table with exactly-once semantics."""
    return (
        build_checkpointed_writer(stream_df, output_dir)
        .format("parquet")
        .option("path", f"{output_dir}/{table}")
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, poll_seconds: int | None = None
) -> StreamingQuery:
    """Start a query that triggers every ``poll_seconds`` or, if omitted, stops after processing the available input."""
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    missing_conf = {
        key: value
        for key, value in _STATE_STORE_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    try:
        for key, value in missing_conf.items():
            spark.conf.set(key, value)
        return writer.trigger(**trigger).start()
    finally:
        # The query has already copied the session config, so the defaults are safe to unset.
        for key in missing_conf:
            spark.conf.unset(key)


def drain(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Resume from the checkpoint, process all available input, and return the stopped query."""
    query = start(spark, writer)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query

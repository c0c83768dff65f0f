"""Streaming queries over delivered records. Each stores its output and checkpoint in its own directory.

Append-only tables use Spark's file sink, which commits each batch exactly once. Counts are kept in
streaming state and written as totals, never as increments, so reprocessing a batch is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from milepost.jobs.publish import write_summaries, write_summary
from milepost.learning.examples import has_valid_severity
from milepost.learning.model import PROBABILITY_COLUMNS, SeverityModel
from milepost.operators.audits import compute_feed_health
from milepost.operators.summaries import (
    STATE_HOTSPOTS,
    SUMMARIZED_COLUMNS,
    compute_shared_aggregates,
)
from milepost.operators.tallies import mean_severity, compute_partial_aggregates, volume
from milepost.schema import MASTER_SCHEMA
from milepost.sources.partitioned import PartitionedTable
from milepost.sources.workspace import scratch_space
from milepost.streaming.cleaning import (
    DEDUP_STATE_SCHEMA,
    build_master_stream,
    deduplicate_against_state,
)
from milepost.streaming.runner import (
    BatchState,
    build_append_writer,
    build_checkpointed_writer,
)

_PREDICTION_TYPES = {
    "record_no": "bigint",
    "delivered_at": "timestamp_ntz",
    "id": "string",
    "severity": "int",
    "predicted_severity": "int",
    **dict.fromkeys(PROBABILITY_COLUMNS, "double"),
    "baseline_severity": "int",
    "model_dir": "string",
}


def _build_upsert_writer(
    counts_df: DataFrame, output_dir: str, table: PartitionedTable, keys: Sequence[str]
) -> DataStreamWriter:
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Move the batch to the table's session, because AQE is disabled in the streaming session.
        with scratch_space(table.spark) as scratch:
            table.upsert(scratch.table(batch_df), keys)

    table.create()
    return (
        build_checkpointed_writer(counts_df, output_dir)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )


def master_writer(records: DataFrame, output_dir: str) -> DataStreamWriter:
    """Build a writer that appends each distinct, complete incident to the master dataset."""
    return build_append_writer(build_master_stream(records), output_dir, "master")


def read_master(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the master dataset committed by ``master_writer``."""
    return spark.read.schema(MASTER_SCHEMA).parquet(f"{output_dir}/master")


def summaries_writer(records: DataFrame, output_dir: str) -> DataStreamWriter:
    """Build a writer that overwrites the five published summaries with cumulative results after each batch."""
    writer = build_checkpointed_writer(
        compute_shared_aggregates(build_master_stream(records, SUMMARIZED_COLUMNS)),
        output_dir,
    ).outputMode("complete")
    return writer.foreachBatch(
        lambda aggregates_df, batch_id: write_summaries(aggregates_df, output_dir)
    )


def hotspot_dedup_state(spark: SparkSession, output_dir: str) -> BatchState:
    """Return the deduplication state used by ``hotspots_writer``."""
    return BatchState(spark, f"{output_dir}/memory", DEDUP_STATE_SCHEMA)


def hotspots_writer(
    deliveries: DataFrame, output_dir: str, memory_hours: int = 7 * 24
) -> DataStreamWriter:
    """Build a writer that updates the published state hotspots using bounded streaming state.

    State is stored in tables because Spark's state store evicts only by watermark, which also drops late records.
    """
    spark = deliveries.sparkSession
    dedup_state = hotspot_dedup_state(spark, output_dir)
    totals_state = BatchState(spark, f"{output_dir}/totals", STATE_HOTSPOTS.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(spark) as scratch:
            new_records_df, next_state_df = deduplicate_against_state(
                batch_df, dedup_state.before(batch_id), ["state"], memory_hours, scratch
            )
            dedup_state.write(next_state_df, batch_id)
            counts_df = totals_state.before(batch_id).union(
                new_records_df.selectExpr("state", "1L")
            )
            totals_state.write(
                counts_df.groupBy("state").agg(F.sum("count").alias("count")), batch_id
            )
        write_summary(STATE_HOTSPOTS, totals_state.before(batch_id + 1), output_dir)

    return build_checkpointed_writer(deliveries, output_dir).foreachBatch(process_batch)


def daily_counts_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the table of incident counts and mean severity per day and state, written by ``daily_counts_writer``."""
    schema = (
        "day date, state string, total_accidents bigint, avg_severity double, year int"
    )
    return PartitionedTable(spark, f"{output_dir}/daily_counts", schema, ("year",))


def daily_counts_writer(records: DataFrame, output_dir: str) -> DataStreamWriter:
    """Build a writer that upserts the daily counts affected by each batch, however late the incidents arrive."""
    incidents_df = build_master_stream(records, ["start_time", "state", "severity"])
    daily_aggregates_df = compute_partial_aggregates(
        incidents_df.withColumn("day", F.col("start_time").cast("date")), "day", "state"
    )
    counts_df = daily_aggregates_df.select(
        "day", "state", volume(), mean_severity(), F.year("day").alias("year")
    )
    return _build_upsert_writer(
        counts_df,
        output_dir,
        daily_counts_table(records.sparkSession, output_dir),
        ["day", "state"],
    )


def feed_health_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the table of record counts per delivery and source, written by ``feed_health_writer``."""
    schema = (
        "delivered_at timestamp_ntz, source string, received_rows bigint, incomplete_rows bigint, "
        "weather_gap_rows bigint, late_rows bigint, year int"
    )
    return PartitionedTable(spark, f"{output_dir}/feed_health", schema, ("year",))


def feed_health_writer(deliveries: DataFrame, output_dir: str) -> DataStreamWriter:
    """Build a writer that upserts the counts for the deliveries and sources in each batch."""
    counts_df = compute_feed_health(deliveries).withColumn(
        "year", F.year("delivered_at")
    )
    table = feed_health_table(deliveries.sparkSession, output_dir)
    return _build_upsert_writer(
        counts_df, output_dir, table, ["delivered_at", "source"]
    )


def predictions_writer(
    deliveries: DataFrame, output_dir: str, model_dir: str
) -> DataStreamWriter:
    """Build a writer that appends a saved model's prediction for every complete record, tagged with ``model_dir``."""
    scored_df = (
        SeverityModel.load(model_dir)
        .score_records(deliveries)
        .withColumn("model_dir", F.lit(model_dir))
    )
    return build_append_writer(
        scored_df.select(*_PREDICTION_TYPES), output_dir, "predictions"
    )


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions committed by ``predictions_writer``."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _PREDICTION_TYPES.items()
    )
    return spark.read.schema(schema).parquet(f"{output_dir}/predictions")


def accuracy_by_delivery(predictions_df: DataFrame) -> DataFrame:
    """Count scored records, labeled records, and correct model and baseline predictions per delivery."""
    return predictions_df.groupBy("delivered_at").agg(
        F.count("*").alias("scored_rows"),
        F.count_if(has_valid_severity()).alias("graded_rows"),
        F.expr("count_if(severity = predicted_severity) AS correct_rows"),
        F.expr("count_if(severity = baseline_severity) AS baseline_correct_rows"),
    )

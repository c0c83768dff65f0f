"""Plans that replay an archived table through the streaming jobs.

The table is written as files in time-ordered batches. After each batch, the job restarts from its checkpoint
and processes all available data, as it would on a schedule. Each plan returns the final stored output.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from milepost.jobs.publish import read_dataset, read_summaries
from milepost.operators.summaries import STATE_HOTSPOTS
from milepost.plans.common import COMPLETE_SQL, build_cleaning_ctes
from milepost.plans.datasets import SUMMARIES_SELECT
from milepost.plans.models import train_and_save_model
from milepost.schema import WEATHER_MEASURES
from milepost.sources.replay import split_into_time_batches, write_stream_input
from milepost.sources.tables import TABLE_SCHEMAS, read_table
from milepost.sources.workspace import new_scratch_path, scratch_space
from milepost.streaming import feeds, triggers
from milepost.streaming.runner import drain, read_file_stream

NUM_REPLAY_BATCHES = 2
_ARRIVAL_TIME_COLUMNS = {
    "incident_deliveries": "delivered_at",
    "storage_events": "event_time",
}
_WITH_DELIVERED_MASTER = f"WITH {build_cleaning_ctes('incident_deliveries')}"


def _replay(
    spark: SparkSession,
    data_dir: str,
    build_writer: Callable[[DataFrame, str], DataStreamWriter],
    waves: int,
    table: str = "incident_deliveries",
) -> str:
    """Replay the full table through a streaming job and return its output directory."""
    output_dir = new_scratch_path(spark, "stream")
    with scratch_space(spark) as landing:
        for batch in split_into_time_batches(
            read_table(spark, data_dir, table), _ARRIVAL_TIME_COLUMNS[table], waves
        ):
            write_stream_input(batch, landing.folder)
            drain(
                spark,
                build_writer(
                    read_file_stream(spark, landing.folder, TABLE_SCHEMAS[table]),
                    output_dir,
                ),
            )
    return output_dir


def arrival_triggers(
    spark: SparkSession, data_dir: str, waves: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Request one run per PUT event in the landing directory, and return the requests aggregated by file."""
    output_dir = _replay(
        spark, data_dir, triggers.requests_writer, waves, table="storage_events"
    )
    return triggers.requests_by_file(triggers.read_requests(spark, output_dir))


ARRIVAL_TRIGGERS_SQL = """
SELECT object_key, count(*) AS runs_requested, min(event_time) AS first_put, max(event_time) AS last_put,
    sum(size_bytes)::BIGINT AS total_bytes
FROM (SELECT DISTINCT * FROM storage_events)
WHERE event_name = 'PUT' AND starts_with(object_key, 'raw_data/') GROUP BY ALL"""


def stream_master_clean(
    spark: SparkSession, data_dir: str, waves: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Clean the deliveries as they arrive, appending each incident to the master dataset exactly once."""
    return feeds.read_master(
        spark, _replay(spark, data_dir, feeds.master_writer, waves)
    )


STREAM_MASTER_CLEAN_SQL = f"{_WITH_DELIVERED_MASTER} SELECT * FROM master"


def stream_summaries(
    spark: SparkSession, data_dir: str, waves: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Update the five published summaries as deliveries arrive."""
    return read_summaries(
        spark, _replay(spark, data_dir, feeds.summaries_writer, waves)
    )


STREAM_SUMMARIES_SQL = _WITH_DELIVERED_MASTER + SUMMARIES_SELECT


def stream_daily_counts(
    spark: SparkSession, data_dir: str, waves: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Maintain incident counts by day and state, assigning late-arriving reports to their event date."""
    output_dir = _replay(spark, data_dir, feeds.daily_counts_writer, waves)
    return feeds.daily_counts_table(spark, output_dir).read().drop("year")


STREAM_DAILY_COUNTS_SQL = f"""{_WITH_DELIVERED_MASTER}
SELECT start_time::DATE AS day, state, count(*) AS total_accidents, avg(severity) AS avg_severity
FROM master GROUP BY ALL"""


def stream_delivery_counts(
    spark: SparkSession, data_dir: str, waves: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Maintain counts of incomplete, missing-weather and late-arriving records by delivery and source."""
    output_dir = _replay(spark, data_dir, feeds.feed_health_writer, waves)
    return feeds.feed_health_table(spark, output_dir).read().drop("year")


STREAM_DELIVERY_COUNTS_SQL = f"""
SELECT delivered_at, source, count(*) AS received_rows, count(*) FILTER (NOT {COMPLETE_SQL}) AS incomplete_rows,
    count(*) FILTER (
        weather_condition IS NULL OR {" OR ".join(f"coalesce(isnan({name}), true)" for name in WEATHER_MEASURES)}
    ) AS weather_gap_rows,
    count(*) FILTER (delivered_at > start_time + INTERVAL 48 HOURS) AS late_rows
FROM incident_deliveries GROUP BY ALL"""


def stream_bounded_dedup(
    spark: SparkSession, data_dir: str, waves: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Maintain the state hotspots summary, retaining deduplication state for only one week."""
    return read_dataset(
        spark,
        _replay(spark, data_dir, feeds.hotspots_writer, waves),
        STATE_HOTSPOTS.name,
    )


def stream_severity_scoring(
    spark: SparkSession, data_dir: str, waves: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Score incoming records with a saved model trained on historical data, and return accuracy per delivery."""
    model_dir = train_and_save_model(
        spark, data_dir, new_scratch_path(spark, "scoring")
    )
    output_dir = _replay(
        spark, data_dir, partial(feeds.predictions_writer, model_dir=model_dir), waves
    )
    return feeds.accuracy_by_delivery(feeds.read_predictions(spark, output_dir))

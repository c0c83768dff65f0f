"""Publish the seven CSV datasets: the master data, the training data and the five summaries."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from milepost.concurrency import map_concurrently
from milepost.operators.features import build_master, select_training_columns
from milepost.operators.summaries import (
    SUMMARIES,
    Summary,
    compute_shared_aggregates,
    union_summaries,
)
from milepost.operators.tallies import volume
from milepost.schema import MASTER_SCHEMA, ML_READY_SCHEMA
from milepost.sources.csv_datasets import read_csv, write_csv, write_single_csv
from milepost.sources.run_log import recorded_run
from milepost.sources.workspace import scratch_space

MASTER, ML_READY = "master_clean", "ml_ready"
DATASET_SCHEMAS = {MASTER: MASTER_SCHEMA, ML_READY: ML_READY_SCHEMA} | {
    summary.name: summary.schema for summary in SUMMARIES
}

OnWritten = Callable[[list[str]], None]


def _noop(datasets: list[str]) -> None:
    return None


def write_summary(summary: Summary, df: DataFrame, output_dir: str) -> None:
    """Overwrite a summary dataset with a single CSV file sorted by ``summary.order``."""
    write_single_csv(df, f"{output_dir}/{summary.name}", summary.order)


def write_summaries(aggregates_df: DataFrame, output_dir: str) -> None:
    """Materialize the output of ``compute_shared_aggregates`` once and overwrite all five summaries from it."""
    spark = aggregates_df.sparkSession
    with scratch_space(spark) as scratch:
        staged_df = scratch.table(aggregates_df)
        map_concurrently(
            spark,
            lambda summary: write_summary(
                summary, summary.of_shared(staged_df), output_dir
            ),
            SUMMARIES,
        )


def write_datasets(
    master_df: DataFrame,
    output_dir: str,
    on_written: OnWritten = _noop,
    compressed: bool = True,
) -> None:
    """Overwrite all seven datasets. ``master_df`` is scanned three times, so it should be materialized first.

    Uncompressed, the two incident-level datasets account for most of a run's output, so they are gzipped
    unless ``compressed`` is false. The summaries are never compressed.
    """
    spark = master_df.sparkSession
    datasets = {MASTER: master_df, ML_READY: select_training_columns(master_df)}
    map_concurrently(
        spark,
        lambda name: write_csv(datasets[name], f"{output_dir}/{name}", compressed),
        datasets,
    )
    on_written([MASTER, ML_READY])
    write_summaries(compute_shared_aggregates(master_df), output_dir)
    on_written([summary.name for summary in SUMMARIES])


def publish(
    raw_df: DataFrame,
    output_dir: str,
    on_written: OnWritten = _noop,
    compressed: bool = True,
) -> None:
    """Clean raw reports once, overwrite the seven datasets with the result and log the run status.

    ``on_written`` is called with dataset names as their writes complete. Every dataset is fully overwritten,
    so rerunning recovers from a partial failure. See ``write_datasets`` for ``compressed``.
    """
    spark = raw_df.sparkSession
    with recorded_run(spark, "publish", output_dir), scratch_space(spark) as scratch:
        write_datasets(
            scratch.table(build_master(raw_df)), output_dir, on_written, compressed
        )


def read_dataset(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a published dataset with its declared schema."""
    return read_csv(spark, f"{output_dir}/{name}", DATASET_SCHEMAS[name])


def read_summaries(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the five published summaries into one long-format DataFrame."""
    return union_summaries(
        {
            summary.name: read_dataset(spark, output_dir, summary.name)
            for summary in SUMMARIES
        }
    )


def get_dataset_stats(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the row, column and incident counts of each published dataset."""
    incidents_per_row = {MASTER: "1", ML_READY: "1"} | {
        summary.name: summary.column_of(volume) for summary in SUMMARIES
    }

    def compute_stats(name: str) -> DataFrame:
        df = read_dataset(spark, output_dir, name)
        return df.selectExpr(
            f"'{name}' AS dataset",
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
            f"coalesce(sum({incidents_per_row[name]}), 0) AS incident_count",
        )

    return reduce(DataFrame.union, map(compute_stats, DATASET_SCHEMAS))

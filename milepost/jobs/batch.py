"""Batch job that processes a landing directory into seven published datasets, five reports and a run status."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from milepost.concurrency import map_concurrently
from milepost.functions.missing import is_missing
from milepost.jobs.ingest import ingest, read_accepted
from milepost.jobs.publish import read_dataset, write_datasets
from milepost.operators.cleaning import drop_copies, drop_incomplete, kept_values
from milepost.operators.features import finish_master
from milepost.operators.profiling import describe
from milepost.operators.reports import REPORTS
from milepost.operators.summaries import SUMMARIES
from milepost.schema import REQUIRED_COLUMNS
from milepost.sources.landing import current_versions, report_hidden_files
from milepost.sources.run_log import Run, recorded_run
from milepost.sources.workspace import scratch_space

INGESTED = "ingested"
SUMMARY_PREVIEW_ROWS = 10


@dataclass(frozen=True)
class BatchCounts:
    """Line counts by outcome. The four counts sum to the number of non-empty data lines in the current files."""

    rejected_lines: int
    duplicates_removed: int
    incomplete_removed: int
    clean_rows: int


def run_batch(spark: SparkSession, landing_dir: str, output_dir: str) -> BatchCounts:
    """Publish datasets from the current files in ``landing_dir``, print the reports and log the run status."""
    with recorded_run(spark, "batch", output_dir) as run:
        return process_landing_dir(run, landing_dir)


def process_landing_dir(run: Run, landing_dir: str) -> BatchCounts:
    """Execute the ``run_batch`` steps within an existing run, so the caller can add further steps."""
    spark, output_dir = run.spark, run.output_dir
    table_dir = f"{output_dir}/{INGESTED}"
    line_counts = ingest(spark, landing_dir, table_dir, keep=current_versions)
    report_hidden_files(run, landing_dir)
    raw_df = read_accepted(spark, table_dir).drop("file")
    describe(raw_df, "Raw incidents", line_counts.accepted)

    with scratch_space(spark) as scratch:
        # Shuffle full rows only once; the counts, datasets and reports all reuse the result.
        is_incomplete = is_missing(*REQUIRED_COLUMNS)
        deduped_df, (n_incomplete, n_clean) = scratch.table_with_counts(
            drop_copies(kept_values(raw_df)), is_incomplete, ~is_incomplete
        )
        counts = BatchCounts(
            line_counts.rejected,
            line_counts.accepted - n_incomplete - n_clean,
            n_incomplete,
            n_clean,
        )
        run.details.update(asdict(counts))
        print(
            ", ".join(
                f"{name.replace('_', ' ')}: {count:,}"
                for name, count in asdict(counts).items()
            )
        )

        master_df = finish_master(drop_incomplete(deduped_df))
        describe(master_df, "Master data", n_clean)
        write_datasets(master_df, output_dir)
        _print_reports(master_df, output_dir)
    return counts


def _print_reports(master_df: DataFrame, output_dir: str) -> None:
    """Print a preview of each published summary, then the five reports. No printed table exceeds twelve rows."""
    spark = master_df.sparkSession
    previews = {
        summary.name: read_dataset(spark, output_dir, summary.name).limit(
            SUMMARY_PREVIEW_ROWS
        )
        for summary in SUMMARIES
    }
    tables = previews | {report.name: report.of(master_df) for report in REPORTS}
    for name, pandas_df in zip(
        tables, map_concurrently(spark, lambda df: df.toPandas(), tables.values())
    ):
        print(f"\n{name}\n{pandas_df.to_string(index=False)}")

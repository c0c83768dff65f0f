"""Command-line interface: ``python -m milepost <command>`` or ``spark-submit milepost/__main__.py <command>``."""

import argparse
import json
import logging.config
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from milepost.jobs.batch import run_batch
from milepost.jobs.corrections import Warehouse
from milepost.jobs.dashboard import refresh_dashboard
from milepost.jobs.export import clean_export
from milepost.jobs.master_table import merge_deliveries, init_incremental_master
from milepost.jobs.publish import MASTER, read_dataset
from milepost.jobs.training import run_training
from milepost.learning.search import SECONDS_OVERALL, SECONDS_PER_CANDIDATE
from milepost.operators.reports import run_sql
from milepost.plans import PLANS
from milepost.schema import DELIVERY_SCHEMA, RAW_SCHEMA, STORAGE_EVENT_SCHEMA
from milepost.sources.run_log import SUCCESS, read_runs
from milepost.streaming import feeds, triggers
from milepost.streaming.refresh import LandingWatcher
from milepost.streaming.retraining import RetrainingWatcher
from milepost.streaming.runner import read_file_stream, start

Arguments = argparse.Namespace

STREAMS = {
    "master": feeds.master_writer,
    "summaries": feeds.summaries_writer,
    "hotspots": feeds.hotspots_writer,
    "daily-counts": feeds.daily_counts_writer,
    "feed-health": feeds.feed_health_writer,
    "predictions": feeds.predictions_writer,
    "run-requests": triggers.requests_writer,
}


def _batch(spark: SparkSession, args: Arguments) -> None:
    """Publish the datasets and print the reports for the CSV files in a landing folder."""
    run_batch(spark, args.landing_dir, args.output_dir)


def _clean(spark: SparkSession, args: Arguments) -> None:
    """Clean a CSV export or a folder of them, keeping any unknown columns with inferred types."""
    clean_export(spark, args.csv_path, args.output_dir)


def _train(spark: SparkSession, args: Arguments) -> None:
    """Run the batch job, then search for the best severity model and save it."""
    result = run_training(
        spark,
        args.landing_dir,
        args.output_dir,
        args.seconds_per_candidate,
        args.seconds_overall,
    )
    print(result)
    if result.status != SUCCESS:
        raise SystemExit("no model was trained; the status command shows why")


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Republish the datasets when a file in the landing folder has been added, replaced or removed."""
    watcher = (RetrainingWatcher if args.retrain else LandingWatcher)(
        spark, args.landing_dir, args.output_dir
    )
    if args.every:
        watcher.watch(args.every)
    else:
        watcher.refresh()


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    if (args.job == "predictions") != (args.model_dir is not None):
        raise SystemExit(
            "--model-dir is needed by the predictions job, and only by that"
        )
    schema = STORAGE_EVENT_SCHEMA if args.job == "run-requests" else DELIVERY_SCHEMA
    stream_df = read_file_stream(
        spark, args.arrivals_dir, schema, args.format, args.files_per_batch
    )
    model_args = [args.model_dir] if args.model_dir else []
    start(
        spark, STREAMS[args.job](stream_df, args.output_dir, *model_args), args.every
    ).awaitTermination()


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the dashboard's tables from the published master dataset."""
    refresh_dashboard(spark, args.published_dir, args.dashboard_dir)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Append new incidents from Parquet deliveries to a stored master table."""
    if args.history:
        init_incremental_master(
            spark.read.schema(RAW_SCHEMA).parquet(args.history), args.table_dir
        )
    merge_deliveries(
        spark.read.schema(DELIVERY_SCHEMA).parquet(args.deliveries), args.table_dir
    ).show(args.rows)


def _correct(spark: SparkSession, args: Arguments) -> None:
    """Upsert Parquet deliveries into the stored reports by id, and update the master table and city summary."""
    warehouse = Warehouse(spark, args.warehouse_dir)
    if args.history:
        warehouse.load(spark.read.schema(RAW_SCHEMA).parquet(args.history))
    months = warehouse.correct(
        spark.read.schema(DELIVERY_SCHEMA).parquet(args.deliveries)
    )
    print(f"months rewritten: {len(months)}")


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run SQL on the published master dataset, registered as the view master_clean."""
    master_df = read_dataset(spark, args.published_dir, MASTER)
    run_sql(master_df, args.text, args.parameters).show(args.rows, truncate=False)


def _plan(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on the Parquet tables in a data folder."""
    result_df = PLANS[args.name](spark, args.data_dir)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows)


def _status(spark: SparkSession, args: Arguments) -> None:
    """Show the status of each run that wrote to an output folder, most recent first."""
    read_runs(spark, args.output_dir).show(args.rows, truncate=False, vertical=True)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="milepost", description="Road incident analytics on Spark."
    )
    parser.add_argument(
        "--logging",
        metavar="FILE",
        help="a Python logging configuration, to send on how runs end",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        handler: Callable[[SparkSession, Arguments], None], *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name in positionals:
            choices = {"job": STREAMS, "name": PLANS}.get(name)
            subparser.add_argument(
                name, choices=choices, metavar=name, help=", ".join(choices or ())
            )
        return subparser

    add_command(_batch, "landing_dir", "output_dir")
    add_command(_clean, "csv_path", "output_dir")
    train = add_command(_train, "landing_dir", "output_dir")
    watch = add_command(_watch, "landing_dir", "output_dir")
    stream = add_command(_stream, "job", "arrivals_dir", "output_dir")
    add_command(_dashboard, "published_dir", "dashboard_dir")
    merge = add_command(_merge, "deliveries", "table_dir")
    correct = add_command(_correct, "deliveries", "warehouse_dir")
    sql = add_command(_sql, "published_dir", "text")
    plan = add_command(_plan, "name", "data_dir")
    status = add_command(_status, "output_dir")

    train.add_argument(
        "--seconds-per-candidate", type=float, default=SECONDS_PER_CANDIDATE
    )
    train.add_argument("--seconds-overall", type=float, default=SECONDS_OVERALL)
    watch.add_argument(
        "--retrain",
        action="store_true",
        help="also run the reports and retrain on changed data",
    )
    stream.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--model-dir", help="the saved model that the predictions job applies"
    )
    sql.add_argument(
        "--parameters",
        type=json.loads,
        help='values of the :markers as JSON, such as {"top": 5}',
    )
    plan.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result as Parquet instead of showing it",
    )
    for command in (watch, stream):
        command.add_argument(
            "--every",
            type=int,
            metavar="SECONDS",
            help="keep running instead of catching up once",
        )
    for merge_command in (merge, correct):
        merge_command.add_argument(
            "--history",
            metavar="PATH",
            help="first rebuild from this Parquet table of reports",
        )
    for display_command in (merge, sql, plan, status):
        display_command.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The cluster, memory and storage credentials come from Spark's own configuration."""
    args = _build_parser().parse_args(argv)
    if args.logging:
        logging.config.fileConfig(args.logging, disable_existing_loggers=False)
    args.run(SparkSession.builder.appName("milepost").getOrCreate(), args)

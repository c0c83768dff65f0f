"""Keep the seven published datasets in sync with a landing directory.

Spark's file source tracks files by path and cannot detect overwrites or deletions. Instead, each poll
diffs the directory listing against the previous one and appends a file event for each change. The
stream consumes these events, and its checkpoint tracks which have been published.

Each file version is read once. Its records are partitioned by month and keyed by content digest, so an unchanged
re-upload is not parsed again. Duplicates of an incident fall in the same month, so a refresh rebuilds only
the months affected by added or removed content. Every step either overwrites its output or tolerates duplicate
writes, so a refresh that was interrupted at any point is safe to retry.
"""

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.concurrency import map_concurrently
from milepost.jobs.ingest import ingest_blocks, read_accepted, read_rejected
from milepost.jobs.monthly_publish import PERIOD_COLUMNS, MonthlyDatasets, with_period
from milepost.operators.cleaning import drop_incomplete
from milepost.operators.features import build_master
from milepost.operators.shapes import create_literal_df
from milepost.schema import DROPPED_COLUMNS, KEPT_COLUMNS, build_schema_ddl
from milepost.sources.landing import (
    FileListing,
    current_versions,
    compute_file_digests,
    list_hidden_files,
    list_files,
    read_blocks,
    report_hidden_files,
)
from milepost.sources.partitioned import (
    PartitionedTable,
    build_partition_filter,
    collect_partitions,
)
from milepost.sources.run_log import SUCCESS, Run, read_runs, recorded_run
from milepost.sources.workspace import cached, scratch_space
from milepost.streaming.runner import drain, read_file_stream, build_checkpointed_writer

_JOB_NAME = "refresh"
# An event with a null time and size is a tombstone: the file was deleted or is empty.
_FILE_EVENT_SCHEMA = "file string, modified_us bigint, size_bytes bigint, poll int"
_VERSION_KEYS = ["file", "poll"]
_VERSION_SCHEMA = "file string, poll int"
_RECORD_SCHEMA = f"{build_schema_ddl(KEPT_COLUMNS)}, digest string, period int"
# Append-only state tables: the digest of each file version, and the months and rejected lines of each digest.
_STATE_SCHEMAS = {
    "digests": f"{_VERSION_SCHEMA}, digest string",
    "contents": f"{_VERSION_SCHEMA}, digest string, period int",
    "faults": "digest string, line_no bigint, reason string, bad_column string, line string",
}

_log = logging.getLogger(__name__)


class LandingWatcher:
    """Watches ``landing_dir`` and, whenever it changes, publishes the same outputs as a batch run."""

    def __init__(self, spark: SparkSession, landing_dir: str, output_dir: str) -> None:
        self._spark = spark
        self._landing_dir = landing_dir
        self._output_dir = output_dir
        self._state_dir = f"{output_dir}/watcher"
        self._notices_dir = f"{self._state_dir}/notices"
        self._records = PartitionedTable(
            spark, f"{self._state_dir}/records", _RECORD_SCHEMA, PERIOD_COLUMNS
        )
        self._has_logged_failure = False

    def refresh(self) -> None:
        """Poll the directory once and publish any changes, including those left pending by a failed run.

        A poll with no changes records no run status. Every failure records exactly one.
        """
        self._has_logged_failure = False
        try:
            hidden_files = list_hidden_files(self._spark, self._landing_dir)
            self._announce_changes(hidden_files)
            events_df = read_file_stream(
                self._spark, self._notices_dir, _FILE_EVENT_SCHEMA
            )
            drain(
                self._spark,
                build_checkpointed_writer(events_df, self._state_dir).foreachBatch(
                    partial(self._publish, hidden_files)
                ),
            )
        except Exception:
            if self._has_logged_failure:
                raise
            with self._recorded():
                raise

    def watch(
        self, poll_seconds: float = 60, stop: threading.Event | None = None
    ) -> None:
        """Refresh until ``stop`` is set. Any failed refresh is logged and retried on the next poll."""
        stop = stop or threading.Event()
        while not stop.is_set():
            try:
                self.refresh()
            except Exception:
                _log.exception("the refresh of %s failed", self._output_dir)
            stop.wait(poll_seconds)

    def _after_publishing(self, run: Run, poll: int) -> None:
        """Hook called within the same run once the datasets are published up to ``poll``. Must be idempotent."""

    @contextmanager
    def _recorded(self) -> Iterator[Run]:
        try:
            with recorded_run(self._spark, _JOB_NAME, self._output_dir) as run:
                yield run
        except Exception:
            self._has_logged_failure = True
            raise

    def _notices(self) -> DataFrame:
        return self._spark.read.schema(_FILE_EVENT_SCHEMA).parquet(self._notices_dir)

    def _announce_changes(self, hidden_files: FileListing) -> None:
        # Seed the log with a sentinel event so that even an empty directory is published.
        sentinel_df = create_literal_df(
            self._spark, [(None, None, None, 0)], _FILE_EVENT_SCHEMA
        )
        sentinel_df.write.parquet(self._notices_dir, mode="ignore")
        if self._notices().isEmpty():
            sentinel_df.write.parquet(self._notices_dir, mode="append")

        events_df = self._notices()
        listing_df = list_files(self._spark, self._landing_dir, hidden_files)
        known_df = _get_active_files(events_df).selectExpr(
            "file", "modified_us AS known_us", "size_bytes AS known_bytes"
        )
        has_changed = "NOT (modified_us <=> known_us AND size_bytes <=> known_bytes)"
        changes_df = (
            listing_df.join(known_df, "file", "full")
            .filter(has_changed)
            .select(*listing_df.columns)
        )
        with cached(changes_df.hint("rebalance")) as cached_changes_df:
            if not cached_changes_df.isEmpty():
                next_poll = events_df.selectExpr("max(poll) + 1").scalar()
                cached_changes_df.withColumn("poll", next_poll).write.parquet(
                    self._notices_dir, mode="append"
                )

    def _publish(
        self, hidden_files: FileListing, batch_df: DataFrame, batch_id: int
    ) -> None:
        polls = sorted(poll for (poll,) in batch_df.select("poll").distinct().collect())
        if not polls:
            return
        with self._recorded() as run, scratch_space(self._spark) as scratch:
            run.details["poll"] = polls[-1]
            report_hidden_files(run, self._landing_dir, hidden_files)
            snapshots = self._current_files(polls[-1]), self._current_files(
                polls[0] - 1
            )
            current_files_df, previous_files_df = map_concurrently(
                self._spark, scratch.table, snapshots
            )
            self._take_in(
                scratch.table(current_files_df.subtract(previous_files_df)), polls[-1]
            )

            current_digests_df = scratch.table(self._texts_of(current_files_df))
            previous_digests_df = self._texts_of(previous_files_df)
            records_df, periods = (
                self._stored_records().join(current_digests_df, "digest", "semi"),
                None,
            )
            if batch_id and self._datasets_are_own():
                changed_digests_df = (
                    current_digests_df.union(previous_digests_df)
                    .groupBy("digest")
                    .count()
                    .filter("count = 1")
                )
                periods = collect_partitions(
                    _key_by_digest(self._ledger("contents")).join(
                        changed_digests_df, "digest", "semi"
                    ),
                    PERIOD_COLUMNS,
                )
                records_df = records_df.filter(
                    build_partition_filter(PERIOD_COLUMNS, periods)
                )
                run.details["months_rebuilt"] = len(periods)
            datasets = MonthlyDatasets(
                self._spark, self._output_dir, f"{self._state_dir}/tallies"
            )
            datasets.replace(scratch.table(build_master(records_df)), periods)
            self._after_publishing(run, polls[-1])

    def _take_in(self, versions_df: DataFrame, poll: int) -> None:
        """Read only the given file versions, parse those with a new digest, and write the rejected lines for all of them."""
        spark = self._spark
        rejected_dir = f"{self._state_dir}/rejected/poll={poll}"
        with scratch_space(spark) as scratch:
            text_df, blocks_df = read_blocks(
                spark,
                self._landing_dir,
                scratch,
                lambda files_df: files_df.join(versions_df, "file"),
            )
            digests_df = scratch.table(
                compute_file_digests(text_df, blocks_df).join(versions_df, "file")
            )
            new_digests_df = scratch.table(
                digests_df.join(self._ledger("digests"), "digest", "anti").drop("poll")
            )
            if not new_digests_df.isEmpty():
                ingest_blocks(
                    text_df,
                    blocks_df.join(new_digests_df, "file", "semi"),
                    f"{scratch.folder}/parsed",
                    DROPPED_COLUMNS,
                )
                self._store(f"{scratch.folder}/parsed", new_digests_df)

            # Recording a digest marks it as processed, so this must come after all of its data is stored.
            self._append("digests", digests_df)
            rejected_df = (
                digests_df.join(self._ledger("faults"), "digest")
                .drop("digest", "poll")
                .distinct()
            )
            rejected_df.write.parquet(rejected_dir, mode="overwrite")

    def _store(self, parsed_dir: str, digests_df: DataFrame) -> None:
        """Store parsed files by digest. A retried batch may append duplicate records, which cleaning later removes."""
        spark = self._spark
        records_df = with_period(
            drop_incomplete(read_accepted(spark, parsed_dir))
        ).join(digests_df, "file")
        writes = (
            lambda: self._records.append(records_df),
            lambda: self._append(
                "contents", records_df.select("digest", *PERIOD_COLUMNS).distinct()
            ),
            lambda: self._append(
                "faults",
                read_rejected(spark, parsed_dir).join(digests_df, "file").drop("file"),
            ),
        )
        map_concurrently(spark, lambda write: write(), writes)

    def _stored_records(self) -> DataFrame:
        self._records.create()
        return _key_by_digest(
            replace(self._records, schema=f"{_VERSION_SCHEMA}, {_RECORD_SCHEMA}").read()
        )

    def _texts_of(self, versions_df: DataFrame) -> DataFrame:
        return _key_by_digest(
            versions_df.join(self._ledger("digests"), _VERSION_KEYS, "left")
        ).distinct()

    def _ledger(self, table_name: str) -> DataFrame:
        path = f"{self._state_dir}/{table_name}"
        schema = _STATE_SCHEMAS[table_name]
        create_literal_df(self._spark, [], schema).write.parquet(path, mode="ignore")
        return self._spark.read.schema(schema).parquet(path)

    def _append(self, table_name: str, df: DataFrame) -> None:
        df.write.parquet(f"{self._state_dir}/{table_name}", mode="append")

    def _datasets_are_own(self) -> bool:
        """Check that a refresh has fully published the datasets and no other job has written to them since."""
        is_refresh = F.col("job_name").startswith(f"{_JOB_NAME}-")
        relevant_runs_df = read_runs(self._spark, self._output_dir).filter(
            ~is_refresh | (F.col("status") == SUCCESS)
        )
        return relevant_runs_df.select(is_refresh).first() == (True,)

    def _current_files(self, poll: int) -> DataFrame:
        """Return each ``file`` that was current as of the given poll, with the ``poll`` that detected its content."""
        return current_versions(
            _get_active_files(self._notices().filter(F.col("poll") <= poll))
        ).select(*_VERSION_KEYS)


def _key_by_digest(df: DataFrame) -> DataFrame:
    """Key rows by ``digest`` alone, falling back to the file version so that state stored without one stays valid."""
    return df.withColumn(
        "digest", F.expr("coalesce(digest, concat(poll, ' ', file))")
    ).drop(*_VERSION_KEYS)


def _get_active_files(events_df: DataFrame) -> DataFrame:
    """Return the latest event for each file that still exists."""
    latest_df = (
        events_df.groupBy("file")
        .agg(F.expr("max_by(struct(*), poll) AS notice"))
        .select("notice.*")
    )
    return latest_df.filter("modified_us IS NOT NULL")

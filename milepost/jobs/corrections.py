"""Upsert delivered corrections into the raw reports and update the derived tables.

For each id, the delivered record with the latest ``delivered_at`` (ties broken by highest ``record_no``)
replaces all rows with that id, or is inserted if the id is new. Only the affected months are rewritten.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.jobs.master_table import MONTH_COLUMNS, master_table
from milepost.operators.features import build_master, build_fingerprinted_master
from milepost.operators.fingerprint import (
    FINGERPRINT_COLUMNS,
    deduplicate_by_fingerprint,
)
from milepost.operators.shapes import join_null_safe
from milepost.operators.summaries import SLOWEST_CITIES
from milepost.operators.tallies import (
    PARTIAL_AGG_INPUT_COLUMNS,
    PARTIAL_AGG_SCHEMA,
    compute_partial_aggregates,
)
from milepost.schema import RAW_SCHEMA
from milepost.sources.partitioned import (
    Partition,
    PartitionedTable,
    build_partition_filter,
    collect_partitions,
)
from milepost.sources.workspace import scratch_space

# Sentinel partition for reports with a null start time.
NO_MONTH = (0, 0)

_CITY_KEYS = SLOWEST_CITIES.keys
_CITY_MONTH_KEYS = (*MONTH_COLUMNS, *_CITY_KEYS)
_VERSION_EXPR = "struct(delivered_at, record_no)"
_SUMMARY_SHARDS = 8


@dataclass(frozen=True)
class Correction:
    """A planned upsert of ``incoming`` records into the ``stored`` reports of the affected months."""

    months: set[Partition]
    city_months: DataFrame
    stored: DataFrame
    incoming: DataFrame

    def rows(
        self, project: Callable[[DataFrame], DataFrame] = lambda reports: reports
    ) -> DataFrame:
        """Return the affected months' reports after the upsert. ``project`` runs pre-shuffle and must keep ``id``."""
        unchanged_df = project(self.stored).join(
            self.incoming.select("id"), "id", "anti"
        )
        return unchanged_df.unionByName(project(self.incoming))


def report_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of current raw reports. Each row stores its version, so a stale record cannot overwrite it."""
    schema = f"{RAW_SCHEMA}, delivered_at timestamp_ntz, record_no bigint, change string, year int, month int"
    return PartitionedTable(spark, path, schema, MONTH_COLUMNS)


def to_initial_reports(history_df: DataFrame) -> DataFrame:
    """Convert historical raw reports to the ``report_table`` schema, with null delivery metadata."""
    default_metadata = (
        "cast(NULL AS timestamp_ntz) AS delivered_at",
        "bigint(NULL) AS record_no",
        "'kept' AS change",
    )
    return _with_month(history_df.selectExpr("*", *default_metadata))


@contextmanager
def planned_correction(
    reports: DataFrame, deliveries: DataFrame
) -> Iterator[Correction]:
    """Plan the upsert of deliveries into ``report_table`` rows. The result is only valid inside the ``with`` block."""
    with scratch_space(reports.sparkSession) as scratch:
        latest_df = (
            deliveries.groupBy("id")
            .agg(F.expr(f"max_by(struct(*), {_VERSION_EXPR}) AS record"))
            .select("record.*")
        )
        staged_df = scratch.table(_with_month(latest_df))

        # The only full table scan reads just these columns. Materialize the join before aggregating,
        # because grouping by id in the same stage would prevent Spark from splitting a skewed join key.
        existing_df = reports.selectExpr(
            "id", f"{_VERSION_EXPR} AS version", "change", *_CITY_MONTH_KEYS
        )
        matched_df = scratch.table(
            existing_df.join(staged_df.select("id"), "id", "semi")
        )
        incoming_df = scratch.table(_filter_newer_records(staged_df, matched_df))

        replaced_df = matched_df.join(incoming_df.select("id"), "id", "semi")
        city_months_df = scratch.table(
            replaced_df.select(*_CITY_MONTH_KEYS)
            .union(incoming_df.select(*_CITY_MONTH_KEYS))
            .distinct()
        )
        months = collect_partitions(city_months_df, MONTH_COLUMNS)
        yield Correction(
            months,
            city_months_df,
            reports.filter(build_partition_filter(MONTH_COLUMNS, months)),
            incoming_df,
        )


def _with_month(df: DataFrame) -> DataFrame:
    exprs = [
        f"coalesce({name}(start_time), {default}) AS {name}"
        for name, default in zip(MONTH_COLUMNS, NO_MONTH)
    ]
    return df.selectExpr("*", *exprs)


def _filter_newer_records(staged_df: DataFrame, matched_df: DataFrame) -> DataFrame:
    versions_df = matched_df.groupBy("id").agg(
        F.min("version").alias("oldest"),
        F.max("version").alias("newest"),
        F.expr("bool_or(change != 'inserted') AS in_history"),
    )
    # Reapply an already stored record only if stale rows remain, such as after an interrupted run.
    should_apply = (
        f"newest IS NULL OR ({_VERSION_EXPR} >= newest AND {_VERSION_EXPR} > oldest)"
    )
    newer_df = staged_df.join(versions_df, "id", "left").filter(should_apply)
    return newer_df.selectExpr(
        *staged_df.columns, "if(in_history, 'updated', 'inserted') AS change"
    )


def upsert_reports(reports: PartitionedTable, deliveries: DataFrame) -> None:
    """Upsert deliveries into a ``report_table``. The operation is idempotent and order-independent."""
    with planned_correction(reports.read(), deliveries) as correction:
        reports.replace_partitions(correction.months, correction.rows())


def backfill_master(master: PartitionedTable, correction: Correction) -> None:
    """Rebuild the affected month partitions of a ``master_table`` from the corrected reports."""
    master.replace_partitions(
        correction.months - {NO_MONTH}, build_master(correction.rows())
    )


class CitySummary:
    """The stored slowest-cities summary and the partial aggregates per city and month that it rolls up.

    Each affected city and month is recomputed rather than adjusted by a delta, so reapplying a
    correction cannot double-count it.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        partial_agg_schema = (
            f"year int, month int, city string, state string, {PARTIAL_AGG_SCHEMA}"
        )
        self._tallies = PartitionedTable(
            spark, f"{base_dir}/tallies", partial_agg_schema, ("year",)
        )
        self._summary = PartitionedTable(
            spark,
            f"{base_dir}/summary",
            f"{SLOWEST_CITIES.schema}, shard int",
            ("shard",),
        )

    def read(self) -> DataFrame:
        """Read the current summary."""
        return self._summary.read().drop("shard")

    def rebuild(self, raw: DataFrame) -> None:
        """Rebuild the summary from the raw reports."""
        self._tallies.overwrite(
            _aggregate_by_city_month(_prepare_aggregation_input(raw))
        )
        self._summary.overwrite(
            _with_shard(SLOWEST_CITIES.of_tallies(self._tallies.read()))
        )

    def update(self, correction: Correction) -> None:
        """Recompute the cities affected by a correction, which may add them to or remove them from the summary."""
        affected_df = join_null_safe(
            correction.rows(_prepare_aggregation_input),
            correction.city_months,
            _CITY_MONTH_KEYS,
            "semi",
        )
        self._tallies.upsert(
            _aggregate_by_city_month(affected_df),
            _CITY_MONTH_KEYS,
            correction.city_months,
        )

        cities_df = correction.city_months.select(*_CITY_KEYS).distinct()
        summary_df = SLOWEST_CITIES.of_tallies(
            join_null_safe(self._tallies.read(), cities_df, _CITY_KEYS, "semi")
        )
        self._summary.upsert(
            _with_shard(summary_df), _CITY_KEYS, _with_shard(cities_df)
        )


def _prepare_aggregation_input(raw: DataFrame) -> DataFrame:
    return build_fingerprinted_master(raw).selectExpr(
        "id", *FINGERPRINT_COLUMNS, *_CITY_MONTH_KEYS, *PARTIAL_AGG_INPUT_COLUMNS
    )


def _aggregate_by_city_month(reports: DataFrame) -> DataFrame:
    return compute_partial_aggregates(
        deduplicate_by_fingerprint(
            reports, (*_CITY_MONTH_KEYS, *PARTIAL_AGG_INPUT_COLUMNS)
        ),
        *_CITY_MONTH_KEYS,
    )


def _with_shard(cities_df: DataFrame) -> DataFrame:
    return cities_df.withColumn("shard", F.pmod(F.hash(*_CITY_KEYS), _SUMMARY_SHARDS))


class Warehouse:
    """A directory containing the current raw reports and two derived tables kept in sync with them."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.reports = report_table(spark, f"{base_dir}/reports")
        self.master = master_table(spark, f"{base_dir}/master")
        self.cities = CitySummary(spark, f"{base_dir}/cities")

    def load(self, history_df: DataFrame) -> None:
        """Rebuild all three tables from historical raw reports."""
        self.reports.overwrite(to_initial_reports(history_df))
        self.master.overwrite(build_master(history_df))
        self.cities.rebuild(history_df)

    def correct(self, deliveries: DataFrame) -> set[Partition]:
        """Apply deliveries to all three tables and return the affected month partitions.

        The raw reports are written last. Until then a retry plans the same correction, so rerunning
        recovers from a failure at any step.
        """
        with planned_correction(self.reports.read(), deliveries) as correction:
            backfill_master(self.master, correction)
            self.cities.update(correction)
            self.reports.replace_partitions(correction.months, correction.rows())
        return correction.months

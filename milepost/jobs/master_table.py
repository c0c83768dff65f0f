"""Store master data in a typed table partitioned by month, and merge deliveries into it incrementally.

Duplicates of an incident have the same start time and therefore the same partition, so deduplication
only needs to scan the months that contain incoming records.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.missing import is_missing
from milepost.operators.cleaning import deduplicate_incidents, drop_incomplete
from milepost.operators.features import build_fingerprinted_master, with_time_features
from milepost.operators.fingerprint import FINGERPRINT_COLUMNS, FINGERPRINT_SCHEMA
from milepost.schema import KEPT_COLUMNS, MASTER_SCHEMA, REQUIRED_COLUMNS
from milepost.sources.partitioned import (
    PartitionedTable,
    build_partition_filter,
    collect_partitions,
)
from milepost.sources.workspace import checkpoint_to_shared_dir, scratch_space

MONTH_COLUMNS = ("year", "month")


def master_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the 38-column master table, partitioned by year and month."""
    return PartitionedTable(spark, path, MASTER_SCHEMA, MONTH_COLUMNS)


def init_incremental_master(history_df: DataFrame, path: str) -> None:
    """Initialize a master table from raw reports for use with ``merge_deliveries``.

    Each row also stores a fingerprint computed before imputation. Incoming records are therefore compared
    with the originally reported values, and a merge only needs to read the fingerprints of existing rows.
    """
    _incremental_master_table(history_df.sparkSession, path).overwrite(
        build_fingerprinted_master(deduplicate_incidents(history_df))
    )


def merge_deliveries(deliveries_df: DataFrame, path: str) -> DataFrame:
    """Append incidents not already in the table and return reconciliation counts for each delivery.

    All deliveries are merged in one pass, as if applied sequentially: a new incident is attributed to the
    earliest delivery that contains it. The merge is idempotent, even after a partially completed append.
    """
    table = _incremental_master_table(deliveries_df.sparkSession, path)
    existing_df = table.read()
    initial_row_count = existing_df.count()
    complete_df = drop_incomplete(deliveries_df)
    months = collect_partitions(with_time_features(complete_df), MONTH_COLUMNS)
    fingerprints_df = existing_df.filter(
        build_partition_filter(MONTH_COLUMNS, months)
    ).select(*FINGERPRINT_COLUMNS)
    deduped_df = complete_df.groupBy(*KEPT_COLUMNS).agg(
        F.min("delivered_at").alias("delivered_at")
    )
    with scratch_space(table.spark) as scratch:
        inserted_df = scratch.table(
            build_fingerprinted_master(deduped_df).join(
                fingerprints_df, list(FINGERPRINT_COLUMNS), "anti"
            )
        )
        table.append(inserted_df)
        return checkpoint_to_shared_dir(
            _ledger(deliveries_df, inserted_df, initial_row_count)
        )


def _incremental_master_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, f"{MASTER_SCHEMA}, {FINGERPRINT_SCHEMA}", MONTH_COLUMNS
    )


def _ledger(
    deliveries_df: DataFrame, inserted_df: DataFrame, initial_row_count: int
) -> DataFrame:
    received_counts_df = deliveries_df.groupBy("delivered_at").agg(
        F.count("*").alias("received_rows"),
        F.count_if(is_missing(*REQUIRED_COLUMNS)).alias("incomplete_rows"),
    )
    inserted_counts_df = inserted_df.groupBy("delivered_at").agg(
        F.count("*").alias("inserted_rows")
    )
    # The unpartitioned window is safe because its input has one row per delivery, not per record.
    cumulative_inserted = F.sum("inserted_rows").over(Window.orderBy("delivered_at"))
    return (
        received_counts_df.join(inserted_counts_df, "delivered_at", "left")
        .fillna({"inserted_rows": 0})
        .select(
            *received_counts_df.columns,
            F.expr("received_rows - incomplete_rows - inserted_rows AS duplicate_rows"),
            "inserted_rows",
            (cumulative_inserted + initial_row_count).alias("master_rows"),
        )
    )

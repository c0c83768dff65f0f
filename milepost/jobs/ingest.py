"""Ingest a landing directory into a typed table and quarantine malformed lines."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators.ingest import parse_laid_out, with_layout
from milepost.schema import RAW_COLUMNS, RAW_SCHEMA
from milepost.sources.landing import FileFilter, with_line_numbers, read_blocks
from milepost.sources.workspace import RowCounter, scratch_space

_SCHEMA = f"file string, line_no bigint, reason string, bad_column string, line string, {RAW_SCHEMA}, outcome string"


class LineCounts(NamedTuple):
    """Counts of accepted and rejected lines, excluding headers and empty lines."""

    accepted: int
    rejected: int


def ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    keep: FileFilter | None = None,
) -> LineCounts:
    """Overwrite ``table_dir`` with the parsed lines of all files in ``landing_dir``, or those selected by ``keep``.

    Each line is parsed once. Accepted and rejected lines are two partitions of a single write, so they
    always belong to the same run.
    """
    with scratch_space(spark) as scratch:
        return ingest_blocks(*read_blocks(spark, landing_dir, scratch, keep), table_dir)


def ingest_blocks(
    text_df: DataFrame,
    blocks_df: DataFrame,
    table_dir: str,
    excluded_cols: Sequence[str] = (),
) -> LineCounts:
    """Like ``ingest``, for the output of ``read_blocks``. ``excluded_cols`` are validated but read back as null."""
    is_rejected = F.col("reason").isNotNull()
    counter = RowCounter(~is_rejected, is_rejected)
    parsed_df = parse_laid_out(
        with_line_numbers(text_df, with_layout(blocks_df)).withColumnRenamed(
            "file", "upload_id"
        )
    )
    classified_df = parsed_df.withColumnRenamed("upload_id", "file").withColumns(
        {
            "line": F.when(is_rejected, F.col("line")),
            "outcome": F.when(is_rejected, "rejected").otherwise("accepted"),
        }
    )
    writer = counter.watch(
        classified_df.drop("extras", *excluded_cols)
    ).write.partitionBy("outcome")
    writer.option("partitionOverwriteMode", "static").parquet(
        table_dir, mode="overwrite"
    )
    return LineCounts(*counter.counts)


def read_accepted(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the accepted records with their source ``file`` and the 46 raw columns."""
    return _read_by_outcome(spark, table_dir, "accepted").drop(
        "line_no", "reason", "bad_column", "line"
    )


def read_rejected(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the quarantined lines with their ``file``, ``line_no``, ``reason`` and ``bad_column``."""
    return _read_by_outcome(spark, table_dir, "rejected").drop(*RAW_COLUMNS)


def _read_by_outcome(spark: SparkSession, table_dir: str, outcome: str) -> DataFrame:
    return (
        spark.read.schema(_SCHEMA)
        .parquet(table_dir)
        .filter(F.col("outcome") == outcome)
        .drop("outcome")
    )

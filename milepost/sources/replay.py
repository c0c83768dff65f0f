"""Replay archived tables as incoming files to rebuild the outputs of the file-based jobs."""

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_PER_FILE = 50_000

# Spark runs one listing task per subdirectory, so uploads are sharded into a fixed number of them.
_NUM_SHARDS = 64


def split_into_time_batches(
    df: DataFrame, time_column: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` equal-length intervals of a non-null time column, earliest first."""
    min_time, max_time = df.agg(F.min(time_column), F.max(time_column)).first()
    if min_time == max_time:
        return [df]
    boundaries = [
        f"TIMESTAMP_NTZ '{min_time + (max_time - min_time) / num_batches * i}'"
        for i in range(1, num_batches)
    ]
    lower_bounds = [
        "true",
        *(f"{time_column} >= {boundary}" for boundary in boundaries),
    ]
    upper_bounds = [*(f"{time_column} < {boundary}" for boundary in boundaries), "true"]
    return [
        df.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_bounds, upper_bounds)
    ]


def write_stream_input(df: DataFrame, input_dir: str) -> None:
    """Append ``df`` to a stream's input directory as Parquet files."""
    df.write.parquet(input_dir, mode="append")


def write_uploads_to_landing(
    uploads_df: DataFrame,
    lines_df: DataFrame,
    landing_dir: str,
    lines_per_file: int = LINES_PER_FILE,
) -> None:
    """Write archived uploads to a landing directory as CSV files, each upload as a version of its object key.

    Large uploads are split into chunks that repeat the header, so they can be written in parallel. File
    names use a hash of the object key, because not every key is a valid file name.
    """
    uploaded_at_sql = "rpad(regexp_replace(string(uploaded_at), '[^0-9]', ''), 20, '0')"
    versioned_df = uploads_df.selectExpr(
        "*",
        f"pmod(xxhash64(object_key), {_NUM_SHARDS}) AS shard",
        f"concat(sha2(object_key, 256), '@', {uploaded_at_sql}, '_', upload_id) AS name",
    )
    body_df = lines_df.withColumn("piece", F.expr(f"line_no div {lines_per_file}"))
    chunks_df = (
        body_df.select("upload_id", "piece")
        .union(uploads_df.selectExpr("upload_id", "0L"))
        .distinct()
    )

    partition_exprs = ("shard", "concat(name, '.', piece) AS upload")
    headers_df = chunks_df.join(versioned_df, "upload_id").selectExpr(
        *partition_exprs, "NULL AS line_no", "coalesce(header, '') AS line"
    )
    text_df = headers_df.union(
        body_df.join(versioned_df, "upload_id").selectExpr(
            *partition_exprs, "line_no", "line"
        )
    )
    # File creation dominates the write cost, so fix the partition count rather than let AQE choose it by data size.
    num_partitions = int(text_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (
        text_df.repartition(num_partitions, "upload")
        .sortWithinPartitions("shard", "upload", "line_no")
        .drop("line_no")
    )
    if local_dir := _mounted_folder(text_df.sparkSession, landing_dir):
        _write_files(sorted_df, local_dir)
    else:
        sorted_df.write.partitionBy("shard", "upload").option(
            "maxRecordsPerFile", 0
        ).mode("append").text(landing_dir)


def _mounted_folder(spark: SparkSession, directory: str) -> Path | None:
    """Return the directory's local filesystem path, or None if it is on storage that only Spark can access."""
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    uri = (
        path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    )
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def _write_files(sorted_df: DataFrame, output_dir: Path) -> None:
    """Write one file per ``upload`` into its ``shard`` subdirectory, directly from each task's sorted lines.

    On a mounted filesystem, Spark's writer adds a directory and a checksum per file, and may fork a process to set
    the permissions of each. Here, files are committed by atomic rename and a retried task overwrites its own output.
    """
    file_name_sql = f"format_string('shard=%s/upload=%s.{uuid.uuid4().hex[:12]}.csv', shard, upload) AS name"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["name"].to_pylist(), batch["line"].to_pylist())
        )
        for file_name, lines in groupby(rows, itemgetter(0)):
            # Spark's readers ignore files with this suffix.
            temp_path = output_dir / f"{file_name}.{uuid.uuid4().hex}._COPYING_"
            temp_path.parent.mkdir(exist_ok=True)
            with temp_path.open("wb") as temp_file:
                temp_file.writelines(line for _, line in lines)
            temp_path.replace(output_dir / file_name)
        yield from ()

    output_dir.mkdir(parents=True, exist_ok=True)
    output_df = sorted_df.selectExpr(
        file_name_sql, r"binary(concat(coalesce(line, ''), '\n')) AS line"
    )
    output_df.mapInArrow(write_partition, output_df.schema).write.format("noop").save(
        mode="append"
    )

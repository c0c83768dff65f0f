"""Readers for the landing directory: CSV files in arbitrary subdirectories, each with its own header.

A file is replaced either by overwriting it or by adding a new version next to it. A version is a file or
directory named ``<name>@<yyyyMMddHHmmss[fraction]>_<number>``. The current version has the latest timestamp,
then the highest number, regardless of arrival order. Names are compared without the ``.csv`` extension.

Spark cannot read a file if its name, or that of a parent directory, starts with ``_`` or ``.``. These hidden
files are reported in the run status instead.
"""

import logging
import re
from collections.abc import Callable
from contextlib import suppress
from itertools import count

from py4j.java_collections import JavaArray
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.names import literal
from milepost.operators.shapes import create_literal_df
from milepost.sources.run_log import Run
from milepost.sources.tables import repartition_if_small
from milepost.sources.workspace import ScratchSpace

FileFilter = Callable[[DataFrame], DataFrame]
FileListing = list[tuple[str, int, int]]

_VERSIONED_PATH_PATTERN = r"^(.*)@([0-9]{14,20})_(-?[0-9]+)(?:[./].*)?$"
_CSV_EXTENSION_PATTERN = r"(?i)\.csv(\.(gz|bz2|zst|lz4|snappy|deflate))?$"
_LISTING_SCHEMA = "file string, modified_us bigint, size_bytes bigint"
# Spark's default open cost of 4 MB per file would create a task and an output file for every few small uploads.
_OPEN_COST_CONF = {"spark.sql.files.openCostInBytes": "128k"}

_log = logging.getLogger(__name__)


def list_files(
    spark: SparkSession, landing_dir: str, hidden_files: FileListing | None = None
) -> DataFrame:
    """List the ``file``, ``modified_us`` and ``size_bytes`` of every non-empty file without opening it.

    Pass the result of ``list_hidden_files`` as ``hidden_files`` to avoid listing them again.
    """
    hidden_files = (
        list_hidden_files(spark, landing_dir) if hidden_files is None else hidden_files
    )
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(landing_dir)
    )
    visible_df = files.selectExpr(
        "_metadata.file_path", "unix_micros(modificationTime)", "length"
    )
    return create_literal_df(spark, hidden_files, _LISTING_SCHEMA).union(
        visible_df.coalesce(spark.sparkContext.defaultParallelism)
    )


def list_hidden_files(spark: SparkSession, landing_dir: str) -> FileListing:
    """List the path, modification time and size of the directories and non-empty files that Spark treats as hidden."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(landing_dir).getFileSystem(spark._jsc.hadoopConfiguration())
    hidden_files = []
    for depth in count(1):
        statuses = fs.globStatus(hadoop.Path(landing_dir + "/*" * depth))
        if not statuses:
            return sorted(hidden_files)
        for index, path in enumerate(
            _fetch_java_paths(spark, hadoop.FileUtil.stat2Paths(statuses))
        ):
            # Spark does read names like _a=b, since they could be partition directories.
            if re.match(r"\.|_[^=]*\Z", path.rpartition("/")[2]):
                status = statuses[index]
                if status.isDirectory() or status.getLen():
                    hidden_files.append(
                        (path, status.getModificationTime() * 1_000, status.getLen())
                    )


def _fetch_java_paths(spark: SparkSession, java_paths: JavaArray) -> list[str]:
    """Fetch a Java array of paths in one Py4J call. Iterating over it would take two calls per element."""
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(java_paths).mkString("\0")
    return joined_paths.split("\0") if joined_paths else []


def report_hidden_files(
    run: Run, landing_dir: str, hidden_files: FileListing | None = None
) -> None:
    """Warn about hidden files, listing them if not provided, and record them in the run status as ``not_read``."""
    hidden_files = (
        list_hidden_files(run.spark, landing_dir)
        if hidden_files is None
        else hidden_files
    )
    if paths := [path for path, _, _ in hidden_files]:
        run.details["not_read"] = ", ".join(paths)
        _log.warning("rename these to have them read: %s", run.details["not_read"])


def extract_version_number(path_column: str = "file") -> Column:
    """Extract the version number from a path, or null if the path is unversioned."""
    return F.regexp_extract(path_column, _VERSIONED_PATH_PATTERN, 3).try_cast("bigint")


def current_versions(files: DataFrame) -> DataFrame:
    """Return the rows whose ``file`` has not been superseded by a later version."""
    uploaded_at = F.rpad(F.regexp_extract("file", _VERSIONED_PATH_PATTERN, 2), 20, "0")
    base_path = F.regexp_replace(
        F.regexp_replace("file", _VERSIONED_PATH_PATTERN, "$1"),
        _CSV_EXTENSION_PATTERN,
        "",
    )
    # Spark also applies the rank filter map-side, so only each task's latest versions are shuffled.
    version_rank = F.rank().over(
        Window.partitionBy(base_path).orderBy(
            uploaded_at.desc(), extract_version_number().desc()
        )
    )
    return files.withColumn("age", version_rank).filter("age = 1").drop("age")


def read_blocks(
    spark: SparkSession,
    landing_dir: str,
    scratch: ScratchSpace,
    file_filter: FileFilter | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the directory's raw text and its block metadata: one row per input split, with the file's ``header``.

    ``file_filter`` is applied to the listing, a DataFrame with a ``file`` column. Excluded files are not opened.

    The text is read once into a compressed scratch table, so a file overwritten during the run cannot
    pair an old header with new lines. The blocks of a large file are read in parallel, and line numbers
    are derived from per-block line counts rather than by sorting the file in a single task.
    """
    files = (
        _create_small_file_session(spark)
        .read.option("recursiveFileLookup", True)
        .text(landing_dir)
    )
    if file_filter:
        files = files.filter(_build_file_filter_sql(spark, files, file_filter))
    text_df = scratch.table(
        files.selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            "value AS line",
        )
    )

    block_stats_df = text_df.groupBy("file", "block").agg(
        F.count("*").alias("lines"),
        F.min("serial").alias("first"),
        F.min_by("line", "serial").alias("first_line"),
    )
    file_window = Window.partitionBy("file").orderBy("block")
    lines_before = F.sum("lines").over(file_window) - F.col("lines")
    header = F.first("first_line").over(file_window)
    blocks_df = block_stats_df.select(
        "file",
        "block",
        header.alias("header"),
        (lines_before - F.col("first") + 1).alias("shift"),
    )
    return text_df, scratch.table(blocks_df)


def _create_small_file_session(spark: SparkSession) -> SparkSession:
    """Create a session with the caller's config and a low file open cost, so scans pack small files into fewer tasks."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | _OPEN_COST_CONF
    ).items() - session.conf.getAll.items():
        # Application-level configs, such as the checkpoint directory, cannot be set here. Scans do not need them.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def _build_file_filter_sql(
    spark: SparkSession, files: DataFrame, file_filter: FileFilter
) -> str:
    """Build a SQL predicate that prunes files before Spark opens them. Its size grows with the number of files."""
    all_paths = {
        re.sub(r"^(\w+):///", r"\1:/", path)
        for path in _fetch_java_paths(spark, files._jdf.inputFiles())
    }
    listing_df = create_literal_df(
        spark, [(path,) for path in all_paths], "file string"
    )
    selected_paths = set(file_filter(listing_df).toArrow()["file"].to_pylist())
    operator, paths = (
        ("IN", selected_paths)
        if 2 * len(selected_paths) < len(all_paths)
        else ("NOT IN", all_paths - selected_paths)
    )
    return f"_metadata.file_path {operator} ({', '.join(map(literal, ['', *sorted(paths)]))})"


def with_line_numbers(text_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return each non-header ``line`` with its ``line_no`` and the matching columns from ``blocks_df``."""
    lines_df = (
        repartition_if_small(text_df)
        .join(blocks_df, ["file", "block"])
        .withColumn("line_no", F.expr("serial + shift"))
    )
    return lines_df.filter("line_no > 1").drop("block", "serial", "shift")


def compute_file_digests(text_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Compute a 128-bit ``digest`` of the header and ordered lines of each ``file``, independent of block boundaries."""
    lines_df = text_df.join(blocks_df, ["file", "block"])
    hash_exprs = ", ".join(
        f"hex(bit_xor(xxhash64({seed}, serial + shift, line)))" for seed in range(2)
    )
    return lines_df.groupBy("file").agg(
        F.expr(f"concat_ws(':', {hash_exprs}) AS digest")
    )

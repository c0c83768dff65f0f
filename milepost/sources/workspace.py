"""Intermediate results on the storage that all executors share, named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="milepost-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique directory path on shared storage."""
    return f"{get_checkpoint_root(spark)}/milepost/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage. The checkpoint outlives any scratch space."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


class RowCounter:
    """Counts the rows matching each condition during a write, avoiding a second scan.

    Observe rows after the final shuffle: in earlier stages, Spark may double-count retried tasks.
    """

    def __init__(self, *conditions: Column) -> None:
        self._conditions = conditions
        self._observation = Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        """Attach the observation to ``rows``. The result must be passed to exactly one write."""
        counts = F.array(*map(F.count_if, self._conditions))
        return rows.observe(self._observation, counts.alias("counts"))

    @property
    def counts(self) -> list[int]:
        """The row count for each condition, available once the write has finished."""
        return self._observation.get["counts"]


class ScratchSpace:
    """Temporary storage for a job's intermediate tables.

    Materializing a table truncates lineage, survives executor loss and, unlike ``checkpoint()``, gives
    the optimizer accurate size statistics, so Spark broadcasts it only if it is actually small.
    """

    def __init__(self, spark: SparkSession, scratch_dir: str) -> None:
        self._spark, self.folder = spark, scratch_dir

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and read them back in the session that created this scratch space."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def counted_table(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Materialize ``rows`` like ``table`` and also return the row count."""
        materialized_df, (row_count,) = self.table_with_counts(rows, F.lit(True))
        return materialized_df, row_count

    def table_with_counts(
        self, rows: DataFrame, *conditions: Column
    ) -> tuple[DataFrame, list[int]]:
        """Materialize ``rows`` like ``table`` and also return the number of rows matching each condition."""
        counter = RowCounter(*conditions)
        return self.table(counter.watch(rows)), counter.counts


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a new scratch space for intermediate tables and delete its directory on exit."""
    scratch_dir = new_scratch_path(spark, "scratch")
    try:
        yield ScratchSpace(spark, scratch_dir)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on disk and unpersist on exit. Spark recomputes partitions after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

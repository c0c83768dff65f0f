"""Parquet and CSV tables that support partition-level updates."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Observation,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.sources.csv_datasets import configure_csv_writer, get_read_options

Partition = tuple[int, ...]


def collect_partitions(df: DataFrame, partition_by: Sequence[str]) -> set[Partition]:
    """Collect the distinct partition values. Partition columns are months or shards, so cardinality is low."""
    return {tuple(row) for row in df.select(*partition_by).distinct().collect()}


def build_partition_filter(
    partition_by: Sequence[str], partitions: Collection[Partition]
) -> Column:
    """Build a predicate that selects the given partitions and enables partition pruning."""
    if not partitions:
        return F.lit(False)
    values = ", ".join(
        f"({', '.join(map(str, partition))})" for partition in sorted(partitions)
    )
    return F.expr(f"({', '.join(partition_by)}) IN ({values})")


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with a declared schema, partitioned by non-null int columns. Not safe for concurrent writers."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return StructType.fromDDL(self.schema).names

    def read(self) -> DataFrame:
        """Read the table's current contents. Call again after any write."""
        return (
            self._reader().schema(self.schema).load(self.path).selectExpr(*self.columns)
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._writer(self._no_rows(), "static").save(self.path, mode="ignore")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table, dropping partitions that are absent from ``df``."""
        self._writer(self._arranged(df), "static").save(self.path, mode="overwrite")

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self._writer(self._arranged(df), "static").save(self.path, mode="append")

    def replace_partitions(
        self, partitions: Collection[Partition], df: DataFrame
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving all other files unchanged.

        ``df`` may be derived from the table itself, because Spark commits the new partitions only after
        every task has finished.
        """
        if not partitions:
            return
        observation = Observation()
        observed_df = self._arranged(df).observe(
            observation, F.collect_set(F.array(*self.partition_by)).alias("partitions")
        )
        self._writer(observed_df, "dynamic").save(self.path, mode="overwrite")

        # Dynamic partition overwrite skips partitions that receive no rows, so truncate those individually.
        for empty_partition in set(partitions) - {
            tuple(partition) for partition in observation.get["partitions"]
        }:
            partition_dir = "/".join(
                f"{name}={value}"
                for name, value in zip(self.partition_by, empty_partition)
            )
            self._in_format(self._no_rows().drop(*self.partition_by)).save(
                f"{self.path}/{partition_dir}", mode="overwrite"
            )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], stale_keys_df: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` into the table, matching on ``keys`` with null-safe equality.

        ``stale_keys_df`` lists all keys to delete, with their partition columns, and must include those of ``df``.
        """
        stale_keys_df = df if stale_keys_df is None else stale_keys_df
        partitions = collect_partitions(stale_keys_df, self.partition_by)
        join_key = F.struct(*keys).alias("_key")
        existing_df = self.read().filter(
            build_partition_filter(self.partition_by, partitions)
        )
        unchanged_df = (
            existing_df.select("*", join_key)
            .join(stale_keys_df.select(join_key), "_key", "anti")
            .drop("_key")
        )
        self.replace_partitions(
            partitions, unchanged_df.unionByName(df.selectExpr(*self.columns))
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Rebalancing colocates each partition's rows to avoid small files, but splits partitions too large for one task.
        return df.selectExpr(*self.columns).hint("rebalance", *self.partition_by)

    def _writer(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        return (
            self._in_format(df)
            .partitionBy(*self.partition_by)
            .option("partitionOverwriteMode", overwrite_mode)
        )

    def _in_format(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet")

    def _no_rows(self) -> DataFrame:
        return self.spark.range(0).selectExpr(
            f"inline(cast(array() AS array<struct<{self.schema}>>))"
        )


class PartitionedCsv(PartitionedTable):
    """A partitioned table stored as CSV. Files have a header and contain all non-partition columns."""

    def _in_format(self, df: DataFrame) -> DataFrameWriter:
        return configure_csv_writer(df.write)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("csv").options(**get_read_options())

"""The seven published datasets, with support for overwriting individual monthly partitions."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.concurrency import map_concurrently
from milepost.jobs.publish import DATASET_SCHEMAS, MASTER, ML_READY, write_summaries
from milepost.operators.summaries import compute_shared_aggregates
from milepost.sources.partitioned import Partition, PartitionedCsv, PartitionedTable

PERIOD_COLUMNS = ("period",)


def with_period(df: DataFrame) -> DataFrame:
    """Add a ``period`` column with the year and month of ``start_time`` as an integer, such as 202304."""
    return df.withColumn("period", F.expr("year(start_time) * 100 + month(start_time)"))


@dataclass(frozen=True)
class MonthlyDatasets:
    """Master and training datasets partitioned by month, with summaries rolled up from monthly aggregates."""

    spark: SparkSession
    output_dir: str
    tallies_dir: str

    def replace(
        self, master_df: DataFrame, periods: Collection[Partition] | None
    ) -> None:
        """Overwrite the given months with materialized master rows, or the full datasets if ``periods`` is None."""
        period_df = with_period(master_df)
        agg_df = compute_shared_aggregates(period_df, *PERIOD_COLUMNS)
        agg_table = PartitionedTable(
            self.spark,
            self.tallies_dir,
            agg_df.schema.toNullable().toDDL(),
            PERIOD_COLUMNS,
        )
        df_by_table = {
            self._dataset(MASTER): period_df,
            self._dataset(ML_READY): period_df,
            agg_table: agg_df,
        }

        def write(table: PartitionedTable) -> None:
            if periods is None:
                table.overwrite(df_by_table[table])
            else:
                table.replace_partitions(periods, df_by_table[table])

        map_concurrently(self.spark, write, df_by_table)
        write_summaries(agg_table.read(), self.output_dir)

    def _dataset(self, name: str) -> PartitionedCsv:
        return PartitionedCsv(
            self.spark,
            f"{self.output_dir}/{name}",
            f"{DATASET_SCHEMAS[name]}, period int",
            PERIOD_COLUMNS,
        )

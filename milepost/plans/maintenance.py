"""Write the history to tables and update them incrementally from the deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.jobs import corrections
from milepost.jobs.master_table import (
    MONTH_COLUMNS,
    master_table,
    merge_deliveries,
    init_incremental_master,
)
from milepost.operators.features import build_master
from milepost.operators.tallies import mean_duration, partial_agg_exprs, volume
from milepost.plans.common import (
    COMPLETE_SQL,
    KEPT_SQL,
    WITH_MASTER,
    build_cleaning_ctes,
    read_deliveries,
    read_incidents,
    read_master,
)
from milepost.plans.datasets import SLOWEST_CITIES_SELECT
from milepost.sources.partitioned import build_partition_filter
from milepost.sources.workspace import checkpoint_to_shared_dir, new_scratch_path

_UPSERT_CTES = """
winners AS (
    SELECT * FROM incident_deliveries
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_at DESC, record_no DESC) = 1
),
corrected AS (
    SELECT *, NULL::TIMESTAMP AS delivered_at, 'kept' AS change FROM incidents ANTI JOIN winners USING (id)
    UNION ALL
    SELECT * EXCLUDE (record_no, delivered_at), delivered_at,
        if(id IN (SELECT id FROM incidents), 'updated', 'inserted')
    FROM winners
)"""


def partitioned_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the master table partitioned by month to enable partition pruning, and return statistics per month."""
    table = master_table(
        spark, f"{output_dir or new_scratch_path(spark, 'warehouse')}/master"
    )
    table.overwrite(read_master(spark, data_dir))
    time_range_exprs = F.min("start_time").alias("first_start"), F.max(
        "start_time"
    ).alias("last_start")
    master_df = table.read()
    monthly_df = master_df.groupBy(*MONTH_COLUMNS).agg(
        *partial_agg_exprs(master_df), *time_range_exprs
    )
    return monthly_df.select(
        *MONTH_COLUMNS,
        volume("row_count"),
        "first_start",
        "last_start",
        mean_duration(),
    )


PARTITIONED_MASTER_SQL = f"""{WITH_MASTER}
SELECT year, month, count(*) AS row_count, min(start_time) AS first_start, max(start_time) AS last_start,
    avg(duration_min) AS avg_duration_min
FROM master GROUP BY ALL"""


def merge_new_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the master table, append new records from the deliveries, and return merge statistics per delivery."""
    path = f"{output_dir or new_scratch_path(spark, 'warehouse')}/master"
    init_incremental_master(read_incidents(spark, data_dir), path)
    return merge_deliveries(read_deliveries(spark, data_dir), path)


MERGE_NEW_DELIVERIES_SQL = f"""{WITH_MASTER},
pooled AS (
    SELECT NULL AS delivered_at, NULL AS record_no, {KEPT_SQL} FROM incidents
    UNION ALL SELECT delivered_at, record_no, {KEPT_SQL} FROM incident_deliveries
),
ordered AS (
    SELECT delivered_at, {COMPLETE_SQL} AS complete,
        row_number() OVER (PARTITION BY {KEPT_SQL} ORDER BY delivered_at NULLS FIRST, record_no) = 1 AS is_first
    FROM pooled
),
ledger AS (
    SELECT delivered_at, count(*) AS received_rows, count(*) FILTER (NOT complete) AS incomplete_rows,
        count(*) FILTER (complete AND NOT is_first) AS duplicate_rows,
        count(*) FILTER (complete AND is_first) AS inserted_rows
    FROM ordered WHERE delivered_at IS NOT NULL GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM master) + sum(inserted_rows) OVER (ORDER BY delivered_at)::BIGINT AS master_rows
FROM ledger"""


def upsert_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw history, upsert the delivered reports by id, and return the updated table."""
    table = corrections.report_table(
        spark, f"{output_dir or new_scratch_path(spark, 'warehouse')}/reports"
    )
    table.overwrite(corrections.to_initial_reports(read_incidents(spark, data_dir)))
    corrections.upsert_reports(table, read_deliveries(spark, data_dir))
    return table.read().drop("record_no", *MONTH_COLUMNS)


UPSERT_CORRECTIONS_SQL = f"WITH {_UPSERT_CTES} SELECT * FROM corrected"


def backfill_touched_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the master table, backfill months affected by deliveries, and return monthly counts before and after."""
    history_df = read_incidents(spark, data_dir)
    table = master_table(
        spark, f"{output_dir or new_scratch_path(spark, 'warehouse')}/master"
    )
    table.overwrite(build_master(history_df))
    before_df = checkpoint_to_shared_dir(
        table.read().groupBy(*MONTH_COLUMNS).agg(F.count("*").alias("rows_before"))
    )

    reports_df = corrections.to_initial_reports(history_df)
    deliveries_df = read_deliveries(spark, data_dir)
    with corrections.planned_correction(reports_df, deliveries_df) as correction:
        corrections.backfill_master(table, correction)

    after_df = (
        table.read().groupBy(*MONTH_COLUMNS).agg(F.count("*").alias("rows_after"))
    )
    monthly_df = before_df.join(after_df, list(MONTH_COLUMNS), "full").fillna(0)
    return monthly_df.withColumn(
        "rewritten", build_partition_filter(MONTH_COLUMNS, correction.months)
    )


BACKFILL_TOUCHED_MONTHS_SQL = f"""WITH {_UPSERT_CTES},
before AS (WITH {build_cleaning_ctes("incidents")} SELECT year, month, count(*) AS n FROM master GROUP BY ALL),
after AS (WITH {build_cleaning_ctes("corrected")} SELECT year, month, count(*) AS n FROM master GROUP BY ALL),
touched AS (
    SELECT DISTINCT year(start_time)::INT AS year, month(start_time)::INT AS month, true AS rewritten
    FROM (SELECT start_time FROM winners UNION SELECT start_time FROM incidents SEMI JOIN winners USING (id))
)
SELECT year, month, coalesce(before.n, 0) AS rows_before, coalesce(after.n, 0) AS rows_after,
    coalesce(rewritten, false) AS rewritten
FROM before FULL JOIN after USING (year, month) LEFT JOIN touched USING (year, month)"""


def incremental_city_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the slowest-cities summary, update the cities affected by deliveries, and return the result."""
    history_df = read_incidents(spark, data_dir)
    summary = corrections.CitySummary(
        spark, f"{output_dir or new_scratch_path(spark, 'warehouse')}/cities"
    )
    summary.rebuild(history_df)

    reports_df = corrections.to_initial_reports(history_df)
    deliveries_df = read_deliveries(spark, data_dir)
    with corrections.planned_correction(reports_df, deliveries_df) as correction:
        summary.update(correction)
    return summary.read()


INCREMENTAL_CITY_SUMMARY_SQL = (
    f"WITH {_UPSERT_CTES}, {build_cleaning_ctes('corrected')} {SLOWEST_CITIES_SELECT}"
)

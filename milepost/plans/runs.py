"""Automated pipeline runs over archived uploads replayed into a landing directory."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs import export
from milepost.jobs.batch import run_batch
from milepost.jobs.publish import get_dataset_stats, read_summaries
from milepost.jobs.training import OUTCOME_SCHEMA, run_training
from milepost.operators.history import build_validity_periods
from milepost.operators.shapes import create_literal_df
from milepost.plans.common import (
    COMPLETE_SQL,
    KEPT_SQL,
    build_cleaning_ctes,
    read_archive,
)
from milepost.plans.datasets import SUMMARIES_SELECT
from milepost.plans.uploads import PARSING_CTES
from milepost.schema import MASTER_COLUMNS
from milepost.sources.replay import split_into_time_batches, write_uploads_to_landing
from milepost.sources.tables import repartition_if_small, write_table
from milepost.sources.workspace import new_scratch_path, scratch_space
from milepost.streaming.refresh import LandingWatcher

_WITH_CURRENT_RECORDS = f"""WITH {PARSING_CTES},
current_uploads AS (
    SELECT upload_id FROM uploads
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, upload_id DESC) = 1
),
current_records AS (SELECT * FROM judged JOIN current_uploads USING (upload_id) WHERE reason IS NULL)"""
WITH_UPLOADED_MASTER = (
    f"{_WITH_CURRENT_RECORDS}, {build_cleaning_ctes('current_records')}"
)


def batch_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the batch job on the uploads and return size statistics for each published dataset."""
    output_dir = output_dir or new_scratch_path(spark, "batch")
    with scratch_space(spark) as landing:
        write_uploads_to_landing(*read_archive(spark, data_dir), landing.folder)
        run_batch(spark, landing.folder, output_dir)
    return get_dataset_stats(spark, output_dir)


BATCH_RUN_SQL = f"""{WITH_UPLOADED_MASTER},
published AS (
    SELECT summary AS dataset, total_accidents FROM ({SUMMARIES_SELECT})
    UNION ALL SELECT unnest(['master_clean', 'ml_ready']), 1 FROM master
),
widths(dataset, column_count) AS (
    VALUES ('master_clean', 38), ('ml_ready', 30), ('state_hotspots', 2), ('rush_hour_impact', 3),
        ('weather_impact', 3), ('traffic_signals_analysis', 4), ('slowest_cities_to_clear', 4)
)
SELECT dataset, count(total_accidents) AS row_count, column_count,
    coalesce(sum(total_accidents), 0)::BIGINT AS incident_count
FROM widths LEFT JOIN published USING (dataset) GROUP BY ALL"""


def refresh_on_arrival(spark: SparkSession, data_dir: str, waves: int = 2) -> DataFrame:
    """Replay the uploads in batches, restart the watcher after each batch, and return the final summaries."""
    output_dir = new_scratch_path(spark, "refresh")
    uploads, lines = read_archive(spark, data_dir)
    with scratch_space(spark) as landing:
        for batch in split_into_time_batches(uploads, "uploaded_at", waves):
            write_uploads_to_landing(batch, lines, landing.folder)
            LandingWatcher(spark, landing.folder, output_dir).refresh()
    return read_summaries(spark, output_dir)


REFRESH_ON_ARRIVAL_SQL = WITH_UPLOADED_MASTER + SUMMARIES_SELECT


def upload_to_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a severity model from the uploads, and return a one-row summary of the run."""
    with scratch_space(spark) as landing:
        write_uploads_to_landing(*read_archive(spark, data_dir), landing.folder)
        outcome = run_training(
            spark, landing.folder, output_dir or new_scratch_path(spark, "training")
        )
    return create_literal_df(spark, [astuple(outcome)], OUTCOME_SCHEMA).drop(
        "model_dir"
    )


def clean_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish master and training data with the uploads' extra columns, and return the master with those unpivoted."""
    output_dir = output_dir or new_scratch_path(spark, "export")
    with scratch_space(spark) as landing:
        write_uploads_to_landing(*read_archive(spark, data_dir), landing.folder)
        extra_columns = export.clean_export(spark, landing.folder, output_dir)
    return export.unpivot_extra_columns(
        export.read_exported_master(spark, output_dir, extra_columns), extra_columns
    )


CLEAN_EXPORT_SQL = f"""{_WITH_CURRENT_RECORDS},
unknown AS (FROM cells SEMI JOIN current_records USING (upload_id, line_no) WHERE name IS NULL AND text IS NOT NULL),
types AS (
    SELECT key, CASE WHEN count(DISTINCT form) = 1 THEN replace(min(form), '_ntz', '')
        WHEN bool_and(form IN ('int', 'double')) THEN 'double' ELSE 'string' END AS kind
    FROM unknown GROUP BY key
),
entries AS (
    SELECT upload_id, line_no, list(struct_pack(
        extra_name := key, extra_type := kind,
        extra_number := CASE WHEN kind = 'boolean' THEN (lower(text) = 'true')::DOUBLE
            WHEN kind IN ('int', 'double') THEN try_cast(text AS DOUBLE) END,
        extra_time := CASE WHEN kind = 'timestamp' THEN try_cast(text AS TIMESTAMP) END,
        extra_text := CASE WHEN kind = 'string' THEN text END
    ) ORDER BY key) AS entries
    FROM unknown JOIN types USING (key) GROUP BY upload_id, line_no
),
widened AS (FROM current_records LEFT JOIN entries USING (upload_id, line_no)),
{build_cleaning_ctes("widened", "entries")}
SELECT {", ".join(MASTER_COLUMNS)}, unnest(coalesce(entries, [NULL]), recursive := true) FROM master"""


def master_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each master record's validity periods, with its source file and line number."""
    uploads, lines = read_archive(spark, data_dir)
    periods = build_validity_periods(uploads, repartition_if_small(lines))
    return write_table(
        periods, f"{output_dir or new_scratch_path(spark, 'history')}/master_history"
    )


_PERIOD_SQL = "added_by, line_no, added_at, removed_by, removed_at"
MASTER_HISTORY_SQL = f"""WITH {PARSING_CTES},
steps AS (SELECT *, row_number() OVER (ORDER BY uploaded_at, upload_id) AS step FROM uploads),
lives AS (SELECT *, lead(step, 1, 1e18) OVER (PARTITION BY object_key ORDER BY step) AS ending FROM steps),
held AS (
    SELECT {KEPT_SQL}, step, ending, min(line_no) AS line_no
    FROM judged JOIN lives USING (upload_id) WHERE reason IS NULL AND {COMPLETE_SQL} GROUP BY ALL
),
marked AS (
    SELECT *, coalesce(step > max(ending) OVER earlier, true) AS begins FROM held
    WINDOW earlier AS (PARTITION BY {KEPT_SQL} ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
islands AS (
    SELECT {KEPT_SQL}, island, min(step) AS first_step, arg_min(line_no, step) AS line_no, max(ending) AS last_step
    FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY {KEPT_SQL} ORDER BY step) AS island FROM marked) GROUP BY ALL
),
periods AS (
    SELECT islands.*, a.upload_id AS added_by, a.uploaded_at AS added_at, r.upload_id AS removed_by,
        r.uploaded_at AS removed_at
    FROM islands JOIN steps a ON a.step = first_step LEFT JOIN steps r ON r.step = last_step
),
{build_cleaning_ctes("periods", _PERIOD_SQL)}
SELECT {_PERIOD_SQL}, {", ".join(MASTER_COLUMNS)} FROM master"""

"""Reconstruct the change history of the master data, which is lost when publishing overwrites it.

Uploads are applied in order of ``uploaded_at`` and then ``upload_id``, and each replaces the file at its
``object_key``. A record is active as long as any current file contains it.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.cleaning import drop_incomplete
from milepost.operators.features import finish_master
from milepost.operators.fingerprint import FINGERPRINT_COLUMNS, with_fingerprint
from milepost.operators.ingest import parse_lines
from milepost.schema import KEPT_COLUMNS


def build_validity_periods(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Build one master row per record and continuous validity period, with the uploads that opened and closed it.

    ``line_no`` is the record's first line in the opening upload; ``removed_by`` and ``removed_at`` are null while
    it is active. An upload increments the reference count of its records and decrements that of the records in
    the file it replaces. These deltas are netted first, so the window sorts at most one row per record and upload.
    """
    version = F.struct("uploaded_at", "upload_id")
    next_version = F.lead(version).over(
        Window.partitionBy("object_key").orderBy(version)
    )
    upload_periods = uploads.select(
        "upload_id", F.array(version, next_version).alias("steps")
    )
    records = drop_incomplete(
        parse_lines(uploads, lines).filter("reason IS NULL")
    ).join(upload_periods, "upload_id")
    events = records.selectExpr(
        *KEPT_COLUMNS, "line_no", "posexplode(steps) AS (is_end, step)"
    )
    grouped_events = events.filter("step IS NOT NULL").groupBy(
        *KEPT_COLUMNS, "step.uploaded_at", "step.upload_id"
    )
    deltas = grouped_events.agg(
        F.expr("1 - min(is_end) - max(is_end) AS change"),
        F.min("line_no").alias("line_no"),
    )

    record_window = Window.partitionBy(*FINGERPRINT_COLUMNS).orderBy(
        "uploaded_at", "upload_id"
    )
    ref_counts = with_fingerprint(deltas.filter("change != 0")).withColumn(
        "holders", F.sum("change").over(record_window)
    )
    transitions = ref_counts.filter("holders = 0 OR holders = change").withColumn(
        "end", F.lead(version).over(record_window)
    )
    periods = transitions.filter("holders > 0").selectExpr(
        "upload_id AS added_by",
        "line_no",
        "uploaded_at AS added_at",
        "end.upload_id AS removed_by",
        "end.uploaded_at AS removed_at",
        *KEPT_COLUMNS,
    )
    return finish_master(periods)


def master_as_of(
    periods: DataFrame, uploaded_at: datetime, upload_id: int
) -> DataFrame:
    """Return a point-in-time snapshot of the master data: the periods open just after the upload was applied."""
    as_of_version = F.struct(
        F.expr(f"TIMESTAMP_NTZ '{uploaded_at}'"), F.lit(upload_id).cast("bigint")
    )
    not_yet_removed = F.col("removed_by").isNull() | (
        F.struct("removed_at", "removed_by") > as_of_version
    )
    return periods.filter(
        (F.struct("added_at", "added_by") <= as_of_version) & not_yet_removed
    )

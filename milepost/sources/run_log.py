"""The status log that every unattended run writes alongside its outputs.

Run outcomes are also sent to the ``milepost.runs`` Python logger, whose handlers can forward them, e.g. by email.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
STATUS_SCHEMA = (
    "job_name string, status string, recorded_at timestamp, output_dir string, error string, "
    "details map<string, string>"
)

_log = logging.getLogger(__name__)
_notices = logging.getLogger("milepost.runs")


def job_name(job: str) -> str:
    """Generate a unique name for a job run that sorts by start time."""
    return f"{job}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@dataclass
class Run:
    """A single job run. Entries added to ``details`` are stored with its final status."""

    spark: SparkSession
    job_name: str
    output_dir: str
    details: dict[str, object] = field(default_factory=dict)

    def record(self, status: str, error: str | None = None) -> None:
        """Write a status record to the log. Each record has its own directory, so runs never conflict."""
        details = [F.lit(str(item)) for pair in self.details.items() for item in pair]
        status_df = self.spark.range(0, 1, numPartitions=1).select(
            F.lit(self.job_name).alias("job_name"),
            F.lit(status).alias("status"),
            F.current_timestamp().alias("recorded_at"),
            F.lit(self.output_dir).alias("output_dir"),
            F.lit(error).cast("string").alias("error"),
            F.create_map(*details).cast("map<string, string>").alias("details"),
        )
        status_df.write.json(
            f"{self.output_dir}/run_status/{self.job_name}-{status}", mode="overwrite"
        )


@contextmanager
def recorded_run(spark: SparkSession, job: str, output_dir: str) -> Iterator[Run]:
    """Record RUNNING on entry, then SUCCESS or FAILED with the error on exit. Exceptions propagate.

    A killed process leaves its status as RUNNING, so outputs are complete only if the latest status is SUCCESS.
    """
    run = Run(spark, job_name(job), output_dir)
    try:
        run.record(RUNNING)
        yield run
        run.record(SUCCESS)
    except BaseException as error:
        _notices.error("%s %s in %s: %s", run.job_name, FAILED, output_dir, error)
        try:
            run.record(FAILED, f"{type(error).__name__}: {error}")
        except Exception:
            _log.exception("could not record the failure of %s", run.job_name)
        raise
    _notices.info("%s %s in %s: %s", run.job_name, SUCCESS, output_dir, run.details)


def read_runs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest status of every run that wrote to ``output_dir``, most recent first."""
    status_df = (
        spark.read.schema(STATUS_SCHEMA)
        .option("recursiveFileLookup", True)
        .json(f"{output_dir}/run_status")
    )
    latest_status = F.max_by(
        F.struct("*"), F.struct(F.col("status") != RUNNING, "recorded_at")
    )
    return (
        status_df.groupBy("job_name")
        .agg(latest_status.alias("last"))
        .select("last.*")
        .orderBy(F.desc("recorded_at"))
    )

"""End-to-end training job, from a landing directory to a saved severity model."""

from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from milepost.jobs.batch import process_landing_dir
from milepost.jobs.publish import ML_READY, read_dataset
from milepost.learning.examples import filter_labelled
from milepost.learning.search import SECONDS_OVERALL, SECONDS_PER_CANDIDATE, search
from milepost.learning.winner import save_best_model
from milepost.schema import SEVERITIES
from milepost.sources.run_log import FAILED, SUCCESS, Run, recorded_run
from milepost.sources.workspace import scratch_space

MIN_EXAMPLES = 20
HOLDOUT_FRACTION = 0.2
OUTCOME_SCHEMA = (
    "status string, ml_ready_rows bigint, labelled_rows bigint, holdout_rows bigint, candidates int, "
    "accuracy double, baseline_accuracy double, model_dir string"
)


@dataclass(frozen=True)
class TrainingOutcome:
    """Result of a training run. If no model was trained, all fields after ``labelled_rows`` are None."""

    status: str
    ml_ready_rows: int
    labelled_rows: int
    holdout_rows: int | None = None
    candidates: int | None = None
    accuracy: float | None = None
    baseline_accuracy: float | None = None
    model_dir: str | None = None


class NoModelError(Exception):
    """Raised when there is not enough data or time to train a model."""

    def __init__(self, reason: str, outcome: TrainingOutcome) -> None:
        super().__init__(reason)
        self.outcome = outcome


def run_training(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    seconds_per_candidate: float = SECONDS_PER_CANDIDATE,
    seconds_overall: float = SECONDS_OVERALL,
) -> TrainingOutcome:
    """Run the batch job, then a model search on its training dataset, and log a single status for both.

    The best model is saved to ``models/<job name>`` with its leaderboard, confusion matrix and feature importances.
    Insufficient data or time returns a FAILED outcome; any other error is logged as FAILED and re-raised.
    """
    try:
        with recorded_run(spark, "training", output_dir) as run:
            process_landing_dir(run, landing_dir)
            outcome = _train_on_published(run, seconds_per_candidate, seconds_overall)
            run.details.update(asdict(outcome))
    except NoModelError as error:
        return error.outcome
    return outcome


def _train_on_published(
    run: Run, seconds_per_candidate: float, seconds_overall: float
) -> TrainingOutcome:
    ml_ready_df = read_dataset(run.spark, run.output_dir, ML_READY)
    with scratch_space(run.spark) as scratch:
        # The dataset has no dates to split by. Materialize the random split so it is consistent across reads.
        split_df = ml_ready_df.withColumn("held_out", F.rand(seed=1) < HOLDOUT_FRACTION)
        class_filters = (F.col("severity") == level for level in SEVERITIES)
        staged_df, (row_count, *class_counts) = scratch.table_with_counts(
            split_df, F.lit(True), *class_filters
        )
        labelled_df, class_counts = filter_labelled(staged_df), [
            count for count in class_counts if count
        ]
        failed_outcome = TrainingOutcome(FAILED, row_count, sum(class_counts))
        if sum(class_counts) < MIN_EXAMPLES or len(class_counts) < 2:
            raise NoModelError(
                f"only {sum(class_counts)} labelled rows in {len(class_counts)} classes",
                failed_outcome,
            )
        train_df = labelled_df.filter("NOT held_out")
        holdout_df = labelled_df.filter("held_out")
        result = search(
            train_df,
            holdout_df,
            seconds_per_candidate=seconds_per_candidate,
            seconds_overall=seconds_overall,
        )
        if not result.finished:
            raise NoModelError(
                "no candidate finished within the time limits", failed_outcome
            )
        model_dir = f"{run.output_dir}/models/{run.job_name}"
        save_best_model(result, holdout_df, model_dir)

    return TrainingOutcome(
        status=SUCCESS,
        ml_ready_rows=row_count,
        labelled_rows=sum(class_counts),
        holdout_rows=result.holdout_rows,
        candidates=len(result.finished),
        accuracy=result.finished[0].accuracy,
        baseline_accuracy=result.baseline_accuracy,
        model_dir=model_dir,
    )

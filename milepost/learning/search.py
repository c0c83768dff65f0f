"""Model selection: fit candidate classifiers within a time budget and rank them on a holdout set."""

import threading
import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession

from milepost.concurrency import map_concurrently
from milepost.learning.evaluation import Confusion
from milepost.learning.model import (
    MAX_FIT_ROWS,
    SeverityModel,
    materialize_examples,
    training_set,
)
from milepost.operators.shapes import create_literal_df
from milepost.sources.workspace import cached, scratch_space

SECONDS_PER_CANDIDATE = 600
SECONDS_OVERALL = 3_600
LEADERBOARD_SCHEMA = "candidate string, model_rank int, train_rows bigint, holdout_rows bigint, accuracy double, macro_f1 double"


@dataclass(frozen=True)
class Trial:
    """One candidate's fitted model and holdout metrics, all of which are None if it timed out."""

    candidate: str
    model: SeverityModel | None = None
    accuracy: float | None = None
    macro_f1: float | None = None


@dataclass(frozen=True)
class SearchResult:
    """Trials in descending order of accuracy, plus dataset and baseline statistics unless preparation timed out."""

    trials: list[Trial]
    train_rows: int | None = None
    holdout_rows: int | None = None
    baseline_accuracy: float | None = None
    train_classes: int = 0

    @property
    def finished(self) -> list[Trial]:
        """The trials that produced a model, in descending order of accuracy."""
        return [trial for trial in self.trials if trial.model is not None]

    def leaderboard(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate with its rank and metrics."""
        rows = [
            (
                trial.candidate,
                rank,
                self.train_rows,
                self.holdout_rows,
                trial.accuracy,
                trial.macro_f1,
            )
            for rank, trial in enumerate(self.trials, start=1)
        ]
        return create_literal_df(spark, rows, LEADERBOARD_SCHEMA)


def default_candidates() -> dict[str, Estimator]:
    """Return ten classifiers from three model families, cheap ones first so a tight budget still yields a model."""
    candidates: dict[str, Estimator] = {}
    for depth, min_leaf_size in ((2, 10), (4, 10), (5, 50), (6, 20), (7, 50), (8, 50)):
        tree = DecisionTreeClassifier(
            maxDepth=depth, minInstancesPerNode=min_leaf_size, seed=1
        )
        candidates[f"decision tree, depth {depth}, leaves of {min_leaf_size}"] = tree
    for num_trees, depth in ((8, 5), (12, 7)):
        candidates[f"random forest, {num_trees} trees, depth {depth}"] = (
            RandomForestClassifier(
                numTrees=num_trees,
                maxDepth=depth,
                minInstancesPerNode=20,
                featureSubsetStrategy="0.6",
                seed=1,
            )
        )
    for reg_param in (0.001, 0.01):
        candidates[f"logistic regression, penalty {reg_param}"] = LogisticRegression(
            regParam=reg_param, maxIter=20
        )
    return candidates


def search(
    train_df: DataFrame,
    holdout_df: DataFrame,
    candidates: Mapping[str, Estimator] | None = None,
    seconds_per_candidate: float = SECONDS_PER_CANDIDATE,
    seconds_overall: float = SECONDS_OVERALL,
    parallelism: int = 5,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> SearchResult:
    """Fit all candidates and rank them by accuracy on the full holdout set.

    Candidates are fitted on a random sample capped at roughly ``max_fit_rows``, so the per-candidate timeout, which
    covers fitting only, need not grow with the data. Up to ``parallelism`` candidates run concurrently to use the
    idle time between each model's short jobs. The overall timeout starts with this call and also covers data
    preparation and scoring. Any step that times out has its Spark jobs cancelled.
    """
    spark, candidates = train_df.sparkSession, candidates or default_candidates()
    deadline = time.monotonic() + seconds_overall
    with ExitStack() as stack:
        try:
            with time_limit(spark, seconds_overall):
                train_set = stack.enter_context(training_set(train_df, max_fit_rows))
                staged_holdout_df, holdout_counts = materialize_examples(
                    holdout_df, stack.enter_context(scratch_space(spark))
                )
        except TimeoutError:
            return SearchResult([Trial(name) for name in candidates])
        prepared_holdout_df = stack.enter_context(
            cached(train_set.prepare(staged_holdout_df))
        )

        def run_trial(name: str) -> Trial:
            try:
                with time_limit(
                    spark, min(seconds_per_candidate, deadline - time.monotonic())
                ):
                    model = train_set.fit(candidates[name])
                with time_limit(spark, deadline - time.monotonic()):
                    confusion = Confusion.of(model.score_prepared(prepared_holdout_df))
            except TimeoutError:
                return Trial(name)
            return Trial(name, model, confusion.accuracy, confusion.macro_f1)

        trials = map_concurrently(spark, run_trial, candidates, parallelism)

    trials.sort(key=lambda trial: (trial.model is None, -(trial.accuracy or 0)))
    holdout_rows = sum(holdout_counts.values())
    baseline_accuracy = holdout_counts.get(train_set.commonest, 0) / max(
        holdout_rows, 1
    )
    return SearchResult(
        trials,
        train_set.size,
        holdout_rows,
        baseline_accuracy,
        len(train_set.class_sizes),
    )


@contextmanager
def time_limit(spark: SparkSession, seconds: float) -> Iterator[None]:
    """After ``seconds``, cancel the Spark jobs this thread started within the block and raise ``TimeoutError``."""
    if seconds <= 0:
        raise TimeoutError("no time is left")
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    done = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        # Keep cancelling: training runs a series of jobs, and a single cancellation could land between two of them.
        while not done.wait(0.05 if timed_out.is_set() else seconds):
            timed_out.set()
            sc.cancelJobsWithTag(job_tag)

    sc.addJobTag(job_tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except Exception as error:
        if timed_out.is_set():
            raise TimeoutError(f"stopped after {seconds:.0f} seconds") from error
        raise
    finally:
        done.set()
        sc.removeJobTag(job_tag)

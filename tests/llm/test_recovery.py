"""Tests that results are unchanged when shuffle output is lost mid-run, as happens on executor failure."""

import threading
from contextlib import contextmanager

from milepost.llm.jaccard_join import SimilarityConfig, find_jaccard_components
from milepost.llm.line_dedup import dedup_lines
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_df
from tests.llm.test_jaccard_join import (
    reference_equivalence_classes,
    generate_near_duplicates,
)
from tests.llm.test_line_dedup import reference_line_dedup, generate_mutated_corpus

# Space out injected failures so that no stage exceeds Spark's retry limit.
JOBS_BETWEEN_FAILURES = 5


@contextmanager
def losing_shuffle_output(spark):
    """Simulate shuffle loss by telling the scheduler every few jobs that the worker with all map output was removed."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    failure_job_ids = []
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()

    def inject_failures():
        while not stop_event.wait(0.005):
            active_job_ids = sc.statusTracker().getActiveJobsIds()
            if active_job_ids and (
                not failure_job_ids
                or max(active_job_ids) >= failure_job_ids[-1] + JOBS_BETWEEN_FAILURES
            ):
                scheduler.workerRemoved("worker", host, "a loss made up for the test")
                failure_job_ids.append(max(active_job_ids))

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    assert len(failure_job_ids) > 1


def test_jaccard_components_recover_from_shuffle_loss(spark):
    docs = generate_near_duplicates("losses", 200)
    config = SimilarityConfig(0.5, 2)
    with losing_shuffle_output(spark):
        assert_same_rows(
            find_jaccard_components(make_df(spark, docs), config),
            reference_equivalence_classes(docs, config),
        )


def test_line_dedup_recovers_from_shuffle_loss(spark):
    docs = generate_mutated_corpus("losses", 60)
    with losing_shuffle_output(spark):
        assert_same_rows(
            dedup_lines(make_df(spark, docs), 1, 8), reference_line_dedup(docs, 1, 8)
        )

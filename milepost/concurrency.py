"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def map_concurrently[Item, Result](
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool, so one job's straggler tasks do not leave the cluster idle.

    Jobs inherit the caller's job group and tags. Exceptions propagate after the running actions have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        # Each action gets its own copy of the thread-local properties, because Spark mutates them during execution.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)

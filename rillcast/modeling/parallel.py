"""Run independent fits concurrently. A tree fit is a long sequence of short jobs that leave executors idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_FITS = 3


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, inheriting the caller's job group and scheduler pool.

    Items are submitted and results returned in input order.
    """
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        # Each call needs its own copy of the caller's local properties because Spark mutates them as it runs.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]

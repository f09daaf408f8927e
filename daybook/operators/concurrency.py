"""Run independent Spark jobs concurrently so that small jobs do not wait for large ones."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_THREADS = 4

Item = TypeVar("Item")
Result = TypeVar("Result")


def parallel_map(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = DEFAULT_THREADS,
) -> list[Result]:
    """Run ``job`` on each item in a thread pool and return the results in input order.

    The jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]

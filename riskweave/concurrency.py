"""Concurrent submission of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Apply `func` to each item in a thread pool and return the results in input order.

    Running Spark jobs concurrently keeps the cluster busy during any one job's short stages.
    Threads inherit the caller's job group and tags, so cancellation propagates to their jobs.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]

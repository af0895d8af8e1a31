"""Submit independent Spark jobs concurrently so that straggler tasks don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def submit(
    pool: ThreadPoolExecutor, spark: SparkSession, step: Callable[[], Result]
) -> Future[Result]:
    """Run `step` in the pool under the caller's job group, so that cancelling the group also cancels its jobs."""
    return pool.submit(inheritable_thread_target(spark)(step))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run the steps concurrently and wait for all of them, then return their results or raise the first error."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [submit(pool, spark, step) for step in steps]
    return [future.result() for future in futures]

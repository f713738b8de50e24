"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tellerlake.errors import RunFailedError

Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 10


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run the steps concurrently and return their results keyed by step name.

    A failed step does not cancel the others. After all steps finish, any failures are raised as one ``RunFailedError``.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    failures = {
        name: error for name, future in futures.items() if (error := future.exception())
    }
    if failures:
        raise RunFailedError(failures) from next(iter(failures.values()))
    return {name: future.result() for name, future in futures.items()}

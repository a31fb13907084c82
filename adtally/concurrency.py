"""Run independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


@contextmanager
def job_pool(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a ``submit(job, *args)`` function that runs a job in a background thread.

    Jobs start in submission order, so a job can safely wait for an earlier one. They inherit the
    caller's job group. On exit, the context waits for all jobs and then raises the first error.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:

        def submit(job: Callable, *args) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(job), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on every item concurrently and return the results in input order."""
    with job_pool(spark) as submit:
        futures = [submit(job, item) for item in items]
    return [future.result() for future in futures]

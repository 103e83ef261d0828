"""Helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run ``job`` on each item in a thread pool and return the results in input order.

    This overlaps one job's last tasks with the next job's first. Jobs inherit the caller's job
    group and scheduler pool. Pending jobs are cancelled once a failure is observed.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [_submit_job(pool, spark, job, item) for item in items]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


@contextmanager
def in_background(
    spark: SparkSession, job: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run ``job`` in a background thread and wait for it when the ``with`` block exits."""
    with ThreadPoolExecutor(1) as pool:
        future = _submit_job(pool, spark, job)
        yield future
        future.result()


def _submit_job(
    pool: ThreadPoolExecutor, spark: SparkSession, job: Callable, *args: object
) -> Future:
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(job), *args)

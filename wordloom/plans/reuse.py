"""Helpers for reusing a DataFrame without recomputing it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, count, inline, struct

from wordloom.plans.partitions import write_parquet
from wordloom.session import temporary_setting
from wordloom.sources.scratch import new_scratch_path

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared(rows: DataFrame) -> DataFrame:
    """Add an optimizer barrier so all branches of a query reuse the shuffle output of ``rows``.

    Spark only reuses an exchange between identical subplans, and predicate pushdown and column
    pruning normally make each branch's copy different. Packing each row into a struct and inlining
    it blocks both optimizations, so the copies stay identical. This is lazy and caches nothing.
    """
    return rows.select(inline(array(struct(*rows.columns))))


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to shared scratch storage as Parquet and return a scan of the files.

    Use this for data that several jobs read. It truncates the lineage, so losing an executor later
    causes no recomputation. Iterative jobs can pass a new ``folder`` in order to delete it later.
    """
    spark = rows.sparkSession
    folder = folder or new_scratch_path(spark, "table")
    write_parquet(rows, folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metric(
    rows: DataFrame, total: Column, folder: str | None = None
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and observe the aggregate ``total`` (0 if null or empty) on write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, total.alias("total")), folder
    )
    return materialized_df, observation.get["total"] or 0


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them during the same write."""
    return materialize_with_metric(rows, count("*"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete the shuffle files of each write in the context as soon as it finishes.

    By default they remain until the next driver garbage collection, so a job that materializes
    every iteration would fill the executors' disks with stale shuffle files.
    """
    return temporary_setting(spark, SHUFFLE_CLEANUP_SETTING, "true")

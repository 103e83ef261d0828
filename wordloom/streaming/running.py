"""Run a streaming job's sinks continuously or until all available input is processed."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wordloom.plans.partitions import TASK_SIZE_SETTINGS
from wordloom.session import default_settings

# State grows with the vocabulary and the lines seen, so store it on disk instead of on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    spark: SparkSession, sinks: Sequence[DataStreamWriter], trigger_interval: str
) -> list[StreamingQuery]:
    """Start the sinks with a processing-time trigger interval such as ``"1 minute"``."""
    with _apply_stream_defaults(spark):
        return [sink.trigger(processingTime=trigger_interval).start() for sink in sinks]


def run_available_now(spark: SparkSession, sinks: Sequence[DataStreamWriter]) -> None:
    """Process all input received since the last run, then stop. Suitable for scheduled jobs."""
    queries = []
    try:
        with _apply_stream_defaults(spark):
            for sink in sinks:
                queries.append(sink.trigger(availableNow=True).start())
            for query in queries:
                query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _apply_stream_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply streaming defaults for unset session configs. Each query copies them at startup."""
    sc = spark.sparkContext
    settings = _STATE_STORE_SETTINGS | TASK_SIZE_SETTINGS
    n_cores = str(sc.defaultParallelism)
    # Spark would otherwise list a micro-batch's files with one task per file.
    settings["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = n_cores
    # A cached micro-batch is scanned several times, and each scan has per-partition overhead.
    settings["spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"] = "true"
    if sc.master.startswith("local"):
        # Stateful partitions are never coalesced, and the default 200 is too many for one machine.
        settings["spark.sql.shuffle.partitions"] = n_cores
    return default_settings(spark, settings)

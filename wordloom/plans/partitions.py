"""Partitioning and task sizing helpers."""

from __future__ import annotations

import math
from contextlib import AbstractContextManager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame

from wordloom.session import default_settings
from wordloom.sources.filesystem import Location

_ROWS_PER_PARTITION = 4_000_000

# A word and its count take a few bytes on disk but about a hundred in a hash table or sort. With
# Spark's default partition sizes of 64 to 128 MB, a task would need gigabytes of memory and spill.
_TASK_BYTES = 12 << 20
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": str(_TASK_BYTES),
    _OPEN_COST_SETTING: str(_TASK_BYTES // 64),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_TASK_BYTES),
}
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
# A scan cannot split a row group, so row groups must not exceed the target task size.
PARQUET_OPTIONS = {"parquet.block.size": str(_TASK_BYTES // 2)}
# Maximum number of Parquet footers, sampled evenly across a table's files, to check row group sizes.
_MAX_FOOTERS = 16


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_iteration(rows: DataFrame, n_rows: int, *key: str) -> DataFrame:
    """Hash-partition approximately ``n_rows`` rows by ``key`` for an iterative job.

    Each iteration has per-partition overhead, so this uses just enough partitions to occupy all
    cores and keep each partition small. The count is fixed, so later joins on ``key`` can avoid
    reshuffling these rows.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(n_cores, math.ceil(n_rows / _ROWS_PER_PARTITION)), *key)


def limit_task_size(
    rows: DataFrame, *, mix_files: bool = True
) -> AbstractContextManager[None]:
    """Return a context in which jobs on ``rows`` scale by adding tasks instead of enlarging them.

    Sizes explicitly configured on the session are preserved. If ``mix_files`` is false, each task
    reads from a single file, so sorted files produce sorted partitions.
    """
    settings = TASK_SIZE_SETTINGS | (
        {} if mix_files else {_OPEN_COST_SETTING: str(1 << 30)}
    )
    # Rows are several times larger in a shuffle than in Parquet. AQE coalesces small partitions.
    if (
        n_partitions := 4 * get_input_bytes(rows) // _TASK_BYTES
    ) > get_shuffle_partitions(rows):
        settings[_INITIAL_PARTITIONS_SETTING] = str(n_partitions)
    return default_settings(rows.sparkSession, settings)


def write_parquet(rows: DataFrame, folder: str, *, mix_files: bool = True) -> None:
    """Write ``rows`` to a new ``folder`` under :func:`limit_task_size`, with row groups to match."""
    with limit_task_size(rows, mix_files=mix_files):
        rows.write.options(**PARQUET_OPTIONS).parquet(folder)


def repartition_if_large_row_groups(rows: DataFrame, *key: Column | str) -> DataFrame:
    """Hash-partition ``rows`` by ``key`` if the scan cannot meet :func:`limit_task_size`'s target.

    This applies to Parquet files with large row groups, as produced by other writers. Other inputs
    are returned unchanged.
    """
    n_tasks = math.ceil(get_input_bytes(rows) / _TASK_BYTES)
    if n_tasks <= 1 or not any(
        _has_large_row_groups(rows, table) for table in _get_relations(rows)
    ):
        return rows
    return rows.repartition(
        max(n_tasks, rows.sparkSession.sparkContext.defaultParallelism), *key
    )


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files of ``rows``, using Spark's cached file listings."""
    sizes = (table.sizeInBytes() for table in _get_relations(rows))
    unknown_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return sum(size for size in sizes if size != unknown_size)


def _get_relations(rows: DataFrame) -> list[JavaObject]:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    return [node.relation() for node in nodes if node.nodeName() == "LogicalRelation"]


def _has_large_row_groups(rows: DataFrame, table: JavaObject) -> bool:
    # For a file-based relation, toString() returns the format name.
    if table.toString() != "parquet":
        return False
    files = table.inputFiles()
    sample_indices = range(0, len(files), math.ceil(len(files) / _MAX_FOOTERS) or 1)
    sampled_files = (
        Location(rows.sparkSession, unquote(files[i])) for i in sample_indices
    )
    return any(
        n_bytes > _TASK_BYTES
        for file in sampled_files
        for n_bytes in file.row_group_bytes()
    )

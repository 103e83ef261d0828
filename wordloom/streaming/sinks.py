"""Warehouse sinks with exactly-once semantics.

Spark may replay the last micro-batch after a restart, so each sink here is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from wordloom.sources.filesystem import Location
from wordloom.sources.warehouse import Warehouse, quarantine_table_name


def batch_sink(
    warehouse: Warehouse,
    stream: DataFrame,
    name: str,
    write_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Pass each micro-batch's new or changed rows to ``write_batch``; checkpoint under ``name``."""
    writer = stream.writeStream.outputMode("update").foreachBatch(write_batch)
    return writer.option("checkpointLocation", warehouse.path("progress", name))


def upsert_sink(
    warehouse: Warehouse,
    aggregated: DataFrame,
    table_name: str,
    key: Sequence[str] = ("word",),
) -> DataStreamWriter:
    """Upsert the changed rows of a streaming aggregate. Rows hold totals, so retries are safe."""
    table = warehouse.keyed_table(table_name, key)
    return batch_sink(
        warehouse, aggregated, table_name, lambda batch_df, _: table.upsert(batch_df)
    )


def quarantine_sink(
    warehouse: Warehouse, rejected: DataFrame, table_name: str
) -> DataStreamWriter:
    """Write a stream's rejected rows to the quarantine table for ``table_name``."""
    name = quarantine_table_name(table_name)
    return batch_sink(warehouse, rejected, name, partial(warehouse.quarantine, name))


def is_batch_unwritten(warehouse: Warehouse, table_name: str, batch_id: int) -> bool:
    """Return True if no attempt at this micro-batch has written to the keyed table yet.

    The first attempt creates a marker file in the checkpoint directory, named for the table version.
    """
    versions_dir = Location(
        warehouse.spark, warehouse.path("progress", table_name, "table_versions")
    )
    batch_dir = versions_dir.child(str(batch_id))
    marker_file = batch_dir.child(str(warehouse.keyed_table(table_name).version()))
    if not batch_dir.glob("[0-9]*"):
        marker_file.make_empty_file()
    return marker_file.exists()


def add_stored_sums(
    increments: DataFrame, existing: DataFrame, key: list[str], batch_id: int
) -> DataFrame:
    """Add a micro-batch's ``increments`` to the ``existing`` sums and return the rows to upsert.

    ``last_batch`` records the micro-batch that last updated each row. Rows already updated by this
    batch are skipped, so retries are idempotent.
    """
    sum_cols = [name for name in increments.columns if name not in key]
    joined = increments.alias("new").join(existing.alias("old"), key, "left")
    return joined.filter(~col("last_batch").eqNullSafe(batch_id)).select(
        *key,
        *[
            (col(f"new.{name}") + zeroifnull(f"old.{name}")).alias(name)
            for name in sum_cols
        ],
        lit(batch_id).cast("bigint").alias("last_batch"),
    )

"""Incremental indexing of new book files in a watched folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from wordloom.operators.counts import split_counts_and_rejects, tally
from wordloom.plans.joins import materialize_filtered
from wordloom.plans.reuse import cached, materialize
from wordloom.sources.keyed_table import KeyedTable
from wordloom.sources.scratch import scratch_scope
from wordloom.sources.text_folder import (
    read_text_files,
    find_skipped_files,
    watch_files,
)
from wordloom.sources.warehouse import Warehouse, quarantine_table_name
from wordloom.streaming.sinks import batch_sink, add_stored_sums

# Quarantine batch ID for rejects from the latest skipped-file scan. Micro-batch IDs start at 0.
_SKIPPED_FILES_BATCH = -1


def index_new_files(
    warehouse: Warehouse, folder: str, table_name: str, files_per_batch: int = 10_000
) -> list[DataStreamWriter]:
    """Update the flat index ``(word, book, tf, ...)`` as complete files arrive in ``folder``.

    Each micro-batch reads only new files, at most ``files_per_batch``, and adds their counts to
    those already stored for the same books. Files whose name yields no book are quarantined.

    Streaming sources skip names ending in ``._COPYING_``, so this call counts those files on every
    job start. Their contribution to ``tf`` is tracked in ``unlisted`` and subtracted once they are
    gone, so an in-progress upload is not double-counted.
    """
    spark = warehouse.spark
    quarantine_name = quarantine_table_name(table_name)
    table = warehouse.keyed_table(table_name, ("book", "word"))
    table.create(
        "word string, book string, tf bigint, unlisted bigint, last_batch bigint"
    )

    if skipped_files := find_skipped_files(spark, folder):
        counts, rejected = split_counts_and_rejects(
            materialize(tally(read_text_files(spark, folder, skipped_files)))
        )
        warehouse.quarantine(quarantine_name, rejected, _SKIPPED_FILES_BATCH)
        _replace_skipped_file_counts(table, counts)
    elif not table.read().filter(col("unlisted") > 0).isEmpty():
        _replace_skipped_file_counts(table, table.read().limit(0))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = batch_df.distinct().collect()
        lines = read_text_files(
            spark, folder, {file.file_name: file.length for file in files}
        )
        with cached(tally(lines)) as raw_counts, scratch_scope(spark):
            counts, rejected = split_counts_and_rejects(raw_counts)
            warehouse.quarantine(quarantine_name, rejected, batch_id)
            existing = materialize_filtered(table.read(), counts.select("book"))
            increments = counts.withColumn("unlisted", lit(0).cast("bigint"))
            if not existing.filter(~col("last_batch").eqNullSafe(batch_id)).isEmpty():
                matched = increments.join(existing, table.key, "left_semi")
                table.upsert(add_stored_sums(matched, existing, table.key, batch_id))
            unmatched = increments.join(existing, table.key, "left_anti")
            table.insert(
                unmatched.withColumn("last_batch", lit(batch_id).cast("bigint"))
            )

    file_stream = watch_files(spark, folder, files_per_batch)
    return [batch_sink(warehouse, file_stream, table_name, process_batch)]


def _replace_skipped_file_counts(table: KeyedTable, counts: DataFrame) -> None:
    """Replace the ``unlisted`` part of ``tf`` with ``counts``, preserving the streamed counts."""
    old_count = zeroifnull("unlisted")
    new_count = zeroifnull("now")
    joined = table.read().join(
        counts.select(*table.key, col("tf").alias("now")), table.key, "full"
    )
    tf = (zeroifnull("tf") - old_count + new_count).alias("tf")
    changed = joined.filter(old_count != new_count).select(
        *table.key, tf, new_count.alias("unlisted"), "last_batch"
    )
    table.upsert(changed, delete_if=col("tf") == 0)

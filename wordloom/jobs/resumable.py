"""A build that checkpoints each batch and can resume after an interruption."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wordloom.operators.corpus import with_book
from wordloom.operators.counts import (
    count_words,
    merge_counts,
    split_counts_and_rejects,
    tally,
    compute_word_totals,
)
from wordloom.plans.concurrency import run_concurrently
from wordloom.plans.reuse import cached
from wordloom.sources.filesystem import Location
from wordloom.sources.warehouse import Warehouse, quarantine_table_name


class BuildProgress(NamedTuple):
    """The batches processed in a run, those still pending, and whether the table is published."""

    counted: list[int]
    pending: list[int]
    published: bool


def list_batch_numbers(lines: DataFrame) -> list[int]:
    """Return the distinct ``batch_no`` values in ascending order."""
    return sorted(row.batch_no for row in lines.select("batch_no").distinct().collect())


def build_by_batch(
    warehouse: Warehouse,
    lines: DataFrame,
    table_name: str,
    *,
    max_deliveries: int | None = None,
) -> BuildProgress:
    """Count words in unfinished batches, lowest first, and publish the table once none remain.

    A batch is marked as finished once its rejected rows and its counts are both written.
    ``max_deliveries`` limits the number of batches processed in this run. The table
    ``(word, total, n_books, avg_count)`` is derived from the merged counts, so a book that spans
    batches is counted once. Rerunning a completed build is a no-op.
    """
    batch_log = warehouse.batch_log(f"{table_name}_deliveries")
    finished = batch_log.finished()
    unfinished = [
        batch_no for batch_no in list_batch_numbers(lines) if batch_no not in finished
    ]
    to_process = unfinished[:max_deliveries]
    pending = unfinished[len(to_process) :]

    def process_batch(batch_no: int) -> None:
        with cached(tally(lines.filter(col("batch_no") == batch_no))) as raw_counts:
            counts, rejected = split_counts_and_rejects(raw_counts)
            warehouse.quarantine(quarantine_table_name(table_name), rejected, batch_no)
            batch_log.write(batch_no, counts)

    run_concurrently(warehouse.spark, process_batch, to_process)
    if pending:
        return BuildProgress(to_process, pending, published=False)

    n_finished = len(finished) + len(to_process)
    commit_marker = Location(
        warehouse.spark, f"{batch_log.folder}/_PUBLISHED_{n_finished}"
    )
    if not commit_marker.exists():
        counts = batch_log.read() if n_finished else count_words(with_book(lines))
        warehouse.keyed_table(table_name).replace(
            compute_word_totals(merge_counts(counts))
        )
        commit_marker.make_empty_file()
    return BuildProgress(to_process, [], published=True)

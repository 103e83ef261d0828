"""Incremental refresh for updated, added and deleted files, recomputing only the affected books."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wordloom.jobs.intake import JobReport, count_corpus
from wordloom.operators.changes import (
    FILE_COUNT_KEY,
    update_totals,
    apply_file_changes,
    diff_counts,
)
from wordloom.operators.corpus import validate_file_names, with_book
from wordloom.operators.counts import merge_counts, compute_word_totals
from wordloom.plans.joins import materialize_filtered
from wordloom.plans.reuse import materialize
from wordloom.sources.filesystem import Location
from wordloom.sources.keyed_table import KeyedTable, estimate_bucket_count
from wordloom.sources.warehouse import Warehouse

FILE_CHANGES_QUARANTINE = "file_changes"


def store_file_counts(
    warehouse: Warehouse,
    lines: DataFrame,
    counts_table: str,
    table_name: str,
    *,
    strict: bool = False,
) -> JobReport:
    """Store per-file word counts and the totals table ``(word, total, n_books, avg_count)``."""
    counts, n_quarantined, _ = count_corpus(
        warehouse, lines, strict=strict, by=FILE_COUNT_KEY
    )
    # Bucket up front, or a large refresh would have to rewrite the whole table into buckets.
    _get_file_counts_table(warehouse, counts_table).replace(
        counts, n_buckets=estimate_bucket_count(counts)
    )
    n_words = _publish_totals(
        warehouse, counts_table, table_name, compute_word_totals(merge_counts(counts))
    )
    return JobReport(n_words, n_quarantined)


def refresh_files(
    warehouse: Warehouse, changes: DataFrame, counts_table: str, table_name: str
) -> JobReport:
    """Apply file change events to both tables written by :func:`store_file_counts`.

    Only the changed text and the stored counts of the affected books are read. If the two tables
    were in sync, the delta is applied to the totals table. Otherwise, such as after a run that
    failed between the two writes, the totals are recomputed from all stored counts.
    """
    valid, rejected = validate_file_names(changes)
    n_quarantined = warehouse.quarantine(FILE_CHANGES_QUARANTINE, rejected)
    file_counts = _get_file_counts_table(warehouse, counts_table)
    in_sync = _get_commit_marker(warehouse, counts_table, table_name).exists()

    old_counts = materialize_filtered(
        file_counts.read(), with_book(valid).select("book")
    )
    new_counts = materialize(apply_file_changes(old_counts, valid))
    file_counts.upsert(
        diff_counts(old_counts, new_counts), delete_if=col("tf") == 0, distinct=True
    )

    if in_sync:
        totals = update_totals(warehouse.read(table_name), old_counts, new_counts)
    else:
        totals = compute_word_totals(merge_counts(file_counts.read()))
    return JobReport(
        _publish_totals(warehouse, counts_table, table_name, totals), n_quarantined
    )


def _get_file_counts_table(warehouse: Warehouse, counts_table: str) -> KeyedTable:
    return warehouse.keyed_table(counts_table, (*FILE_COUNT_KEY, "word"))


def _publish_totals(
    warehouse: Warehouse, counts_table: str, table_name: str, totals: DataFrame
) -> int:
    n_words = warehouse.keyed_table(table_name).replace(totals)
    _get_commit_marker(warehouse, counts_table, table_name).make_empty_file()
    return n_words


def _get_commit_marker(
    warehouse: Warehouse, counts_table: str, table_name: str
) -> Location:
    """Return the marker file that exists when the two tables' current versions are in sync."""
    versions = [
        f"{name}_{warehouse.keyed_table(name).version()}"
        for name in (counts_table, table_name)
    ]
    return Location(warehouse.spark, warehouse.path("receipts", *versions))

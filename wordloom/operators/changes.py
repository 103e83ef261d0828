"""Incremental updates to stored results from keyed-table puts and file change events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct

from wordloom.operators.cells import CELL_KEY, encode_cells
from wordloom.operators.corpus import with_book
from wordloom.operators.counts import (
    count_words,
    merge_counts,
    with_average,
    compute_word_totals,
)
from wordloom.operators.screening import ValidationResult, validate_rows
from wordloom.plans.joins import attach
from wordloom.plans.ranking import top_k_per_group

# Counts are stored per file so that each file of a book can be replaced independently.
FILE_COUNT_KEY = ("book", "file_name")


def validate_puts(puts: DataFrame) -> ValidationResult:
    """Reject puts with a missing word or value."""
    is_word_missing = col("word").isNull() | (col("word") == "")
    return validate_rows(
        puts, {"no word": is_word_missing, "no value": col("avg_count").isNull()}
    )


def get_latest_puts(puts: DataFrame) -> DataFrame:
    """Return each word's latest put as ``(word, avg_count, put_id, put_at)``, breaking ties by highest ID.

    This is a plain aggregation, so it also runs on a stream and is independent of arrival order.
    """
    latest = puts.groupBy("word").agg(
        F.max(struct("put_at", "put_id", "avg_count")).alias("put")
    )
    return latest.select("word", "put.avg_count", "put.put_id", "put.put_at")


def build_upsert_cells(latest_puts: DataFrame, target_df: DataFrame) -> DataFrame:
    """Encode the output of :func:`get_latest_puts` as cells to upsert into ``target_df``.

    If the target has ``written_at``, puts older than the stored cell are dropped.
    """
    if "written_at" not in target_df.columns:
        return encode_cells(latest_puts)
    cells = encode_cells(
        latest_puts.withColumnRenamed("put_at", "written_at"), keep=["written_at"]
    )
    stored_timestamps = target_df.select(
        *CELL_KEY, col("written_at").alias("stored_at")
    )
    is_current = col("stored_at").isNull() | (col("written_at") >= col("stored_at"))
    return (
        cells.join(stored_timestamps, list(CELL_KEY), "left")
        .filter(is_current)
        .drop("stored_at")
    )


def with_upsert_status(
    after_df: DataFrame,
    before_df: DataFrame,
    latest_puts: DataFrame,
    key_cols: Sequence[str] = ("word",),
) -> DataFrame:
    """Add a ``status`` of inserted, updated or kept to each row of the upserted table ``after_df``."""
    existing_keys = before_df.select(*key_cols, lit("updated").alias("status"))
    upserted_keys = (
        latest_puts.select(*key_cols)
        .join(existing_keys, list(key_cols), "left")
        .fillna({"status": "inserted"})
    )
    return after_df.join(upserted_keys, list(key_cols), "left").fillna(
        {"status": "kept"}
    )


def get_latest_file_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change event for each file name, breaking ties by highest ID."""
    order = [desc("changed_at"), desc("change_id")]
    return top_k_per_group(changes, ["file_name"], order, 1).drop("rank")


def apply_file_changes(file_counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` to the per-file word counts, tokenizing only the new texts."""
    upserted_files = get_latest_file_changes(changes).filter(
        col("change_type") != "delete"
    )
    changed_names = changes.select("file_name").distinct()
    unchanged_counts = attach(file_counts, changed_names, "file_name", "left_anti")
    return count_words(with_book(upserted_files), FILE_COUNT_KEY).unionByName(
        unchanged_counts
    )


def diff_counts(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return the per-file word counts that changed, with a ``tf`` of 0 for removed rows."""
    join_keys = ["word", *FILE_COUNT_KEY]
    joined = (
        old_counts.withColumnRenamed("tf", "old_tf")
        .join(new_counts, join_keys, "full")
        .fillna(0)
    )
    return joined.filter(col("tf") != col("old_tf")).select(*join_keys, "tf")


def update_totals(
    totals: DataFrame, old_counts: DataFrame, new_counts: DataFrame
) -> DataFrame:
    """Replace ``old_counts`` with ``new_counts`` in the corpus ``totals``. Both must cover whole books."""
    columns = ["word", "total", "n_books"]
    retractions = compute_word_totals(merge_counts(old_counts)).select(
        "word", -col("total"), -col("n_books")
    )
    additions = compute_word_totals(merge_counts(new_counts)).select(*columns)
    updated_totals = (
        totals.select(*columns)
        .union(retractions)
        .union(additions)
        .groupBy("word")
        .agg(F.sum("total").alias("total"), F.sum("n_books").alias("n_books"))
    )
    return with_average(updated_totals.filter(col("n_books") > 0))

"""Schemas and readers for input tables, each stored as a ``<name>.parquet`` file or folder."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from wordloom.sources.filesystem import Location

SCHEMAS = {
    # One line of an ingested book file. Rows with the same file_id and line_no are duplicates.
    "corpus_lines": (
        "file_id bigint, line_no bigint, file_name string, text string, batch_no int,"
        " modified_at timestamp"
    ),
    # The raw bytes of one file in an input folder.
    "raw_files": "file_name string, file_bytes binary",
    # A change event for a rewritten or deleted file. Rows with the same change_id are duplicates.
    "file_changes": (
        "change_id bigint, file_name string, change_type string, text string, changed_at timestamp"
    ),
    # An unmerged count from one batch of another collection.
    "batch_counts": "word string, book string, tf bigint, batch_no int",
    # One line of an existing index file.
    "index_lines": "line_id bigint, source_file string, raw_line string",
    # The keyed table of averages written by previous runs.
    "stored_averages": "word string, avg_count double",
    # A pending upsert to stored_averages. Rows with the same put_id are duplicates.
    "average_puts": "put_id bigint, word string, avg_count double, put_at timestamp",
    # One version of a cell in the dump of a wide-column table.
    "store_cells": (
        "row_key binary, family string, qualifier string, cell_value binary, written_at timestamp"
    ),
    # One line of an export file staged for loading.
    "export_lines": "line_id bigint, source_file string, raw_line string",
    # A client's lookup request for a word. Rows with the same lookup_id are duplicates.
    "word_lookups": "lookup_id bigint, word string, asked_at timestamp",
    # A saved search with its included and excluded terms.
    "saved_searches": "search_id bigint, terms string, without_terms string",
    # One full document per row; source is the collection it belongs to.
    "documents": "doc_id bigint, text string, source string",
}

# Adjacent rows usually belong to the same book, so long contiguous runs get the most out of
# map-side aggregation. A few runs per core are still enough to even out skew in row length.
_RUNS_PER_CORE = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table with enough partitions to tokenize it in parallel."""
    return ensure_parallelism(read_table(spark, data_dir, name))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition the Parquet scan ``df``, if needed, for CPU-heavy downstream work.

    A table with too few bytes or row groups to keep most cores busy is repartitioned in
    contiguous runs of rows. Any other table is returned without a shuffle.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if 2 * len(files) > n_cores:
        return df
    row_group_sizes = [
        Location(spark, unquote(file)).row_group_sizes() for file in files
    ]
    scan_parallelism = min(df.rdd.getNumPartitions(), sum(map(len, row_group_sizes)))
    if 2 * scan_parallelism > n_cores:
        return df
    run_length = (
        max(map(sum, row_group_sizes), default=0) // (n_cores * _RUNS_PER_CORE) + 1
    )
    run_id = floor(col("_metadata.row_index") / run_length)
    return df.repartitionById(n_cores, run_id.cast("int"))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"

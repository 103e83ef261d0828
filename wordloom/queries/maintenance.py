"""Queries that merge, refresh, migrate and audit stored indexes and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordloom.jobs import build, maintenance, refresh
from wordloom.operators import audits, cells, changes
from wordloom.operators.counts import with_word_averages, word_averages
from wordloom.operators.postings import validate_index_lines, explode_posting_lists
from wordloom.plans.partitions import get_shuffle_partitions
from wordloom.queries import inputs
from wordloom.queries.inputs import AVERAGES_TABLE
from wordloom.sources.datasets import read_table
from wordloom.sources.index_files import read_index
from wordloom.sources.index_ranges import read_raw_line_chunks, read_index_chunks
from wordloom.sources.line_files import write_lines
from wordloom.sources.scratch import new_scratch_path
from wordloom.sources.warehouse import Warehouse

# Small enough to split the index lines of common words in a corpus of a few hundred books.
_CHUNK_BYTES = 4096


def upsert_average_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch of puts into the keyed table and mark each word inserted, updated or kept."""
    warehouse = inputs.create_warehouse_with_averages(spark, data_dir)
    puts = read_table(spark, data_dir, "average_puts")
    before_df = warehouse.read(AVERAGES_TABLE)
    maintenance.apply_puts(warehouse, puts, AVERAGES_TABLE)
    latest_puts = changes.get_latest_puts(changes.validate_puts(puts).accepted)
    return changes.with_upsert_status(
        warehouse.read(AVERAGES_TABLE), before_df, latest_puts
    )


def upsert_cell_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch of puts into the cell table and mark each cell inserted, updated or kept."""
    warehouse = Warehouse.scratch(spark)
    puts = read_table(spark, data_dir, "average_puts")
    table = warehouse.keyed_table(AVERAGES_TABLE, cells.CELL_KEY)
    table.replace(
        cells.get_latest_cells(read_table(spark, data_dir, "store_cells")).drop(
            "n_versions"
        )
    )
    before_df = table.read()
    maintenance.apply_puts(warehouse, puts, AVERAGES_TABLE)
    latest_puts = changes.get_latest_puts(changes.validate_puts(puts).accepted)
    upsert_cells = changes.build_upsert_cells(latest_puts, before_df)
    status_df = changes.with_upsert_status(
        table.read(), before_df, upsert_cells, cells.CELL_KEY
    )
    return cells.hex_encode_cells(status_df, keep=["written_at", "status"])


def upsert_bucketed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a corpus and a batch of puts into a bucketed table, then read it without a shuffle."""
    warehouse = Warehouse.scratch(spark)
    averages = read_table(spark, data_dir, "stored_averages")
    warehouse.keyed_table(AVERAGES_TABLE).replace(
        averages, n_buckets=get_shuffle_partitions(averages)
    )
    maintenance.upsert_corpus(
        warehouse, inputs.corpus_lines(spark, data_dir), AVERAGES_TABLE
    )
    maintenance.apply_puts(
        warehouse, read_table(spark, data_dir, "average_puts"), AVERAGES_TABLE
    )
    return warehouse.read(AVERAGES_TABLE)


def free_replaced_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the keyed table, apply a batch of puts and vacuum the superseded version."""
    warehouse = inputs.create_warehouse_with_averages(spark, data_dir)
    build.build_table(warehouse, inputs.corpus_lines(spark, data_dir), AVERAGES_TABLE)
    maintenance.apply_puts(
        warehouse, read_table(spark, data_dir, "average_puts"), AVERAGES_TABLE
    )
    maintenance.vacuum_table(warehouse, AVERAGES_TABLE)
    return warehouse.read(AVERAGES_TABLE)


def split_unsegmented_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely word segmentation of unspaced text and write the repaired corpus."""
    lines = inputs.corpus_lines(spark, data_dir)
    return maintenance.repair_corpus(lines, new_scratch_path(spark, "repaired"))


def merge_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge per-batch counts into one stored table and return them with each word's average."""
    warehouse = Warehouse.scratch(spark)
    maintenance.merge_batches(
        warehouse, read_table(spark, data_dir, "batch_counts"), "counts"
    )
    return with_word_averages(warehouse.read("counts"))


def parse_index_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse existing index lines into typed postings, quarantining malformed lines."""
    postings, _ = maintenance.recover_postings(
        Warehouse.scratch(spark), read_table(spark, data_dir, "index_lines")
    )
    return postings.drop("source_file")


def merge_index_with_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a new corpus with the existing index and read the result back from a new folder."""
    warehouse = Warehouse.scratch(spark)
    index_lines = read_table(spark, data_dir, "index_lines")
    maintenance.extend_index(
        warehouse,
        index_lines,
        inputs.corpus_lines(spark, data_dir),
        warehouse.path("index"),
    )
    return read_index(spark, warehouse.path("index"))


def extend_index_in_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a corpus with index files read in byte-range chunks and return all postings."""
    warehouse = Warehouse.scratch(spark)
    lines = inputs.corpus_lines(spark, data_dir)
    old_path = warehouse.path("old_index")
    new_path = warehouse.path("new_index")
    write_lines(
        read_table(spark, data_dir, "index_lines").fillna(""), col("raw_line"), old_path
    )
    maintenance.extend_index(
        warehouse, read_raw_line_chunks(spark, old_path, _CHUNK_BYTES), lines, new_path
    )
    return explode_posting_lists(
        read_index_chunks(spark, new_path, _CHUNK_BYTES)
    ).select("word", "book", "tf")


def refresh_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the keyed table after files are modified, added or deleted."""
    warehouse = Warehouse.scratch(spark)
    lines = inputs.corpus_lines(spark, data_dir)
    file_changes = read_table(spark, data_dir, "file_changes")
    refresh.store_file_counts(warehouse, lines, "file_counts", AVERAGES_TABLE)
    refresh.refresh_files(warehouse, file_changes, "file_counts", AVERAGES_TABLE)
    return warehouse.read(AVERAGES_TABLE)


def audit_index_against_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the index files with the keyed table and return the mismatched words."""
    valid_lines = validate_index_lines(
        read_table(spark, data_dir, "index_lines")
    ).accepted
    return audits.reconcile_index_with_table(
        valid_lines, read_table(spark, data_dir, "stored_averages")
    )


def average_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored averages that a rebuild from the corpus would add, change or remove."""
    rebuilt_df = word_averages(inputs.compute_book_counts(spark, data_dir))
    return audits.diff_tables(
        read_table(spark, data_dir, "stored_averages"), rebuilt_df
    )


def cells_to_word_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the dump of versioned binary cells to a typed table with one row per key."""
    warehouse = Warehouse.scratch(spark)
    maintenance.migrate_cells(
        warehouse, read_table(spark, data_dir, "store_cells"), "words"
    )
    return warehouse.read("words")

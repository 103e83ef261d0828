"""Full builds of the index files and the keyed table of averages from a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wordloom.jobs.intake import JobReport, count_corpus
from wordloom.operators.cells import CELL_KEY, encode_cells
from wordloom.operators.counts import word_averages
from wordloom.operators.postings import build_posting_chunks
from wordloom.plans.concurrency import in_background
from wordloom.plans.lists import CHUNK_SIZE
from wordloom.sources.filesystem import Location
from wordloom.sources.index_files import DEFAULT_SHARDS, write_index, write_shards
from wordloom.sources.text_folder import read_text_folder
from wordloom.sources.warehouse import Warehouse

DEFAULT_SIDE_OUTPUT = "index"


def build_index(
    warehouse: Warehouse,
    lines: DataFrame,
    index_folder: str,
    table_name: str,
    *,
    strict: bool = False,
    piece_size: int = CHUNK_SIZE,
    n_buckets: int = 0,
) -> JobReport:
    """Write the index files and overwrite the table of averages, scanning ``lines`` once.

    The folder must be new. Both outputs are written concurrently, but the table commits last, so
    any failure leaves it unchanged. Posting lists are split into chunks of at most about
    ``piece_size`` postings. Set ``n_buckets`` to pre-bucket a table that expects large upserts.
    """
    Location(warehouse.spark, index_folder).require_unused()
    table = warehouse.keyed_table(table_name)
    counts, n_quarantined, n_books = count_corpus(warehouse, lines, strict=strict)
    chunks = build_posting_chunks(counts, piece_size, n_books)
    with in_background(
        warehouse.spark, lambda: write_index(chunks, index_folder)
    ) as index_write:
        n_words = table.replace(
            word_averages(counts), n_buckets=n_buckets, after=index_write
        )
        return JobReport(n_words, n_quarantined)


def build_from_folder(
    warehouse: Warehouse,
    input_folder: str,
    output_folder: str,
    table_name: str,
    *,
    side_output: str = DEFAULT_SIDE_OUTPUT,
    strict: bool = False,
) -> JobReport:
    """Index a folder of text files into the ``side_output`` subfolder of a new output folder."""
    Location(warehouse.spark, output_folder).require_unused()
    lines = read_text_folder(warehouse.spark, input_folder)
    return build_index(
        warehouse, lines, f"{output_folder}/{side_output}", table_name, strict=strict
    )


def build_table(
    warehouse: Warehouse, lines: DataFrame, table_name: str, *, strict: bool = False
) -> JobReport:
    """Create or replace the typed table of averages, without writing an index."""
    table = warehouse.keyed_table(table_name)
    counts, n_quarantined, _ = count_corpus(warehouse, lines, strict=strict)
    return JobReport(table.replace(word_averages(counts)), n_quarantined)


def build_cell_table(
    warehouse: Warehouse, lines: DataFrame, table_name: str, *, strict: bool = False
) -> JobReport:
    """Create or replace the table with one binary cell per word, without writing an index."""
    table = warehouse.keyed_table(table_name, CELL_KEY)
    counts, n_quarantined, _ = count_corpus(warehouse, lines, strict=strict)
    return JobReport(table.replace(encode_cells(word_averages(counts))), n_quarantined)


def build_sharded_index(
    warehouse: Warehouse,
    lines: DataFrame,
    folder: str,
    n_shards: int = DEFAULT_SHARDS,
    *,
    strict: bool = False,
) -> JobReport:
    """Write the index to a new ``folder`` as sorted shards, partitioned by word."""
    Location(warehouse.spark, folder).require_unused()
    counts, n_quarantined, n_books = count_corpus(warehouse, lines, strict=strict)
    chunks = build_posting_chunks(counts, n_books=n_books)
    return JobReport(write_shards(chunks, folder, n_shards), n_quarantined)

"""Indexes stored as typed tables, sorted so that word lookups can skip unrelated data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wordloom.jobs.intake import JobReport, count_corpus
from wordloom.operators.counts import count_words
from wordloom.operators.positions import build_positional_index
from wordloom.operators.postings import (
    DEFAULT_BLOCK_SIZE,
    Dictionaries,
    build_dictionaries,
    number_postings,
    build_posting_blocks,
    build_sparse_matrix,
)
from wordloom.session import default_settings
from wordloom.sources.warehouse import Warehouse

# Position lists use few distinct characters but rarely repeat, so Snappy compresses them poorly.
_ZSTD_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def store_document_index(
    warehouse: Warehouse,
    documents: DataFrame,
    table_name: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> JobReport:
    """Store ``(word, pos, <id_column>, tf)`` postings for any table with one document per row."""
    postings = number_postings(
        count_words(documents, [id_column], text_column), id_column
    )
    table = warehouse.keyed_table(table_name, ("word", id_column))
    return JobReport(table.replace(postings, presorted=True), 0)


def store_posting_blocks(
    warehouse: Warehouse,
    lines: DataFrame,
    table_name: str,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> JobReport:
    """Store the posting lists in blocks of ``block_size`` books to limit record size."""
    counts, n_quarantined, _ = count_corpus(warehouse, lines)
    table = warehouse.keyed_table(table_name, ("word", "block_no"))
    return JobReport(
        table.replace(build_posting_blocks(counts, block_size)), n_quarantined
    )


def store_positional_index(
    warehouse: Warehouse, lines: DataFrame, table_name: str
) -> JobReport:
    """Store the position of every word occurrence in its file."""
    table = warehouse.keyed_table(table_name, ("word", "file_id"))
    with default_settings(lines.sparkSession, _ZSTD_COMPRESSION_CONF):
        return JobReport(table.replace(build_positional_index(lines)), 0)


def store_matrix(warehouse: Warehouse, lines: DataFrame, table_name: str) -> JobReport:
    """Store counts as a sparse matrix, with lookup tables ``<name>_words`` and ``<name>_books``."""
    counts, n_quarantined, _ = count_corpus(warehouse, lines)
    words_table = warehouse.keyed_table(f"{table_name}_words", ("word_id",))
    books_table = warehouse.keyed_table(f"{table_name}_books", ("book_id",))
    dictionaries = build_dictionaries(counts)
    words_table.replace(dictionaries.words, presorted=True)
    books_table.replace(dictionaries.books, presorted=True)
    matrix = build_sparse_matrix(
        counts, Dictionaries(words_table.read(), books_table.read())
    )
    return JobReport(
        warehouse.keyed_table(table_name, ("word_id", "book_id")).replace(matrix),
        n_quarantined,
    )

"""Queries that build word counts, averages and the inverted index formats from text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, col

from wordloom.jobs import build, resumable, typed_indexes
from wordloom.operators import cells, corpus, counts, postings
from wordloom.plans.reuse import materialize_with_metric
from wordloom.queries import inputs
from wordloom.queries.inputs import AVERAGES_TABLE
from wordloom.sources.datasets import read_table, read_text_table
from wordloom.sources.index_files import read_index, read_shards
from wordloom.sources.index_ranges import read_index_chunks
from wordloom.sources.scratch import new_scratch_path
from wordloom.sources.text_folder import read_text_folder, write_files
from wordloom.sources.warehouse import Warehouse


def build_index_and_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job and return its index files and averages table, joined on word."""
    warehouse = Warehouse.scratch(spark)
    build.build_index(
        warehouse,
        inputs.corpus_lines(spark, data_dir),
        warehouse.path("index"),
        AVERAGES_TABLE,
    )
    return _join_index_and_averages(warehouse, warehouse.path("index"))


def rebuild_average_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the keyed table with one binary cell per corpus word and return it as hex."""
    warehouse = inputs.create_warehouse_with_averages(spark, data_dir)
    build.build_cell_table(
        warehouse, inputs.corpus_lines(spark, data_dir), AVERAGES_TABLE
    )
    return cells.hex_encode_cells(warehouse.read(AVERAGES_TABLE))


def index_text_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index files and keyed table from a folder of raw text files on disk."""
    warehouse = Warehouse.scratch(spark)
    build.build_from_folder(
        warehouse,
        _unpack_corpus_files(spark, data_dir),
        warehouse.path("output"),
        AVERAGES_TABLE,
    )
    return _join_index_and_averages(
        warehouse, warehouse.path("output", build.DEFAULT_SIDE_OUTPUT)
    )


def resume_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyed table in two runs: the first half of the batches, then the rest."""
    warehouse = Warehouse.scratch(spark)
    lines = inputs.corpus_lines(spark, data_dir)
    midpoint = len(resumable.list_batch_numbers(lines)) // 2
    resumable.build_by_batch(warehouse, lines, AVERAGES_TABLE, max_deliveries=midpoint)
    resumable.build_by_batch(warehouse, lines, AVERAGES_TABLE)
    return warehouse.read(AVERAGES_TABLE)


def write_sharded_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the index as eight sorted shards and read it back with shard and line numbers."""
    warehouse = Warehouse.scratch(spark)
    build.build_sharded_index(
        warehouse, inputs.corpus_lines(spark, data_dir), warehouse.path("shards")
    )
    return read_shards(spark, warehouse.path("shards"))


def write_index_in_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read the index in chunks, never buffering a full line, and return all postings."""
    warehouse = Warehouse.scratch(spark)
    lines = inputs.corpus_lines(spark, data_dir)
    folder = warehouse.path("index")
    build.build_index(
        warehouse, lines, folder, AVERAGES_TABLE, piece_size=postings.DEFAULT_BLOCK_SIZE
    )
    postings_df = postings.explode_posting_lists(read_index_chunks(spark, folder))
    return postings_df.select(
        "word", (col("n_before") + col("pos")).alias("pos"), "book", "tf"
    )


def scan_text_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line from a folder of text files, along with its file's base name."""
    return read_text_folder(spark, _unpack_corpus_files(spark, data_dir))


def catalog_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse book, author and title from each file name, keeping names that map to no book."""
    return corpus.catalog_books(read_table(spark, data_dir, "corpus_lines"))


def audit_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each file for an invalid name, duplicate, missing or null lines and oversized words."""
    return corpus.audit_files(inputs.corpus_lines(spark, data_dir))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word occurrence, with its book."""
    return corpus.tokenize(inputs.read_book_lines(spark, data_dir))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences per word and book, which is the flattened form of the index."""
    return inputs.compute_book_counts(spark, data_dir)


def average_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's average count across the books that contain it."""
    return counts.word_averages(inputs.compute_book_counts(spark, data_dir))


def word_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lexicon: each word's total count, book count, average and share of all books."""
    return counts.build_lexicon(inputs.compute_book_counts(spark, data_dir))


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every posting in the corpus with its position in the word's posting list."""
    return postings.number_postings(inputs.compute_book_counts(spark, data_dir))


def annotated_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format one self-contained index entry per word: its average followed by its postings."""
    return postings.format_annotated_entries(
        postings.build_posting_lists(inputs.materialize_book_counts(spark, data_dir))
    )


def postings_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return formatted postings and averages for the document table, with each source as a book."""
    source_counts = inputs.compute_source_counts(spark, data_dir)
    counts_df, n_books = materialize_with_metric(
        source_counts, approx_count_distinct("book")
    )
    posting_lists = postings.build_posting_lists(counts_df, n_books=n_books)
    return posting_lists.select("word", "postings_text", "avg_count")


def index_document_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a typed inverted index over a table with one document per row."""
    warehouse = Warehouse.scratch(spark)
    typed_indexes.store_document_index(
        warehouse, read_text_table(spark, data_dir, "documents"), "document_index"
    )
    return warehouse.read("document_index")


def posting_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the posting lists in blocks of 32 books, each with its book range and maximum count."""
    warehouse = Warehouse.scratch(spark)
    typed_indexes.store_posting_blocks(
        warehouse, inputs.corpus_lines(spark, data_dir), "blocks"
    )
    return warehouse.read("blocks")


def positional_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store an index of each word occurrence's position within its file."""
    warehouse = Warehouse.scratch(spark)
    typed_indexes.store_positional_index(
        warehouse, read_table(spark, data_dir, "corpus_lines"), "positions"
    )
    return warehouse.read("positions")


def term_book_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the counts as a sparse term-document matrix, with word and book dictionaries."""
    warehouse = Warehouse.scratch(spark)
    typed_indexes.store_matrix(
        warehouse, inputs.corpus_lines(spark, data_dir), "matrix"
    )
    return warehouse.read("matrix")


def _unpack_corpus_files(spark: SparkSession, data_dir: str) -> str:
    folder = new_scratch_path(spark, "books")
    write_files(read_table(spark, data_dir, "raw_files"), folder)
    return folder


def _join_index_and_averages(warehouse: Warehouse, index_folder: str) -> DataFrame:
    """Full outer join the index and averages, so words missing from either side stay visible."""
    return read_index(warehouse.spark, index_folder).join(
        warehouse.read(AVERAGES_TABLE), "word", "full"
    )

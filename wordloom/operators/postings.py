"""Inverted index representations: posting lists, numbered postings, blocks and a sparse matrix."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, desc, lit, posexplode

from wordloom.functions import formats
from wordloom.functions.doubles import double_to_text
from wordloom.operators.counts import with_average, compute_word_totals
from wordloom.operators.screening import ValidationResult, validate_rows
from wordloom.plans.joins import attach
from wordloom.plans.lists import CHUNK_SIZE, concat_ordered, chunk_index
from wordloom.plans.ranking import add_row_numbers_by_range, add_row_numbers

DEFAULT_BLOCK_SIZE = 32


class Dictionaries(NamedTuple):
    """Lookup tables ``(word, word_id)`` and ``(book, book_id)`` with contiguous zero-based IDs."""

    words: DataFrame
    books: DataFrame


def build_posting_chunks(
    counts: DataFrame, chunk_size: int = CHUNK_SIZE, n_books: int | None = None
) -> DataFrame:
    """Build each word's posting list in chunks of bounded size.

    Returns ``(word, piece, postings_text, total, n_books)``. Books are split into consecutive
    ranges of ``chunk_size``, and the postings in each range are sorted and formatted independently.
    A word has at most one posting per book, so the ``piece`` column is omitted when all books fit
    in one chunk. ``counts`` is scanned more than once; pass an estimate of ``n_books`` to skip the
    scan that counts the books.
    """
    if chunk_size < 1:
        raise ValueError("piece_size must be at least 1")
    books = counts.select("book").distinct()
    if (books.count() if n_books is None else n_books) <= chunk_size:
        # Range partitioning before the aggregation avoids another shuffle when sorting the output.
        return (
            counts.repartitionByRange("word")
            .groupBy("word")
            .agg(*_posting_list_aggregates())
        )
    book_chunks = add_row_numbers(books, "pos", ["book"]).withColumn(
        "piece", chunk_index("pos", chunk_size)
    )
    return (
        attach(counts, book_chunks, "book")
        .groupBy("word", "piece")
        .agg(*_posting_list_aggregates())
    )


def build_posting_lists(
    counts: DataFrame, chunk_size: int = CHUNK_SIZE, n_books: int | None = None
) -> DataFrame:
    """Return ``(word, postings_text, total, n_books, avg_count)`` with postings sorted by book.

    Concatenates each word's chunks from :func:`build_posting_chunks` into a single value. File
    output is written directly from the chunks instead.
    """
    posting_lists = build_posting_chunks(counts, chunk_size, n_books)
    if "piece" in posting_lists.columns:
        posting_lists = posting_lists.groupBy("word").agg(
            concat_ordered(col("postings_text"), col("piece")).alias("postings_text"),
            F.sum("total").alias("total"),
            F.sum("n_books").alias("n_books"),
        )
    return with_average(posting_lists)


def format_annotated_entries(posting_lists: DataFrame) -> DataFrame:
    """Format :func:`build_posting_lists` output as ``(word, entry)``, e.g. ``1.5, a:1; b:2; ``."""
    entry = concat(double_to_text(col("avg_count")), lit(", "), "postings_text")
    return posting_lists.select("word", entry.alias("entry"))


def number_postings(counts: DataFrame, document_col: str = "book") -> DataFrame:
    """Return ``(word, pos, <document_col>, tf)``, with ``pos`` the zero-based posting list index."""
    numbered = add_row_numbers_by_range(counts, "pos", [document_col], "word")
    return numbered.select("word", "pos", document_col, "tf")


def build_posting_blocks(
    counts: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Split posting lists into blocks of ``block_size`` books, with book range and maximum ``tf``."""
    if block_size < 1:
        raise ValueError("block_size must be at least 1")
    block_no = chunk_index("pos", block_size).cast("int").alias("block_no")
    postings = number_postings(counts).select("word", block_no, "book", "tf")
    # Range partitioning before the aggregation avoids another shuffle when sorting the output.
    return (
        postings.repartitionByRange("word", "block_no")
        .groupBy("word", "block_no")
        .agg(
            F.min("book").alias("first_book"),
            F.max("book").alias("last_book"),
            count("*").cast("int").alias("n_books"),
            F.max("tf").alias("max_tf"),
            _concat_postings(),
        )
    )


def build_dictionaries(counts: DataFrame) -> Dictionaries:
    """Assign IDs to words by descending frequency and to books by name."""
    word_totals = compute_word_totals(counts).select("word", "total")
    return Dictionaries(
        add_row_numbers(word_totals, "word_id", [desc("total"), "word"]).drop("total"),
        add_row_numbers(counts.select("book").distinct(), "book_id", ["book"]),
    )


def build_sparse_matrix(counts: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Return the counts as a sparse matrix in coordinate format, ``(word_id, book_id, tf)``."""
    encoded = attach(
        attach(counts, dictionaries.words, "word"), dictionaries.books, "book"
    )
    return encoded.select("word_id", "book_id", "tf")


def validate_index_lines(lines: DataFrame) -> ValidationResult:
    """Reject the entire ``raw_line`` unless it consists of a word, a tab and well-formed postings.

    If long lines were read in chunks, chunks flagged as ``in_damaged_line`` are also rejected.
    """
    line = col("raw_line")
    is_flagged = (
        col("in_damaged_line") if "in_damaged_line" in lines.columns else lit(False)
    )
    rejection_rules = {
        "empty line": line.isNull() | (line == ""),
        "damaged line": is_flagged | ~formats.is_index_line(line),
    }
    return ValidationResult(
        *(df.drop("in_damaged_line") for df in validate_rows(lines, rejection_rules))
    )


def parse_postings(valid_lines: DataFrame) -> DataFrame:
    """Parse each valid ``raw_line`` into one ``(pos, word, book, tf)`` row per posting, as written."""
    passthrough_cols = [name for name in valid_lines.columns if name != "raw_line"]
    posting_lists = valid_lines.select(
        *passthrough_cols,
        formats.extract_line_word("raw_line").alias("word"),
        formats.extract_line_value("raw_line").alias("postings_text"),
    )
    return explode_posting_lists(posting_lists)


def explode_posting_lists(posting_lists: DataFrame) -> DataFrame:
    """Explode ``(word, postings_text)`` into one ``(pos, word, book, tf)`` row per posting."""
    passthrough_cols = [
        name for name in posting_lists.columns if name not in ("word", "postings_text")
    ]
    exploded = posexplode(formats.split_postings("postings_text")).alias(
        "pos", "posting"
    )
    postings = posting_lists.select(*passthrough_cols, "word", exploded)
    return postings.select(
        *passthrough_cols,
        "pos",
        "word",
        formats.extract_posting_book("posting").alias("book"),
        formats.extract_posting_count("posting").alias("tf"),
    )


def _concat_postings() -> Column:
    posting = formats.format_posting(col("book"), col("tf"))
    return concat_ordered(posting, col("book")).alias("postings_text")


def _posting_list_aggregates() -> list[Column]:
    return [_concat_postings(), F.sum("tf").alias("total"), count("*").alias("n_books")]

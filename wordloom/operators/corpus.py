"""Book metadata extraction, tokenization and data quality checks for input lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    octet_length,
    posexplode_outer,
    size,
    when,
)

from wordloom.functions.names import (
    extract_author,
    extract_book,
    is_book_file_name,
    extract_title,
)
from wordloom.functions.text import words
from wordloom.operators.screening import ValidationResult, validate_rows
from wordloom.plans.lists import chunk_index
from wordloom.plans.partitions import repartition_if_large_row_groups

# Deduplication key: rows that match on these columns are duplicates of the same line.
LINE_KEY = ("file_id", "line_no")

NO_BOOK_REASON = "file name gives no book"

# Maximum word size supported by data stores that use a 16-bit length field.
MAX_WORD_BYTES = 65_535

_LINES_PER_CHUNK = 2048


def repartition_for_counting(lines: DataFrame) -> DataFrame:
    """Repartition ``lines`` if needed so no task holds the counts of an entire large row group.

    Partitioning by chunks of consecutive lines keeps partial aggregation effective while still
    spreading a long file across tasks. Without the line key columns, lines are partitioned by text.
    """
    if not set(LINE_KEY) <= set(lines.columns):
        return repartition_if_large_row_groups(lines, "text")
    return repartition_if_large_row_groups(
        lines, "file_id", chunk_index("line_no", _LINES_PER_CHUNK)
    )


def with_book(lines: DataFrame) -> DataFrame:
    """Keep the lines whose file name identifies a book, and add the ``book`` column."""
    return lines.filter(is_book_file_name("file_name")).withColumn(
        "book", extract_book("file_name")
    )


def validate_file_names(lines: DataFrame) -> ValidationResult:
    """Reject rows whose file name does not identify a book."""
    return validate_rows(lines, {NO_BOOK_REASON: ~is_book_file_name("file_name")})


def tokenize(
    df: DataFrame, keep_cols: Sequence[str] = ("book",), text_col: str = "text"
) -> DataFrame:
    """Return one row per token, with ``keep_cols`` followed by ``word``."""
    return df.select(*keep_cols, explode(words(text_col)).alias("word"))


def tokenize_with_context(df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Like :func:`tokenize`, but add the row's token array ``line`` and the token index ``pos``.

    Derive any columns you need from ``line`` and drop it before the next shuffle, which would
    otherwise copy the array once per token.
    """
    tokenized = df.select(*keep_cols, words("text").alias("line"))
    # With a non-outer explode, Spark would infer a filter on the array and tokenize the text twice.
    tokens = tokenized.select("*", posexplode_outer("line").alias("pos", "word"))
    return tokens.filter(col("pos").isNotNull())


def tokenize_with_next_word(df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Like :func:`tokenize`, but add ``pos`` and ``next_word`` (null for a row's last token)."""
    next_word = get("line", col("pos") + 1).alias("next_word")
    return tokenize_with_context(df, keep_cols).select(
        *keep_cols, "pos", "word", next_word
    )


def catalog_books(lines: DataFrame) -> DataFrame:
    """Return the book, author, title, file count and row count for each file name.

    The book metadata is null if the file name does not identify a book.
    """
    file_stats = lines.groupBy("file_name").agg(
        count_distinct("file_id").alias("n_files"), count("*").alias("n_rows")
    )
    return file_stats.select(
        "file_name",
        extract_book("file_name").alias("book"),
        extract_author(extract_book("file_name")).alias("author"),
        extract_title("file_name").alias("title"),
        "n_files",
        "n_rows",
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Compute data quality metrics for each input file.

    Reports file name validity and counts of distinct, duplicate, missing and null lines, tokens and
    oversized tokens. Each line is reduced to three metrics before deduplication, so no text is
    shuffled.
    """
    oversized = F.filter(
        words("text"), lambda word: octet_length(word) > MAX_WORD_BYTES
    )
    n_oversize = when(octet_length("text") > MAX_WORD_BYTES, size(oversized)).otherwise(
        0
    )
    distinct_lines = lines.groupBy("file_name", *LINE_KEY).agg(
        count("*").alias("n_copies"),
        bool_or(col("text").isNull()).alias("is_null"),
        F.max(size(words("text"))).alias("n_tokens"),
        F.max(n_oversize).alias("n_oversize"),
    )
    return distinct_lines.groupBy("file_id", "file_name").agg(
        is_book_file_name("file_name").alias("name_ok"),
        count("*").alias("n_lines"),
        (F.sum("n_copies") - count("*")).alias("n_resent"),
        (F.max("line_no") - F.min("line_no") - count("*") + 1).alias("n_missing"),
        count_if("is_null").alias("n_null"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_oversize").alias("n_oversize"),
    )

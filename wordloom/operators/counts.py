"""Word counts per book and the per-word statistics derived from them.

Every aggregation here uses map-side partial aggregation. For a frequent word, each task therefore
shuffles one row per book while counting, and a single row in later aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode_outer,
    lit,
    ln,
    monotonically_increasing_id,
    struct,
    when,
)

from wordloom.functions.names import extract_book, is_book_file_name
from wordloom.functions.text import words
from wordloom.operators.corpus import LINE_KEY, NO_BOOK_REASON, tokenize
from wordloom.operators.screening import ValidationResult, validate_rows
from wordloom.plans.joins import attach, join_skewed_words, global_aggregate
from wordloom.plans.reuse import shared


def count_words(
    df: DataFrame, by: Sequence[str] = ("book",), text_col: str = "text"
) -> DataFrame:
    """Return ``(word, *by, tf)``, the frequency of each word in ``text_col`` per group."""
    return tokenize(df, by, text_col).groupBy("word", *by).agg(count("*").alias("tf"))


def tally(lines: DataFrame, by: Sequence[str] = ("book",)) -> DataFrame:
    """Count words and capture rows with an invalid book file name in a single pass.

    Each rejected row gets its own grouping key, with the empty string as a sentinel word. Only its
    file name, text and line key are retained, so no other columns are read. Materialize the result,
    then split it with :func:`split_counts_and_rejects`.
    """
    is_valid = is_book_file_name("file_name")
    reject_cols = [
        name for name in lines.columns if name in (*LINE_KEY, "file_name", "text")
    ]
    tokenized = lines.withColumns(
        {
            "book": extract_book("file_name"),
            "rejected": when(~is_valid, struct(*reject_cols)),
            "words": when(is_valid, words("text")).otherwise(array(lit(""))),
        }
    )
    tokens = tokenized.select(*by, "rejected", explode_outer("words").alias("word"))
    return tokens.groupBy("word", *by, "rejected").agg(count("*").alias("tf"))


def split_counts_and_rejects(counts_with_rejects: DataFrame) -> ValidationResult:
    """Split :func:`tally` output into counts and deduplicated rejected rows with ``n_copies``."""
    return ValidationResult(
        counts_with_rejects.filter(col("word") != "").drop("rejected"),
        counts_with_rejects.filter(col("word") == "").select(
            "rejected.*",
            col("tf").alias("n_copies"),
            lit(NO_BOOK_REASON).alias("reason"),
        ),
    )


def validate_counts(counts: DataFrame) -> ValidationResult:
    """Reject externally supplied counts that have a null field or a non-positive ``tf``."""
    null_checks = {
        f"null {name}": col(name).isNull() for name in ("word", "book", "tf")
    }
    return validate_rows(counts, {**null_checks, "count below 1": col("tf") < 1})


def merge_counts(
    *partial_counts: DataFrame, by: Sequence[str] = ("book",)
) -> DataFrame:
    """Sum partial counts. Averages cannot be merged; derive them from the merged counts."""
    combined = reduce(DataFrame.unionByName, partial_counts)
    return combined.groupBy("word", *by).agg(F.sum("tf").alias("tf"))


def compute_word_totals(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each word's total count, book frequency and average count per containing book.

    Returns ``(*by, word, total, n_books, avg_count)``.
    """
    totals = counts.groupBy(*by, "word").agg(
        F.sum("tf").alias("total"), count("*").alias("n_books")
    )
    return with_average(totals)


def with_average(totals: DataFrame) -> DataFrame:
    """Add ``avg_count``, computed in a single division of the exact ``total`` by ``n_books``."""
    return totals.withColumn("avg_count", col("total") / col("n_books"))


def word_averages(counts: DataFrame) -> DataFrame:
    """Return ``(word, avg_count)``, each word's average count over the books that contain it."""
    return compute_word_totals(counts).select("word", "avg_count")


def compute_book_frequencies(counts: DataFrame) -> DataFrame:
    """Return ``(word, n_books)``, the number of books that contain each word."""
    return compute_word_totals(counts).select("word", "n_books")


def count_books(counts: DataFrame) -> Column:
    """Return a column expression for the number of books with at least one word."""
    return global_aggregate(counts, count_distinct("book"))


def build_lexicon(counts: DataFrame) -> DataFrame:
    """Return :func:`compute_word_totals` plus ``book_share``, the fraction of books with the word."""
    counts = shared(counts)
    return compute_word_totals(counts).withColumn(
        "book_share", col("n_books") / count_books(counts)
    )


def with_word_averages(counts: DataFrame) -> DataFrame:
    """Add the word's ``avg_count`` to each row of ``counts``."""
    return attach(counts, word_averages(counts), "word")


def with_tf_idf(counts: DataFrame, *, stored: bool = False) -> DataFrame:
    """Add ``n_books`` and the TF-IDF ``weight``, defined as ``tf * ln(total books / n_books)``.

    Words that occur in every book have zero weight and are dropped. Set ``stored`` if ``counts`` is
    materialized: it is then scanned a few more times so that most rows avoid a shuffle. This also
    adds ``word_id``, a surrogate key that is unique per word within this result and cheaper to
    shuffle than the word itself.
    """
    counts = counts if stored else shared(counts)
    idf = ln(count_books(counts) / col("n_books"))
    word_idfs = compute_book_frequencies(counts).withColumn("rarity", idf)
    if stored:
        # The IDs are generated only once, because the join materializes this side before using it.
        idfs_with_ids = word_idfs.withColumn("word_id", monotonically_increasing_id())
        counts_with_idf = join_skewed_words(counts, idfs_with_ids, "word", "n_books")
    else:
        counts_with_idf = attach(counts, word_idfs, "word")
    weighted = counts_with_idf.withColumn("weight", col("tf") * col("rarity"))
    return weighted.filter(col("weight") > 0).drop("rarity")

"""Per-book statistics derived from word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    least,
    lit,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    struct,
    try_divide,
)

from wordloom.functions.text import words
from wordloom.operators.counts import compute_book_frequencies, with_tf_idf
from wordloom.plans.joins import attach
from wordloom.plans.lists import CHUNK_SIZE
from wordloom.plans.partitions import get_shuffle_partitions
from wordloom.plans.ranking import order_by_score, top_k_per_group
from wordloom.plans.reuse import shared


def extract_keywords(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return ``(book, rank, word, tf, score)`` for each book's top ``k`` words by TF-IDF."""
    scored = with_tf_idf(counts).select(
        "book", "word", "tf", col("weight").alias("score")
    )
    top_k = top_k_per_group(scored, ["book"], order_by_score("word"), k)
    return top_k.select("book", "rank", "word", "tf", "score")


def build_vocabulary_profiles(book_lines: DataFrame) -> DataFrame:
    """Compute token, vocabulary, hapax and exclusive word counts, top word and type-token ratio per book.

    A line without words yields a null word with count 0, so books with no words stay in the output.
    """
    tokens = book_lines.select("book", explode_outer(words("text")).alias("word"))
    counts = shared(tokens.groupBy("word", "book").agg(count("word").alias("tf")))
    top_word_sort_key = struct((-col("tf")).alias("fewer"), "word")
    profiles = (
        attach(counts, compute_book_frequencies(counts), "word")
        .groupBy("book")
        .agg(
            F.sum("tf").alias("n_tokens"),
            count("word").alias("n_words"),
            count_if(col("tf") == 1).alias("n_once"),
            count_if(col("n_books") == 1).alias("n_exclusive"),
            F.min(top_word_sort_key)["word"].alias("top_word"),
        )
    )
    return profiles.withColumn("type_token_ratio", try_divide("n_words", "n_tokens"))


def fit_zipf(counts: DataFrame, piece_size: int = CHUNK_SIZE) -> DataFrame:
    """Regress ``ln(tf)`` on ``ln(rank)`` and return ``(book, n_words, slope, intercept, r_squared)``.

    Tied words take consecutive ranks, so ranks are derived from each book's count histogram
    without sorting its vocabulary. A book with ``n`` tokens has fewer than ``sqrt(2n)`` distinct
    counts. Books whose words all have the same count are omitted.
    """
    tf_desc_window = Window.partitionBy("book").orderBy(desc("tf"))
    histogram = (
        counts.groupBy("book", "tf")
        .agg(count("*").alias("n_tied"))
        .withColumn("last", F.sum("n_tied").over(tf_desc_window))
    )
    first_rank = col("first")
    last_rank = col("last")
    chunks = histogram.withColumn(
        "first",
        explode(sequence(last_rank - col("n_tied") + 1, last_rank, lit(piece_size))),
    )
    # These few rows explode into many, so set the partition count to prevent size-based coalescing.
    points = chunks.repartition(get_shuffle_partitions(counts), "book", "first").select(
        "book",
        "tf",
        explode(
            sequence(first_rank, least(last_rank, first_rank + piece_size - 1))
        ).alias("rank"),
    )
    y, x = ln("tf"), ln("rank")
    fits = points.groupBy("book").agg(
        count("*").alias("n_words"),
        regr_slope(y, x).alias("slope"),
        regr_intercept(y, x).alias("intercept"),
        regr_r2(y, x).alias("r_squared"),
        (F.min("tf") < F.max("tf")).alias("varies"),
    )
    return fits.filter("varies").drop("varies")

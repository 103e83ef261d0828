"""Vocabulary-level statistics and the distribution of each word across books."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, sqrt, when

from wordloom.operators.corpus import with_book
from wordloom.operators.counts import count_words, merge_counts, compute_word_totals
from wordloom.plans.joins import global_aggregate
from wordloom.plans.ranking import running_totals, top_k_per_group
from wordloom.plans.reuse import materialize, shared


def get_top_books(counts: DataFrame, k: int = 3) -> DataFrame:
    """Return ``(word, rank, book, tf, share)`` for each word's top ``k`` books by term frequency."""
    counts = shared(counts)
    top_books = top_k_per_group(counts, ["word"], [desc("tf"), "book"], k)
    share = (col("tf") / col("total")).alias("share")
    return top_books.join(compute_word_totals(counts), "word").select(
        "word", "rank", "book", "tf", share
    )


def compute_dispersion(counts: DataFrame) -> DataFrame:
    """Compute the mean, exact median, standard deviation and maximum of each word's book counts.

    All are derived from the word's histogram of counts, which has fewer than ``sqrt(2n)`` rows for
    a word with ``n`` occurrences, regardless of how many books contain it.
    """
    word_window = Window.partitionBy("word")
    tf = col("tf")
    n = col("n")
    n_books = col("n_books")
    total = col("total")
    histogram = (
        counts.groupBy("word", "tf")
        .agg(count("*").alias("n"))
        .withColumns(
            {
                "n_up_to": F.sum(n).over(word_window.orderBy("tf")),
                "n_books": F.sum(n).over(word_window),
                "total": F.sum(n * tf).over(word_window),
            }
        )
    )
    lower_median = F.min(when(2 * col("n_up_to") >= n_books, tf))
    upper_median = F.min(when(2 * col("n_up_to") > n_books, tf))
    return (
        histogram.groupBy("word", "n_books", "total")
        .agg(
            (total / n_books).alias("avg_count"),
            ((lower_median + upper_median) / 2).alias("median_tf"),
            sqrt(F.sum(n * (tf - total / n_books) ** 2) / n_books).alias("stddev_tf"),
            F.max(tf).alias("max_tf"),
            (F.max(tf) / total).alias("top_share"),
        )
        .drop("total")
    )


def coverage(lines: DataFrame) -> DataFrame:
    """Return ``(word, total, rank, running_total, coverage)``, ranked by descending frequency."""
    totals = materialize(count_words(lines, by=[]).withColumnRenamed("tf", "total"))
    ranked = running_totals(
        totals, {"rank": lit(1), "running_total": col("total")}, [desc("total"), "word"]
    )
    return ranked.withColumn(
        "coverage", col("running_total") / global_aggregate(totals, F.sum("total"))
    )


def compute_vocabulary_growth(lines: DataFrame) -> DataFrame:
    """Count tokens, words, new words, new postings and the cumulative vocabulary size per batch."""
    counts = shared(count_words(with_book(lines), ["book", "batch_no"]))
    batch_words = shared(merge_counts(counts, by=["batch_no"]))

    def count_new_keys(
        df: DataFrame, key_cols: list[str], output_col: str
    ) -> DataFrame:
        first_seen = df.groupBy(*key_cols).agg(F.min("batch_no").alias("batch_no"))
        return first_seen.groupBy("batch_no").agg(count("*").alias(output_col))

    batch_sizes = batch_words.groupBy("batch_no").agg(
        F.sum("tf").alias("n_tokens"), count("*").alias("n_words")
    )
    batches = (
        lines.select("batch_no")
        .distinct()
        .join(batch_sizes, "batch_no", "left")
        .join(count_new_keys(batch_words, ["word"], "n_new_words"), "batch_no", "left")
        .join(
            count_new_keys(counts, ["word", "book"], "n_new_postings"),
            "batch_no",
            "left",
        )
        .fillna(0)
    )
    return running_totals(
        batches, {"vocabulary_size": col("n_new_words")}, ["batch_no"]
    )

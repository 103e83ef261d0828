"""Per-author statistics derived from word counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, ln, when, zeroifnull

from wordloom.functions.names import extract_author
from wordloom.operators.counts import merge_counts, compute_word_totals
from wordloom.operators.reports import DEFAULT_TOP_K, order_by_average
from wordloom.plans.joins import attach, global_aggregate
from wordloom.plans.ranking import order_by_score, top_k_per_group
from wordloom.plans.reuse import shared


def with_author(counts: DataFrame) -> DataFrame:
    """Add an ``author`` column, which is an empty string if the book's author is unknown."""
    return counts.withColumn("author", extract_author("book"))


def has_author() -> Column:
    """Return a predicate that matches rows with a known author."""
    return col("author") != ""


def rollup_counts(counts: DataFrame) -> DataFrame:
    """Return ``(level, name, author, n_books, n_tokens, n_words)`` per book, per author and overall.

    Distinct word counts are not additive, so each level merges the counts of the level below and
    counts the resulting rows.
    """
    by_book = shared(counts)
    by_author = shared(merge_counts(with_author(by_book), by=["author"]))
    size_aggs = [zeroifnull(F.sum("tf")).alias("n_tokens"), count("*").alias("n_words")]

    books = shared(with_author(by_book.groupBy("book").agg(*size_aggs)))
    books_per_author = books.groupBy("author").agg(count("*").alias("n_books"))
    authors = (
        by_author.groupBy("author").agg(*size_aggs).join(books_per_author, "author")
    )
    corpus = merge_counts(by_author, by=[]).agg(*size_aggs)
    total_books = global_aggregate(books, count("*"))

    books = books.withColumns(
        {"level": lit("book"), "name": col("book"), "n_books": lit(1)}
    )
    authors = authors.withColumns({"level": lit("author"), "name": col("author")})
    corpus = corpus.withColumns(
        {"level": lit("corpus"), "name": lit(""), "n_books": total_books}
    )
    return (
        books.unionByName(authors, allowMissingColumns=True)
        .unionByName(corpus, allowMissingColumns=True)
        .select("level", "name", "author", "n_books", "n_tokens", "n_words")
    )


def top_words(counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return ``(author, rank, word, n_books, avg_count)`` for each author's top ``k`` words."""
    totals = compute_word_totals(with_author(counts).filter(has_author()), ["author"])
    top_k = top_k_per_group(totals, ["author"], order_by_average(), k)
    return top_k.select("author", "rank", "word", "n_books", "avg_count")


def find_signature_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """Return ``(author, rank, word, score)`` for each author's ``k`` most overrepresented words.

    The score is the log-likelihood ratio of the author's books against all others, including those
    with no known author (Rayson and Garside, "Comparing Corpora using Frequency Profiling", 2000).
    """
    by_author = shared(merge_counts(with_author(counts), by=["author"]))
    word_totals = by_author.groupBy("word").agg(F.sum("tf").alias("total"))
    author_sizes = shared(by_author.groupBy("author").agg(F.sum("tf").alias("size")))
    usage = attach(
        attach(by_author.filter(has_author()), author_sizes, "author"),
        word_totals,
        "word",
    )
    usage = usage.withColumn(
        "corpus_size", global_aggregate(author_sizes, F.sum("size"))
    )

    author_tf = col("tf")
    author_size = col("size")
    other_tf = col("total") - author_tf
    other_size = col("corpus_size") - author_size
    corpus_rate = col("total") / col("corpus_size")

    def log_likelihood_term(observed: Column, size: Column) -> Column:
        return when(
            observed > 0, observed * ln(observed / (size * corpus_rate))
        ).otherwise(0.0)

    # These products overflow 64 bits on a large corpus, and doubles cannot separate near-equal rates.
    is_overrepresented = (
        author_tf.cast("decimal(19, 0)") * other_size
        > other_tf.cast("decimal(19, 0)") * author_size
    )
    score = 2 * (
        log_likelihood_term(author_tf, author_size)
        + log_likelihood_term(other_tf, other_size)
    )
    scored = usage.filter(is_overrepresented).select(
        "author", "word", score.alias("score")
    )
    top_k = top_k_per_group(scored, ["author"], order_by_score("word"), k)
    return top_k.select("author", "rank", "word", "score")

"""Feature selection by document frequency and TF-IDF vectorization of books."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ln, sqrt

from wordloom.operators.counts import compute_book_frequencies
from wordloom.plans.joins import attach, join_size_aware
from wordloom.plans.reuse import materialize, materialize_with_count

# A word is a feature if it appears in at least 1/N of the books. This caps the number of features
# at N times the average book's vocabulary, regardless of corpus size.
MIN_DOC_FREQUENCY_DIVISOR = 10


@dataclass(frozen=True)
class FeatureSpace:
    """Corpus ``books`` and ``features`` ``(word, n_books, rarity)``, where ``rarity`` is the IDF."""

    books: DataFrame
    features: DataFrame
    n_books: int

    def unit_entries(self, counts: DataFrame) -> DataFrame:
        """Return the positive TF-IDF entries as ``(book, word, value)``, L2-normalized per book."""
        entries = attach(counts, self.features, "word", "inner").filter(
            col("rarity") > 0
        )
        return build_unit_vectors(entries, col("tf") * col("rarity"))


def build_unit_vectors(entries: DataFrame, weight: Column) -> DataFrame:
    """Return ``(book, word, value)``, where ``value`` is ``weight`` L2-normalized per book."""
    norms = entries.groupBy("book").agg(sqrt(F.sum(weight * weight)).alias("length"))
    value = (weight / col("length")).alias("value")
    return join_size_aware(entries, norms, "book").select("book", "word", value)


def select_feature_words(
    counts: DataFrame,
    n_books: int,
    min_doc_freq_divisor: int = MIN_DOC_FREQUENCY_DIVISOR,
) -> DataFrame:
    """Return ``(word, n_books)`` for words that meet the minimum document frequency."""
    return compute_book_frequencies(counts).filter(
        col("n_books") * min_doc_freq_divisor >= n_books
    )


def build_feature_space(
    counts: DataFrame, min_doc_freq_divisor: int = MIN_DOC_FREQUENCY_DIVISOR
) -> FeatureSpace:
    """Select the features and compute their IDF. ``counts`` is scanned more than once."""
    books, n_books = materialize_with_count(counts.select("book").distinct())
    words = select_feature_words(counts, n_books, min_doc_freq_divisor)
    features = materialize(words.withColumn("rarity", ln(n_books / col("n_books"))))
    return FeatureSpace(books, features, n_books)

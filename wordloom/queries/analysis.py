"""Exact analyses of the books, their authors and their vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.operators import authors, books, graphs, phrases, similarity, vocabulary
from wordloom.queries import inputs


def top_books_per_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's top three books by count, with their share of its occurrences."""
    return vocabulary.get_top_books(inputs.compute_book_counts(spark, data_dir))


def word_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly each word's occurrences are distributed across its books."""
    return vocabulary.compute_dispersion(inputs.compute_book_counts(spark, data_dir))


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency, with the cumulative corpus coverage at each rank."""
    return vocabulary.coverage(inputs.corpus_lines(spark, data_dir))


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vocabulary and index growth per ingestion batch."""
    return vocabulary.compute_vocabulary_growth(inputs.corpus_lines(spark, data_dir))


def book_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's top ten keywords by TF-IDF."""
    return books.extract_keywords(inputs.compute_book_counts(spark, data_dir))


def book_vocabulary_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's length, vocabulary size and lexical richness."""
    return books.build_vocabulary_profiles(inputs.read_book_lines(spark, data_dir))


def fit_zipf_law(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to each book's word frequencies; a poor fit suggests bad segmentation."""
    return books.fit_zipf(inputs.compute_book_counts(spark, data_dir))


def similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all book pairs whose weighted word counts have a cosine similarity of at least 0.2."""
    return similarity.similar_books(inputs.compute_book_counts(spark, data_dir))


def book_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group books into series: connected components of books linked by shared rare names."""
    return graphs.find_book_families(inputs.materialize_book_counts(spark, data_dir))


def author_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up corpus size and exact vocabulary size per book, per author and overall."""
    return authors.rollup_counts(inputs.compute_book_counts(spark, data_dir))


def author_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's top 100 words by average count across that author's books."""
    return authors.top_words(inputs.compute_book_counts(spark, data_dir))


def author_signature_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each author's 20 most overrepresented words relative to the rest of the corpus."""
    return authors.find_signature_words(inputs.compute_book_counts(spark, data_dir))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring bigrams, scored by how much more often they occur than expected by chance."""
    return phrases.collocations(inputs.corpus_lines(spark, data_dir))


def top_word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line-level co-occurrences for each pair of words in the top-words report."""
    return phrases.build_cooccurrence_network(inputs.read_book_lines(spark, data_dir))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, book count and average of each 2- to 6-gram in at least five books."""
    return phrases.find_frequent_phrases(inputs.read_book_lines(spark, data_dir))


def rank_words_by_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's PageRank in the directed graph of consecutive words."""
    return graphs.link_ranks(inputs.corpus_lines(spark, data_dir))

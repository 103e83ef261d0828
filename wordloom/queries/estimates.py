"""Approximate queries backed by bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.operators import sketches
from wordloom.queries import inputs
from wordloom.sources.datasets import read_table
from wordloom.sources.warehouse import Warehouse


def approx_word_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each word's average count per book without aggregating by word and book."""
    return sketches.estimate_averages(inputs.read_book_lines(spark, data_dir))


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vocabulary size per batch and per range of batches, using only stored sketches."""
    table = Warehouse.scratch(spark).keyed_table("vocabulary_sketches", ("batch_no",))
    table.replace(sketches.vocabulary_sketches(inputs.corpus_lines(spark, data_dir)))
    return sketches.estimate_vocabulary_sizes(table.read())


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop-word candidates (words making up 0.1% of the corpus or more) in bounded memory."""
    return sketches.find_frequent_words(inputs.corpus_lines(spark, data_dir))


def approx_average_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the stored averages to help choose a report threshold."""
    return sketches.estimate_average_quantiles(
        read_table(spark, data_dir, "stored_averages")
    )


def approx_book_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate books for each saved search, using only stored Bloom filters."""
    table = Warehouse.scratch(spark).keyed_table(
        "book_filters", ("n_slots", "slot", "book")
    )
    table.replace(sketches.book_filters(inputs.compute_book_counts(spark, data_dir)))
    return sketches.find_candidate_books(
        table.read(), read_table(spark, data_dir, "saved_searches")
    )

"""Client lookups against the keyed table, and saved searches against the books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.jobs.typed_indexes import store_positional_index
from wordloom.operators import lookups, search
from wordloom.queries import inputs
from wordloom.sources.datasets import read_table
from wordloom.sources.warehouse import Warehouse


def lookup_word_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate client requests and look them up in the keyed table in one batch."""
    requests, averages = _read_requests_and_averages(spark, data_dir)
    return lookups.look_up_words(
        requests.select("lookup_id", "word").distinct(), averages
    )


def complete_word_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocomplete each requested prefix with the top five stored words by average count."""
    return lookups.complete_prefixes(*_read_requests_and_averages(spark, data_dir))


def suggest_known_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three stored words at edit distance 1 for each unknown requested word."""
    return lookups.suggest_words(*_read_requests_and_averages(spark, data_dir))


def boolean_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the books with all required terms and no excluded terms for each saved search."""
    return search.find_boolean_matches(
        inputs.compute_book_counts(spark, data_dir),
        _read_saved_searches(spark, data_dir),
    )


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten books by BM25 score for each saved search."""
    return search.rank_by_bm25(
        inputs.compute_book_counts(spark, data_dir),
        _read_saved_searches(spark, data_dir),
    )


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact phrase matches per saved search and book."""
    return search.find_phrase_matches(
        inputs.read_book_lines(spark, data_dir), _read_saved_searches(spark, data_dir)
    )


def proximity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where each saved search's terms occur within ten positions, using the stored index."""
    warehouse = Warehouse.scratch(spark)
    store_positional_index(warehouse, inputs.corpus_lines(spark, data_dir), "positions")
    return search.find_proximity_matches(
        warehouse.read("positions"), _read_saved_searches(spark, data_dir)
    )


def keyword_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every match of a single-term saved search, with five words of context per side."""
    return search.build_concordance(
        inputs.corpus_lines(spark, data_dir), _read_saved_searches(spark, data_dir)
    )


def _read_requests_and_averages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "word_lookups"),
        read_table(spark, data_dir, "stored_averages"),
    )


def _read_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_searches")

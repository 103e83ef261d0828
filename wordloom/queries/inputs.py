"""Input helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordloom.operators.corpus import repartition_for_counting, with_book
from wordloom.operators.counts import count_words
from wordloom.plans.reuse import materialize
from wordloom.sources.datasets import read_table, read_text_table
from wordloom.sources.warehouse import Warehouse

# Name of the keyed table in which queries store word averages.
AVERAGES_TABLE = "word_averages"


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all corpus lines, regardless of file name."""
    return read_text_table(spark, data_dir, "corpus_lines")


def read_book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus lines that belong to a book."""
    return with_book(corpus_lines(spark, data_dir))


def compute_book_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word counts per book lazily, as part of the calling query's plan."""
    return count_words(
        with_book(repartition_for_counting(corpus_lines(spark, data_dir)))
    )


def materialize_book_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize word counts per book for reuse across multiple Spark jobs."""
    return materialize(compute_book_counts(spark, data_dir))


def compute_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word counts for the document table, treating each source as one book."""
    documents = read_text_table(spark, data_dir, "documents")
    return count_words(
        documents.filter(col("source").isNotNull()).withColumnRenamed("source", "book")
    )


def create_warehouse_with_averages(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse and seed its keyed table with the stored averages."""
    warehouse = Warehouse.scratch(spark)
    warehouse.keyed_table(AVERAGES_TABLE).replace(
        read_table(spark, data_dir, "stored_averages")
    )
    return warehouse

"""Streaming queries. Each replays a stored table in micro-batches and returns the final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.naming import make_unique_name
from wordloom.operators.postings import build_posting_lists
from wordloom.plans.reuse import materialize
from wordloom.queries.inputs import AVERAGES_TABLE, create_warehouse_with_averages
from wordloom.sources.datasets import read_table
from wordloom.sources.warehouse import Warehouse
from wordloom.streaming import corpus, tables
from wordloom.streaming.folder import index_new_files
from wordloom.streaming.replay import replay_files, replay_rows


def stream_text_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the inverted index as book files arrive in a watched folder."""
    warehouse = Warehouse.scratch(spark)
    files = read_table(spark, data_dir, "raw_files")
    replay_files(files, lambda folder: index_new_files(warehouse, folder, "counts"))
    return build_posting_lists(materialize(warehouse.read("counts"))).select(
        "word", "postings_text"
    )


def stream_word_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the keyed table of averages as corpus lines arrive."""
    warehouse = Warehouse.scratch(spark)
    source_df = read_table(spark, data_dir, "corpus_lines")
    replay_rows(
        source_df,
        lambda lines: corpus.maintain_averages(warehouse, lines, AVERAGES_TABLE),
    )
    return warehouse.read(AVERAGES_TABLE).drop("last_batch")


def stream_index_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain word counts per book from a stream, deduplicating redelivered lines."""
    warehouse = Warehouse.scratch(spark)
    source_df = read_table(spark, data_dir, "corpus_lines")
    replay_rows(
        source_df,
        lambda lines: corpus.maintain_index(
            warehouse, lines, "counts", resent_lines=True
        ),
    )
    return warehouse.read("counts")


def stream_daily_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each day's top ten words by average count per book, updating for late data."""
    warehouse = Warehouse.scratch(spark)
    source_df = read_table(spark, data_dir, "corpus_lines")
    replay_rows(
        source_df,
        lambda lines: corpus.maintain_daily_top_words(warehouse, lines, "daily_top"),
    )
    return warehouse.read("daily_top")


def stream_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each word's first-seen time and book, and its last-seen time."""
    warehouse = Warehouse.scratch(spark)
    source_df = read_table(spark, data_dir, "corpus_lines")
    replay_rows(
        source_df,
        lambda lines: corpus.maintain_word_register(warehouse, lines, "register"),
    )
    return warehouse.read("register")


def stream_saved_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each match between an incoming line and a saved search."""
    warehouse = Warehouse.scratch(spark)
    source_df = read_table(spark, data_dir, "corpus_lines")
    searches = read_table(spark, data_dir, "saved_searches")
    replay_rows(
        source_df,
        lambda lines: corpus.raise_search_alerts(warehouse, lines, searches, "alerts"),
    )
    return warehouse.read("alerts")


def stream_put_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed puts into the keyed table; late or retried puts never revert newer values."""
    warehouse = create_warehouse_with_averages(spark, data_dir)
    source_df = read_table(spark, data_dir, "average_puts")
    replay_rows(
        source_df, lambda puts: tables.apply_puts(warehouse, puts, AVERAGES_TABLE)
    )
    return warehouse.read(AVERAGES_TABLE)


def stream_load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming export line exactly once and return the load report per source file."""
    warehouse = Warehouse.scratch(spark)
    source_df = read_table(spark, data_dir, "export_lines")
    sql_table = make_unique_name("word_counts")
    replay_rows(
        source_df,
        lambda lines: tables.load_exports(warehouse, lines, sql_table, "report"),
    )
    return warehouse.read("report")


def stream_lookup_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the keyed table's lookup hit rate over 24-hour windows sliding every 6 hours."""
    warehouse = Warehouse.scratch(spark)
    source_df = read_table(spark, data_dir, "word_lookups")
    averages = read_table(spark, data_dir, "stored_averages")
    replay_rows(
        source_df,
        lambda requests: tables.monitor_hit_rates(
            warehouse, requests, averages, "rates"
        ),
    )
    return warehouse.read("rates").drop("last_batch")

"""Tables maintained incrementally from a stream of corpus lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from wordloom.functions.text import words
from wordloom.functions.times import to_utc_date
from wordloom.operators.corpus import LINE_KEY, validate_file_names, with_book
from wordloom.operators.counts import (
    count_words,
    split_counts_and_rejects,
    tally,
    with_average,
)
from wordloom.operators.reports import order_by_average
from wordloom.operators.search import find_boolean_matches
from wordloom.plans.joins import attach, filter_by_keys, materialize_filtered
from wordloom.plans.partitions import write_parquet
from wordloom.plans.ranking import top_k_per_group
from wordloom.plans.reuse import cached, materialize, materialize_with_count
from wordloom.sources.scratch import new_scratch_path, scratch_scope
from wordloom.sources.warehouse import Warehouse, quarantine_table_name
from wordloom.streaming.copies import deduplicate_stream
from wordloom.streaming.sinks import (
    batch_sink,
    is_batch_unwritten,
    quarantine_sink,
    upsert_sink,
    add_stored_sums,
)

_COUNTS_SCHEMA = "word string, book string, tf bigint"


def maintain_index(
    warehouse: Warehouse,
    lines: DataFrame,
    table_name: str,
    *,
    resent_lines: bool = False,
) -> list[DataStreamWriter]:
    """Incrementally update the flat index ``(word, book, tf)``.

    Set ``resent_lines`` if the source may redeliver a line; rows are then deduplicated on
    ``file_id`` and ``line_no``, however far apart they arrive. The state store holds only those
    keys. The word counts, which are far more numerous, are accumulated in the table itself.
    """
    spark = warehouse.spark
    table = warehouse.keyed_table(table_name, ("word", "book"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.create(_COUNTS_SCHEMA)
        with scratch_scope(spark):
            # Reload the counts in the warehouse session, since a stateful stream's has AQE off.
            write_parquet(
                count_words(batch_df), counts_path := new_scratch_path(spark, "counts")
            )
            counts = spark.read.schema(_COUNTS_SCHEMA).parquet(counts_path)
            existing = materialize_filtered(table.read(), counts.select("book"))
            if (
                is_batch_unwritten(warehouse, table_name, batch_id)
                and not existing.isEmpty()
            ):
                joined = counts.join(
                    existing.withColumnRenamed("tf", "stored"), table.key
                )
                sums = joined.select(
                    *table.key, (col("tf") + col("stored")).alias("tf")
                )
                table.upsert(sums, distinct=True)
            table.insert(counts.join(existing, table.key, "left_anti"))

    book_lines = with_book(lines)
    if resent_lines:
        book_lines = deduplicate_stream(
            book_lines.select(*LINE_KEY, "book", "text"), LINE_KEY
        )
    return [
        batch_sink(
            warehouse, book_lines.select("book", "text"), table_name, process_batch
        ),
        quarantine_sink(warehouse, validate_file_names(lines).rejected, table_name),
    ]


def maintain_averages(
    warehouse: Warehouse, lines: DataFrame, table_name: str
) -> list[DataStreamWriter]:
    """Maintain ``(word, total, n_books, avg_count, ...)``, upserting only changed words."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(tally(batch_df)) as raw_counts, scratch_scope(warehouse.spark):
            counts, rejected = split_counts_and_rejects(raw_counts)
            warehouse.quarantine(quarantine_table_name(table_name), rejected, batch_id)
            books = materialize(counts.select("book").distinct())
            _update_totals(warehouse, table_name, counts, books, batch_id)

    return [batch_sink(warehouse, lines, table_name, process_batch)]


def maintain_daily_top_words(
    warehouse: Warehouse, lines: DataFrame, table_name: str, k: int = 10
) -> list[DataStreamWriter]:
    """Maintain the top ``k`` words by average count for each UTC day of ``modified_at``.

    Averages can decrease, so any word may enter the top ``k`` later. Aggregates for all words are
    stored in ``<table_name>_all`` and used to re-rank the days affected by each micro-batch.
    """
    totals_table_name = f"{table_name}_all"
    top_words_table = warehouse.keyed_table(table_name, ("day", "rank"))

    def rank_changed_days(batch_df: DataFrame, batch_id: int) -> None:
        counts = count_words(batch_df, ["day", "book"])
        with cached(counts), scratch_scope(warehouse.spark):
            books = materialize(counts.select("book", "day").distinct())
            _update_totals(warehouse, totals_table_name, counts, books, batch_id)
            daily_totals = filter_by_keys(
                warehouse.read(totals_table_name), books.select("day")
            )
            top_words = top_k_per_group(daily_totals, ["day"], order_by_average(), k)
            ranks = top_words.select(
                "day", "rank", "word", "total", "n_books", "avg_count"
            )
            top_words_table.upsert(ranks, distinct=True)

    dated_lines = with_book(lines).select(
        to_utc_date("modified_at").alias("day"), "book", "text"
    )
    return [batch_sink(warehouse, dated_lines, table_name, rank_changed_days)]


def maintain_word_register(
    warehouse: Warehouse, lines: DataFrame, table_name: str
) -> list[DataStreamWriter]:
    """Maintain ``(word, first_seen_at, first_book, last_seen_at)``, correcting for late data."""
    occurrences = with_book(lines).select(
        "modified_at", "book", explode(array_distinct(words("text"))).alias("word")
    )
    first_last_seen = occurrences.groupBy("word").agg(
        F.min(struct("modified_at", "book")).alias("first"),
        F.max("modified_at").alias("last_seen_at"),
    )
    register = first_last_seen.select(
        "word",
        col("first.modified_at").alias("first_seen_at"),
        col("first.book").alias("first_book"),
        "last_seen_at",
    )
    return [upsert_sink(warehouse, register, table_name)]


def raise_search_alerts(
    warehouse: Warehouse, lines: DataFrame, searches: DataFrame, table_name: str
) -> list[DataStreamWriter]:
    """Append ``(search_id, file_id, line_no, file_name)`` once per line that matches a search."""
    alerts = warehouse.batch_log(table_name)
    line_cols = [*LINE_KEY, "file_name"]

    def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
        matches = find_boolean_matches(
            count_words(batch_df, line_cols), searches, line_cols
        )
        alerts.write(batch_id, matches.drop("hits"))

    deduplicated_lines = deduplicate_stream(lines.select(*line_cols, "text"), LINE_KEY)
    return [batch_sink(warehouse, deduplicated_lines, table_name, append_alerts)]


def _update_totals(
    warehouse: Warehouse,
    table_name: str,
    counts: DataFrame,
    books: DataFrame,
    batch_id: int,
) -> None:
    """Merge batch counts into ``(*group_cols, word, total, n_books, avg_count, last_batch)``.

    A book increments ``n_books`` only in the first batch that contains the (book, word) pair.
    ``<table_name>_books`` records that batch ID, so both writes are idempotent.
    ``books`` holds the distinct ``(book, *group_cols)`` values in ``counts``.
    """
    group_cols = books.drop("book").columns
    totals = warehouse.keyed_table(table_name, [*group_cols, "word"])
    pairs = warehouse.keyed_table(f"{table_name}_books", ["book", *group_cols, "word"])
    key_ddl = counts.select(*totals.key).schema.toNullable().toDDL()
    totals.create(
        f"{key_ddl}, total bigint, n_books bigint, avg_count double, last_batch bigint"
    )
    pairs.create(f"book string, {key_ddl}, first_batch bigint")

    current_batch = lit(batch_id).cast("bigint")
    is_new = coalesce("first_batch", current_batch) >= current_batch
    enriched_counts = _with_first_batch(counts, books, pairs.read())
    increments = enriched_counts.groupBy(*totals.key).agg(
        F.sum("tf").alias("total"), count_if(is_new).alias("n_books")
    )
    existing = filter_by_keys(
        totals.read(),
        books.select(*group_cols) if group_cols else counts.select("word"),
    )
    sums = add_stored_sums(increments, existing, totals.key, batch_id)
    totals.upsert(with_average(sums), distinct=True)
    new_pairs = enriched_counts.filter(col("first_batch").isNull())
    pairs.insert(new_pairs.select(*pairs.key, current_batch.alias("first_batch")))


def _with_first_batch(
    counts: DataFrame, books: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Add ``first_batch`` from the stored ``pairs`` to each count, or null if there is no match.

    The word-level join covers only previously seen ``books`` and is evaluated only once.
    """
    book_key = books.columns
    stored_pairs, n_stored = materialize_with_count(filter_by_keys(pairs, books))
    if not n_stored:
        return counts.withColumn("first_batch", lit(None).cast("bigint"))
    seen_books = materialize(stored_pairs.select(*book_key).distinct())
    matched, unmatched = (
        attach(counts, seen_books, book_key, how) for how in ("left_semi", "left_anti")
    )
    # Force a sort-merge join: pairs compress so well that Spark would broadcast millions of rows.
    joined = materialize(
        matched.join(stored_pairs.hint("merge"), [*book_key, "word"], "left")
    )
    return unmatched.unionByName(joined, allowMissingColumns=True)

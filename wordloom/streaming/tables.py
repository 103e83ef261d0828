"""Streaming jobs that apply puts, load exports and monitor lookups for the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, window
from pyspark.sql.streaming import DataStreamWriter

from wordloom.functions.formats import parse_export_fields, normalize_export_line
from wordloom.operators.changes import validate_puts, get_latest_puts
from wordloom.operators.lookups import look_up_words
from wordloom.operators.reports import DEFAULT_THRESHOLD
from wordloom.sources.batch_log import BatchLog
from wordloom.sources.warehouse import Warehouse
from wordloom.streaming.copies import deduplicate_stream
from wordloom.streaming.sinks import (
    batch_sink,
    quarantine_sink,
    upsert_sink,
    add_stored_sums,
)


def apply_puts(
    warehouse: Warehouse, puts: DataFrame, table_name: str
) -> list[DataStreamWriter]:
    """Upsert each word's latest put into the keyed table, including ``put_id`` and ``put_at``.

    The latest put is kept in streaming state, so a late or retried put cannot overwrite a newer one.
    """
    accepted, rejected = validate_puts(puts)
    return [
        upsert_sink(warehouse, get_latest_puts(accepted), table_name),
        quarantine_sink(warehouse, rejected, table_name),
    ]


def load_exports(
    warehouse: Warehouse,
    lines: DataFrame,
    table_name: str,
    report_name: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> list[DataStreamWriter]:
    """Append export lines to the SQL table exactly once and report load metrics per source file."""
    normalized = lines.select(
        "source_file", normalize_export_line(col("raw_line")).alias("line")
    )
    parsed = normalized.select("*", *parse_export_fields("line"))
    is_nonempty = col("line") != ""
    word = col("word")
    count = col("count")
    report = parsed.groupBy("source_file").agg(
        count_if(is_nonempty).alias("n_loaded"),
        count_if(~is_nonempty).alias("n_skipped"),
        count_if(is_nonempty & (word.isNull() | count.isNull())).alias("n_incomplete"),
        count_if(count > threshold).alias("n_above"),
        F.max(count).alias("max_count"),
    )
    table = warehouse.delimited_table(table_name)
    staging = BatchLog(
        warehouse.spark, warehouse.path("progress", table_name, "staged")
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append_once(batch_df, staging, batch_id)

    return [
        batch_sink(
            warehouse,
            parsed.filter(is_nonempty).select("word", "count"),
            table_name,
            append_batch,
        ),
        upsert_sink(warehouse, report, report_name, ("source_file",)),
    ]


def monitor_hit_rates(
    warehouse: Warehouse,
    requests: DataFrame,
    averages: DataFrame,
    table_name: str,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> list[DataStreamWriter]:
    """Maintain ``(window_start, n_lookups, n_found, hit_rate)`` over sliding windows.

    Windows are aligned to midnight UTC. Each micro-batch is pre-aggregated by window and word
    before the join with ``averages``, so a frequently requested word is looked up once per window.
    """
    table = warehouse.keyed_table(table_name, ("window_start",))
    table.create(
        "window_start timestamp, n_lookups bigint, n_found bigint, hit_rate double,"
        " last_batch bigint"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_start = window("asked_at", window_duration, slide_duration)[
            "start"
        ].alias("window_start")
        request_counts = (
            batch_df.select(window_start, "word")
            .groupBy("window_start", "word")
            .count()
        )
        increments = (
            look_up_words(request_counts, averages)
            .groupBy("window_start")
            .agg(
                F.sum("count").alias("n_lookups"),
                F.sum(when(col("found"), col("count")).otherwise(0)).alias("n_found"),
            )
        )
        sums = add_stored_sums(increments, table.read(), table.key, batch_id)
        table.upsert(sums.withColumn("hit_rate", col("n_found") / col("n_lookups")))

    return [
        batch_sink(
            warehouse,
            deduplicate_stream(requests, ["lookup_id"]),
            table_name,
            process_batch,
        )
    ]

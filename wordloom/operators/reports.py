"""Threshold and top-k reports over any table of word averages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit

from wordloom.plans.ranking import top_k

DEFAULT_THRESHOLD = 300.0
DEFAULT_TOP_K = 100


def order_by_average(value: str = "avg_count") -> list[Column]:
    """Return the sort order for all rankings by average: descending, ties by word, nulls last."""
    return [desc_nulls_last(value), asc_nulls_last("word")]


def above_threshold(
    averages: DataFrame, threshold: float = DEFAULT_THRESHOLD, value: str = "avg_count"
) -> DataFrame:
    """Return the rows whose ``value`` column is strictly greater than ``threshold``."""
    return averages.filter(col(value) > threshold)


def top_words(
    averages: DataFrame, k: int = DEFAULT_TOP_K, value: str = "avg_count"
) -> DataFrame:
    """Return the top ``k`` rows by ``value``, with ``rank``. Each task keeps at most ``k`` rows."""
    return top_k(averages, order_by_average(value), k).select("rank", *averages.columns)


def build_reports(
    table: DataFrame, threshold: float = DEFAULT_THRESHOLD, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Build the ``above_threshold`` and ``top`` reports from a loaded SQL table.

    Returns their union as ``(report, word, count)``.
    """
    threshold_report = above_threshold(table, threshold, "count")
    top_report = top_words(table, k, "count").select(lit("top"), "word", "count")
    return threshold_report.select(
        lit("above_threshold").alias("report"), "word", "count"
    ).union(top_report)


def sort_by_word(df: DataFrame) -> DataFrame:
    """Sort by ``word`` in ascending UTF-8 byte order, as used by all text outputs."""
    return df.orderBy("word")

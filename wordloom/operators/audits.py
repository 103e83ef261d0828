"""Comparisons between results that ought to agree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, max_by, size, when

from wordloom.functions import formats

DEFAULT_TOLERANCE = 1e-6


def index_against_table(
    valid_lines: DataFrame, averages: DataFrame, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """``(word, problem, index_avg, table_avg)`` wherever index lines and keyed table disagree.

    Of a word's lines the one with the highest ``line_id`` counts. Each line is reduced to the
    mean of its counts before anything is shuffled.
    """
    postings = formats.split_postings(formats.line_value("raw_line"))
    entries = valid_lines.select(
        "line_id",
        formats.line_word("raw_line").alias("word"),
        postings.alias("postings"),
    )
    total = aggregate(
        "postings",
        lit(0).cast("bigint"),
        lambda n, posting: n + formats.posting_count(posting),
    )
    means = entries.select("line_id", "word", (total / size("postings")).alias("mean"))
    indexed = means.groupBy("word").agg(max_by("mean", "line_id").alias("index_avg"))

    stored = averages.select("word", col("avg_count").alias("table_avg"))
    problem = (
        when(col("table_avg").isNull(), "missing_in_table")
        .when(col("index_avg").isNull(), "missing_in_index")
        .when(F.abs(col("index_avg") - col("table_avg")) > tolerance, "differs")
    )
    both = indexed.join(stored, "word", "full").filter(problem.isNotNull())
    return both.select("word", problem.alias("problem"), "index_avg", "table_avg")


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(word, change, old_avg, new_avg)``: what turns the averages ``old`` into ``new``."""
    before = old.select("word", col("avg_count").alias("old_avg"))
    after = new.select("word", col("avg_count").alias("new_avg"))
    change = (
        when(col("old_avg").isNull(), "added")
        .when(col("new_avg").isNull(), "removed")
        .when(col("old_avg") != col("new_avg"), "changed")
    )
    both = before.join(after, "word", "full").filter(change.isNotNull())
    return both.select("word", change.alias("change"), "old_avg", "new_avg")

"""Exact, prefix and fuzzy lookups of client requests against the word averages table.

All three use equi-joins, so a request is never compared with a non-matching word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    length,
    lit,
    reverse,
    sequence,
)

from wordloom.functions.prefixes import prefix_blocks, prefix_key, text_key
from wordloom.operators.reports import order_by_average
from wordloom.plans.joins import attach
from wordloom.plans.ranking import add_row_numbers, top_k_per_group


def look_up_words(requests: DataFrame, averages: DataFrame) -> DataFrame:
    """Add ``found`` and ``avg_count`` to each request using an exact match on ``word``."""
    lookup = averages.select("word", lit(True).alias("found"), "avg_count")
    results = requests.join(lookup, "word", "left").fillna({"found": False})
    return results.select(*requests.columns, "found", "avg_count")


def complete_prefixes(
    requests: DataFrame, averages: DataFrame, k: int = 5
) -> DataFrame:
    """Return ``(prefix, rank, word, avg_count, n_matches)`` for each prefix's top ``k`` words."""
    queries = _get_distinct_requests(requests)
    ranked_words = _rank_words(averages)
    prefixes = _explode_prefix_lengths(ranked_words, "word").select(
        "place", _get_prefix_key().alias("key")
    )
    matches = attach(prefixes, queries, "key", "left_semi")
    match_counts = matches.groupBy("key").agg(count("*").alias("n_matches"))
    top_matches = (
        top_k_per_group(matches, ["key"], ["place"], k)
        .join(match_counts, "key")
        .join(queries, "key")
    )
    return attach(top_matches, ranked_words, "place").select(
        col("typed").alias("prefix"), "rank", "word", "avg_count", "n_matches"
    )


def suggest_words(requests: DataFrame, averages: DataFrame, k: int = 3) -> DataFrame:
    """Suggest the top ``k`` words at edit distance 1 from each unmatched request.

    Returns ``(typed, rank, word, avg_count)``. Two distinct words differ by one insertion, deletion
    or substitution if and only if they share the prefix and suffix around a gap of at most one
    character. That prefix and suffix form the join key. Every word with a given key matches every
    request with that key, so pruning to the top ``k`` words per key before the join is lossless.
    """
    unmatched = _get_distinct_requests(requests).join(
        averages, col("typed") == col("word"), "left_anti"
    )
    ranked_words = _rank_words(averages)
    join_keys = ["before", "after"]
    edit_index = top_k_per_group(
        _build_edit_keys(ranked_words, "word", "place"), join_keys, ["place"], k
    ).drop("rank")
    # Force a sort-merge join: Spark would estimate the size of the exploded edit keys from their
    # source words and broadcast them.
    candidates = (
        _build_edit_keys(unmatched, "typed", "key")
        .join(edit_index.hint("merge"), join_keys)
        .select("key", "place")
        .distinct()
    )
    top_matches = top_k_per_group(candidates, ["key"], ["place"], k).join(
        unmatched, "key"
    )
    return attach(top_matches, ranked_words, "place").select(
        "typed", "rank", "word", "avg_count"
    )


def _get_distinct_requests(requests: DataFrame) -> DataFrame:
    """Return ``(typed, key)`` per distinct non-empty request, where ``key`` is a short join key."""
    queries = (
        requests.filter(col("word") != "").select(col("word").alias("typed")).distinct()
    )
    return queries.withColumn("key", text_key(col("typed")))


def _rank_words(averages: DataFrame) -> DataFrame:
    """Rank words by average count. The rank, ``place``, serves as both word ID and sort key."""
    return add_row_numbers(
        averages.select("word", "avg_count"), "place", order_by_average()
    )


def _explode_prefix_lengths(df: DataFrame, word_col: str) -> DataFrame:
    """Return one row per prefix length ``n_before`` of ``word_col``, from 0 to its full length."""
    with_blocks = df.withColumns(
        {"length": length(word_col), "forward": prefix_blocks(col(word_col))}
    )
    return with_blocks.withColumn("n_before", explode(sequence(lit(0), "length")))


def _get_prefix_key() -> Column:
    return prefix_key(col("forward"), col("n_before"))


def _build_edit_keys(df: DataFrame, word_col: str, id_col: str) -> DataFrame:
    """Return ``(<id_col>, before, after)``, the prefix and suffix keys per 0- or 1-character gap."""
    prefixes = _explode_prefix_lengths(
        df.withColumn("backward", prefix_blocks(reverse(word_col))), word_col
    )
    n_remaining = col("length") - col("n_before")
    gaps = prefixes.withColumn("n_after", explode(array(n_remaining, n_remaining - 1)))
    suffix_key = prefix_key(col("backward"), col("n_after"))
    return gaps.filter(col("n_after") >= 0).select(
        id_col, _get_prefix_key().alias("before"), suffix_key.alias("after")
    )

"""Bigram, collocation, co-occurrence and n-gram statistics within lines."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    xxhash64,
)

from wordloom.functions.text import extract_passage, words
from wordloom.operators.corpus import tokenize_with_context, tokenize_with_next_word
from wordloom.operators.counts import count_words, with_average, word_averages
from wordloom.operators.reports import DEFAULT_TOP_K, top_words
from wordloom.plans.joins import attach, global_aggregate
from wordloom.plans.reuse import shared

# Maximum number of frequent bigrams to check for skew.
_MAX_COMMON_PAIRS = 4096
_PHRASE_SCHEMA = "phrase string, n_words int, total bigint, n_books bigint"


def count_word_pairs(lines: DataFrame) -> DataFrame:
    """Count bigrams as ``(word, next_word, n_pairs)``. A null ``next_word`` marks a line's end."""
    return (
        tokenize_with_next_word(lines)
        .groupBy("word", "next_word")
        .agg(count("*").alias("n_pairs"))
    )


def collocations(lines: DataFrame, min_pairs: int = 5) -> DataFrame:
    """Compute lift (observed / expected count) for bigrams seen at least ``min_pairs`` times.

    Returns ``(first_word, second_word, n_pairs, lift)``.
    """
    pairs = shared(
        count_word_pairs(lines).dropna().toDF("first_word", "second_word", "n_pairs")
    )
    first_totals = pairs.groupBy("first_word").agg(
        F.sum("n_pairs").cast("double").alias("n_starting")
    )
    second_totals = pairs.groupBy("second_word").agg(
        F.sum("n_pairs").cast("double").alias("n_ending")
    )
    total_pairs = global_aggregate(pairs, F.sum("n_pairs").cast("double"))

    frequent_pairs = pairs.filter(col("n_pairs") >= min_pairs)
    lift = col("n_pairs") * total_pairs / (col("n_starting") * col("n_ending"))
    return attach(
        attach(frequent_pairs, first_totals, "first_word"), second_totals, "second_word"
    ).select("first_word", "second_word", "n_pairs", lift.alias("lift"))


def build_cooccurrence_network(
    book_lines: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Count the lines and books in which each pair of the top ``k`` words shares a line.

    Returns ``(word_a, word_b, n_rows, n_books)``. Each line is first filtered to its distinct top
    words, so its number of pairs is bounded in terms of ``k`` regardless of line length. Pairs are
    partially aggregated in the task that reads the line.
    """
    top_report = top_words(word_averages(count_words(book_lines)), k)
    vocabulary = [row.word for row in top_report.select("word").collect()]
    line_top_words = sort_array(
        array_distinct(F.filter(words("text"), lambda word: word.isin(vocabulary)))
    )
    first_words = book_lines.select("book", line_top_words.alias("present")).select(
        "*", posexplode_outer("present").alias("pos", "word_a")
    )
    remaining_words = F.slice("present", col("pos") + 2, size("present"))
    counts_per_book = (
        first_words.select("book", "word_a", explode(remaining_words).alias("word_b"))
        .groupBy("word_a", "word_b", "book")
        .count()
    )
    return counts_per_book.groupBy("word_a", "word_b").agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_books")
    )


def find_frequent_phrases(
    book_lines: DataFrame,
    min_books: int = 5,
    max_words: int = 6,
    windows_per_task: int = 1 << 19,
) -> DataFrame:
    """Find the n-grams that occur in at least ``min_books`` books.

    Returns ``(phrase, n_words, total, n_books, avg_count)``. Each token except a line's last starts
    a window of up to ``max_words`` words. Windows are partitioned by their leading bigram, and each
    task counts their prefixes of every length, so each window is shuffled only once (Berberich and
    Bedathur, "Computing n-Gram Statistics in MapReduce", 2013). Skewed bigrams are salted by book,
    and their partial counts are summed afterwards.
    """
    tokens = tokenize_with_context(book_lines, ["book"]).filter(
        col("pos") + 1 < size("line")
    )
    windows = tokens.select(
        "book",
        xxhash64("word", get("line", col("pos") + 1)).alias("pair"),
        extract_passage("line", col("pos"), max_words).alias("window"),
    )

    def count_phrases(partition: pa.Table) -> pa.Table:
        return pa.concat_tables(_count_prefix_phrases(partition, min_books, max_words))

    partial_counts = (
        _partition_windows(windows, windows_per_task)
        .groupBy("lot")
        .applyInArrow(count_phrases, _PHRASE_SCHEMA)
    )
    totals = partial_counts.groupBy("phrase", "n_words").agg(
        F.sum("total").alias("total"), F.sum("n_books").alias("n_books")
    )
    return with_average(totals.filter(col("n_books") >= min_books))


def _partition_windows(windows: DataFrame, partition_size: int) -> DataFrame:
    """Partition windows by leading bigram, salting skewed bigrams by book.

    Returns ``(lot, is_split, book, window)``, where ``lot`` is the partition ID. The approximate
    counts affect only the partitioning, not the final results.
    """
    spark = windows.sparkSession
    top_pairs_expr = expr(
        f"approx_top_k(pair, {_MAX_COMMON_PAIRS}, {4 * _MAX_COMMON_PAIRS})"
    )
    n_windows, top_pairs = windows.agg(count("*"), top_pairs_expr).first()
    n_partitions = max(
        math.ceil(n_windows / partition_size), spark.sparkContext.defaultParallelism
    )
    if salt_counts := {
        pair: n // partition_size
        for pair, n in top_pairs or []
        if n >= 2 * partition_size
    }:
        salt_lookup = spark.createDataFrame(
            pa.table({"pair": [*salt_counts], "n_parts": [*salt_counts.values()]})
        )
        windows = windows.join(broadcast(salt_lookup), "pair", "left").fillna(
            {"n_parts": 1}
        )
    else:
        windows = windows.withColumn("n_parts", lit(1))
    partition_id = (
        pmod("pair", lit(n_partitions)) + pmod(xxhash64("book"), "n_parts")
    ) % n_partitions
    return windows.select(
        partition_id.cast("int").alias("lot"),
        (col("n_parts") > 1).alias("is_split"),
        "book",
        "window",
    ).repartitionById(n_partitions, "lot")


def _count_prefix_phrases(
    partition: pa.Table, min_books: int, max_words: int
) -> Iterator[pa.Table]:
    """Count the prefixes of a partition's windows, yielding one table per phrase length.

    A phrase is kept if it is frequent or its leading bigram is split across partitions. Uses
    Apriori pruning: a phrase can be frequent only if its prefix is, so each length considers only
    the windows retained at the previous length.
    """
    token_lists = pc.split_pattern(partition["window"].combine_chunks(), " ")
    offsets = token_lists.offsets.to_numpy()
    lengths = token_lists.value_lengths().to_numpy()
    token_ids = _factorize(token_lists.values)
    book_ids = _factorize(partition["book"].combine_chunks())
    is_split = partition["is_split"].to_numpy()
    has_book = partition["book"].is_valid().to_numpy()
    row_ids = np.arange(len(partition))
    phrase_ids = token_ids[offsets[:-1]].astype(np.int64)
    for n_words in range(2, max_words + 1):
        is_long_enough = lengths[row_ids] >= n_words
        row_ids = row_ids[is_long_enough]
        phrase_keys = (
            phrase_ids[is_long_enough] << 32 | token_ids[offsets[row_ids] + n_words - 1]
        )
        phrase_ids = _factorize(pa.array(phrase_keys)).astype(np.int64)
        totals = np.bincount(phrase_ids)
        phrase_book_keys = pc.unique(
            (phrase_ids << 32 | book_ids[row_ids])[has_book[row_ids]]
        ).to_numpy()
        n_books = np.bincount(phrase_book_keys >> 32, minlength=len(totals))
        example_rows = np.empty(len(totals), np.int64)
        example_rows[phrase_ids] = row_ids
        keep_mask = (n_books >= min_books) | is_split[example_rows]
        prefixes = pc.list_slice(token_lists.take(example_rows[keep_mask]), 0, n_words)
        yield pa.table(
            {
                "phrase": pc.binary_join(
                    prefixes, pa.scalar(" ", partition["window"].type)
                ),
                "n_words": np.full(len(prefixes), n_words, np.int32),
                "total": totals[keep_mask],
                "n_books": n_books[keep_mask],
            }
        )
        row_ids = row_ids[keep_mask[phrase_ids]]
        phrase_ids = phrase_ids[keep_mask[phrase_ids]]


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode ``values`` as zero-based integer codes."""
    return values.dictionary_encode("encode").indices.to_numpy()

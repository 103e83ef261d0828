"""Approximate statistics from bounded-size sketches, for when exact counts are too expensive."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    ceil,
    col,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    log2,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    shiftright,
    xxhash64,
)

from wordloom.functions.text import words
from wordloom.operators.corpus import tokenize
from wordloom.operators.search import extract_search_terms
from wordloom.plans.joins import attach, global_aggregate
from wordloom.plans.ranking import running_totals
from wordloom.plans.reuse import shared

DEFAULT_PERMILLES = (250, 500, 750, 900, 950, 990, 999)

# A HyperLogLog sketch with 2^14 registers takes at most 16 KB, with a relative error of about 0.8%.
_LOG_REGISTERS = 14
# Each word needs its own sketch of books, so those are a quarter of the size (about 1.6% error).
_LOG_REGISTERS_PER_WORD = 12

# A book's Bloom filter has at least one 64-bit slot per 4 words, and each word sets 6 bits in its
# slot. This gives a false positive rate of at most about 0.4%.
_WORDS_PER_SLOT = 4
_BITS_PER_WORD = 6


def estimate_averages(book_lines: DataFrame) -> DataFrame:
    """Return ``(word, total, n_books_estimate, avg_estimate)`` using one HLL sketch per word.

    This needs a single shuffle, in which each task writes one bounded-size row per word.
    """
    hashed = book_lines.select(xxhash64("book").alias("book"), "text")
    word_stats = (
        tokenize(hashed)
        .groupBy("word")
        .agg(
            count("*").alias("total"),
            hll_sketch_estimate(hll_sketch_agg("book", _LOG_REGISTERS_PER_WORD)).alias(
                "estimate"
            ),
        )
    )
    n_books = greatest(least("estimate", "total"), lit(1))
    return word_stats.select(
        "word",
        "total",
        n_books.alias("n_books_estimate"),
        (col("total") / n_books).alias("avg_estimate"),
    )


def vocabulary_sketches(lines: DataFrame) -> DataFrame:
    """Return ``(batch_no, sketch)`` with a mergeable HLL sketch of each batch's distinct words."""
    tokens = lines.select("batch_no", explode_outer(words("text")).alias("word"))
    return tokens.groupBy("batch_no").agg(
        hll_sketch_agg("word", _LOG_REGISTERS).alias("sketch")
    )


def estimate_vocabulary_between(
    sketches: DataFrame, first_batch: int, last_batch: int
) -> int:
    """Estimate the number of distinct words in an inclusive range of batches."""
    in_range = sketches.filter(col("batch_no").between(first_batch, last_batch))
    return in_range.select(hll_sketch_estimate(hll_union_agg("sketch"))).first()[0]


def estimate_vocabulary_sizes(sketches: DataFrame, window_size: int = 4) -> DataFrame:
    """Estimate the per-batch, rolling and cumulative distinct word counts.

    The rolling window covers ``window_size`` batch numbers, ending at the current batch.
    """
    batch_no = col("batch_no").cast("bigint")
    exploded = sketches.withColumn(
        "batch_no", explode(sequence(batch_no, batch_no + window_size - 1))
    )
    rolling = exploded.groupBy("batch_no").agg(hll_union_agg("sketch").alias("lately"))
    cumulative = running_totals(
        sketches,
        {"so_far": col("sketch")},
        ["batch_no"],
        total=lambda sketch: hll_union_agg(sketch, True),
        add=lambda left, right: hll_union(left, right, True),
    )
    return cumulative.join(rolling, "batch_no").select(
        "batch_no",
        hll_sketch_estimate("sketch").alias("batch_words"),
        hll_sketch_estimate("lately").alias("recent_words"),
        hll_sketch_estimate("so_far").alias("words_so_far"),
    )


def find_frequent_words(
    lines: DataFrame, min_share: float = 0.001, max_error: float = 0.0001
) -> DataFrame:
    """Return ``(word, total_estimate, n_tokens)`` for words with at least ``min_share`` of tokens.

    Each task keeps a Misra-Gries summary of ``1 / max_error`` counters, regardless of vocabulary
    size. The merged summaries underestimate a word's true share by at most ``max_error``, so words
    up to that far below ``min_share`` may also be returned.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must lie between 0 and min_share")
    capacity = math.ceil(1 / max_error)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("word", pa.string()), ("n", pa.int64())])
        counters, n_tokens = schema.empty_table(), 0
        for batch in batches:
            tokens = batch["line"].flatten()
            n_tokens += len(tokens)
            batch_counts = pa.table(pc.value_counts(tokens).flatten(), schema=schema)
            merged = (
                pa.concat_tables([counters, batch_counts])
                .group_by("word", use_threads=False)
                .aggregate([("n", "sum")])
            )
            counts = merged["n_sum"]
            if len(counts) > capacity:
                counts = pc.subtract(counts, counts.sort(order="descending")[capacity])
            counters = pa.table([merged["word"], counts], schema=schema).filter(
                pc.field("n") > 0
            )
        yield from counters.to_batches()
        yield pa.record_batch([[None], [n_tokens]], schema=schema)

    # A sentinel row with a null word holds the exact token count.
    tokenized_lines = lines.select(words("text").alias("line"))
    summaries = tokenized_lines.mapInArrow(summarize_partition, "word string, n bigint")
    totals = shared(summaries.groupBy("word").agg(F.sum("n").alias("total_estimate")))
    n_tokens = global_aggregate(
        totals.filter(col("word").isNull()), F.sum("total_estimate")
    )
    estimates = totals.dropna().withColumn("n_tokens", n_tokens)
    return estimates.filter(
        col("total_estimate") >= (min_share - max_error) * col("n_tokens")
    )


def estimate_average_quantiles(
    averages: DataFrame,
    permilles: Sequence[int] = DEFAULT_PERMILLES,
    rank_error: float = 0.0001,
) -> DataFrame:
    """Return approximate quantiles of the averages as ``(permille, avg_estimate, n_words)``.

    Each estimate is a value from ``averages`` within ``rank_error`` of the requested rank.
    """
    quantiles = [permille / 1000 for permille in permilles]
    summary = averages.agg(
        percentile_approx("avg_count", quantiles, math.ceil(1 / rank_error)).alias(
            "estimates"
        ),
        count("*").alias("n_words"),
    )
    exploded = summary.select(
        "*", posexplode(lit(list(permilles))).alias("place", "permille")
    )
    return exploded.select(
        "permille", get("estimates", "place").alias("avg_estimate"), "n_words"
    )


def book_filters(counts: DataFrame) -> DataFrame:
    """Build one blocked Bloom filter per book, sized to its vocabulary.

    Returns ``(book, n_slots, slot, bits)`` with one row per 64-bit slot. A search can then use a
    join to fetch just the slot it needs from every book, instead of loading each whole filter.
    """
    hashes = shared(counts.select("book", xxhash64("word").alias("hash")))
    log2_slots = greatest(ceil(log2(count("*") / _WORDS_PER_SLOT)), lit(0))
    sizes = hashes.groupBy("book").agg(
        F.pow(2, log2_slots).cast("bigint").alias("n_slots")
    )
    slots = attach(hashes, sizes, "book").groupBy("book", "n_slots", _get_slot_index())
    return slots.agg(bit_or(_build_word_bitmask()).alias("bits"))


def find_candidate_books(filters: DataFrame, searches: DataFrame) -> DataFrame:
    """Return ``(search_id, book)`` where the book's Bloom filter matches every search term."""
    # Sizes are powers of two, so at most 63 values are collected.
    sizes = [row.n_slots for row in filters.select("n_slots").distinct().collect()]
    probes = (
        extract_search_terms(searches)
        .withColumn("hash", xxhash64("word"))
        .withColumn("n_slots", explode(lit(sizes).cast("array<bigint>")))
        .withColumn("slot", _get_slot_index())
    )
    has_all_bits = col("bits").bitwiseOR(_build_word_bitmask()) == col("bits")
    matches = filters.join(probes, ["n_slots", "slot"]).filter(has_all_bits)
    match_counts = matches.groupBy("search_id", "book", "n_wanted").count()
    return match_counts.filter(col("count") == col("n_wanted")).select(
        "search_id", "book"
    )


def _get_slot_index() -> Column:
    return pmod("hash", "n_slots").alias("slot")


def _build_word_bitmask() -> Column:
    """Build a word's slot bitmask, salted by book so false positives don't repeat in every book."""
    salted_hash = xxhash64("hash", "book")
    positions = [
        shiftright(salted_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_WORD)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    ]
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

"""All-pairs cosine similarity search over the books' TF-IDF vectors, without a cross join.

Words are ordered globally from rare to common. A book's *tail* at a word is the L2 norm of its unit
vector's suffix starting at that word. By the Cauchy-Schwarz inequality, that suffix contributes at
most the product of two books' tails to their cosine similarity. Tails never increase, so two books
only need to be joined on a word while that product is at least ``slack``, a value below the
threshold:

1. Join on word and tail band to compute each pair's partial dot product over just those words.
2. Prune pairs below ``threshold - slack``, since the remaining words add less than ``slack``.
3. Compute the exact cosine similarity over all words for the few remaining candidates.

There are no false negatives. The bound is from Anastasiu and Karypis, "L2AP: Fast Cosine
Similarity Search With Prefix L-2 Norm Bounds" (2014).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    ln,
    log2,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from wordloom.operators.counts import with_tf_idf
from wordloom.plans.dot_products import dot_products
from wordloom.plans.joins import attach, join_size_aware
from wordloom.plans.reuse import materialize, materialize_with_count
from wordloom.session import default_settings

# Slack as a fraction of the threshold. More slack means fewer joined rows and more exact checks.
# Incidental matches contribute very little, so even a small margin prunes nearly all of them.
_SLACK_RATIO = 0.97

# Number of equal-width, log-scale bands for tails between 1 and the slack.
_N_BANDS = 8

# Number of rarity classes per doubling of a word's document frequency.
_CLASSES_PER_DOUBLING = 8

# Upper bound on the number of widespread (high document frequency) words, for any corpus size.
_MAX_WIDESPREAD_WORDS = 1 << 18

# Target number of weights per task, limited because a task sorts them to collect them into vectors.
_WEIGHTS_PER_TASK = 1 << 19

# Floating-point tolerance, always applied in favour of keeping a pair.
_EPSILON = 1e-9


def similar_books(
    counts: DataFrame, threshold: float = 0.2, books_per_tile: int = 4096
) -> DataFrame:
    """Return ``(book_a, book_b, similarity)`` for all pairs at or above ``threshold``.

    ``book_a`` sorts before ``book_b``. To limit join skew, the books containing a widespread word
    are hashed into tiles of about ``books_per_tile``, so no single task has to join them all.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    spark = counts.sparkSession
    weighted = with_tf_idf(materialize(counts), stored=True)
    rarity_class = floor(_CLASSES_PER_DOUBLING * log2("n_books"))
    file_size_settings = {"spark.sql.files.maxRecordsPerFile": str(_WEIGHTS_PER_TASK)}
    with default_settings(spark, file_size_settings):
        weights, n_weights = materialize_with_count(weighted.drop("word", "tf"))
    weights = weights.withColumn("class", rarity_class)
    tails = materialize(_filter_long_tails(_tails(weights), threshold))

    # A book's first tail is 1, so every book has at least one row after filtering.
    books = tails.groupBy("book").agg(
        F.max("length").alias("length"),
        F.max("class").alias("last_class"),
        F.max(when(_is_probe_band(), col("class"))).alias("last_asking_class"),
    )
    shared_weights = weights.filter(col("n_books") > 1)
    vectors = join_size_aware(shared_weights, books, "book")
    vectors = vectors.withColumn("value", col("weight") / col("length"))

    # A book's more common words cannot produce a match, so filter them out before the self-join.
    prefixes = _prune_unprobed_words(
        vectors.filter(col("class") <= col("last_class")), n_weights
    )
    prefixes = prefixes.select("book", "word_id", "n_books", "class", "value")
    candidates = materialize(
        _generate_candidate_pairs(
            prefixes, tails.drop("length"), threshold, books_per_tile
        )
    )
    similarities = _compute_cosine_similarities(
        candidates, shared_weights, books.select("book", "length")
    )
    n_tasks = max(
        math.ceil(n_weights / _WEIGHTS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    with default_settings(spark, {"spark.sql.files.minPartitionNum": str(n_tasks)}):
        return materialize(similarities.filter(col("similarity") >= threshold))


def _tails(weights: DataFrame) -> DataFrame:
    """Return ``(book, class, length, tail)``, where ``length`` is the L2 norm of a book's weights.

    Words are bucketed into rarity classes, and each word uses the tail at the start of its class as
    an upper bound. A book has at most a few hundred classes, so the running sum does not need to
    sort its whole vocabulary.
    """
    book_window = Window.partitionBy("book")
    norm = sqrt(F.sum("mass").over(book_window))
    tail = sqrt(F.sum("mass").over(book_window.orderBy(desc("class")))) / norm
    squared_sums = weights.groupBy("book", "class").agg(
        F.sum(col("weight") ** 2).alias("mass")
    )
    return squared_sums.select(
        "book", "class", norm.alias("length"), tail.alias("tail")
    )


def _filter_long_tails(tails: DataFrame, threshold: float) -> DataFrame:
    """Keep the ``tails`` that are at least the slack and add their ``band``."""
    slack = threshold * _SLACK_RATIO
    band = greatest(floor(_N_BANDS * ln("tail") / math.log(slack) - _EPSILON), lit(0))
    return tails.withColumn("band", band).filter(col("band") < _N_BANDS)


def _is_probe_band() -> Column:
    """Check whether ``band`` can be the lower band in a pair whose tail product reaches the slack."""
    return 2 * col("band") < _N_BANDS


def _prune_unprobed_words(prefixes: DataFrame, n_weights: int) -> DataFrame:
    """Drop widespread words that no book probes, since they cannot produce a match.

    At most ``n_weights / n`` words can occur in ``n`` or more books. The document frequency cutoff
    for widespread words scales with the corpus accordingly, which bounds the broadcast size.
    """
    is_widespread = col("n_books") > n_weights // _MAX_WIDESPREAD_WORDS
    probes = prefixes.filter(is_widespread & (col("class") <= col("last_asking_class")))
    probed_words = probes.select("word_id").distinct().withColumn("is_asked", lit(True))
    flagged = prefixes.join(broadcast(probed_words), "word_id", "left")
    return flagged.filter(~is_widespread | col("is_asked")).drop("is_asked")


def _generate_candidate_pairs(
    vectors: DataFrame, long_tails: DataFrame, threshold: float, books_per_tile: int
) -> DataFrame:
    """Return the candidate pairs ``(a, b)`` that the bound cannot prune.

    The product of two tails can reach the slack only if their bands sum to less than ``_N_BANDS``.
    The book with the lower band probes each compatible band explicitly, making this an equi-join.
    Words that occur in few books use only band 0, as comparing all their books is cheaper.
    """
    slack = threshold * _SLACK_RATIO
    n_tiles = ceil(col("n_books") / books_per_tile)
    entries = materialize(
        attach(vectors, long_tails, ["book", "class"], "inner").drop("class")
    )
    is_banded = col("n_books") > 2 * _N_BANDS
    entries = entries.withColumn("band", when(is_banded, col("band")).otherwise(0))
    last_band = when(is_banded, _N_BANDS - 1 - col("own_band")).otherwise(0)

    postings = entries.withColumn("tile", pmod(xxhash64("book"), n_tiles))
    probes = (
        entries.filter(_is_probe_band())
        .withColumnRenamed("band", "own_band")
        .withColumn("band", explode(sequence("own_band", last_band)))
        .withColumn("tile", explode(sequence(lit(0), n_tiles - 1)))
    )
    probe_book = col("ask.book")
    posting_book = col("offer.book")
    matches = (
        probes.alias("ask")
        .join(postings.alias("offer").hint("merge"), ["word_id", "band", "tile"])
        .filter((col("own_band") < col("band")) | (probe_book < posting_book))
        .filter(col("ask.tail") * col("offer.tail") >= slack - _EPSILON)
    )
    pair_key = least(probe_book, posting_book).alias("a"), greatest(
        probe_book, posting_book
    ).alias("b")
    product = col("ask.value") * col("offer.value")
    partial_sums = matches.groupBy(*pair_key).agg(F.sum(product).alias("partial"))
    return partial_sums.filter(col("partial") >= threshold - slack - _EPSILON).drop(
        "partial"
    )


def _compute_cosine_similarities(
    pairs: DataFrame, weights: DataFrame, lengths: DataFrame
) -> DataFrame:
    """Return ``(book_a, book_b, similarity)``, joining the norms per pair rather than per weight."""
    entries = weights.select("book", "word_id", "weight").toDF("vector", "key", "value")
    products = dot_products(pairs, entries)
    for side in ("a", "b"):
        products = products.join(lengths.toDF(side, f"length_{side}"), side)
    cosine = col("product") / (col("length_a") * col("length_b"))
    return products.select("a", "b", cosine).toDF("book_a", "book_b", "similarity")

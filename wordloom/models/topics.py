"""Topic modeling on the full book-word count matrix.

A book is a mixture of topics, and a topic is a distribution over words. Both are fitted by
expectation maximization (Hofmann, "Probabilistic Latent Semantic Analysis", 1999), with light
smoothing. Each iteration distributes every count across the topics according to the expected topic
counts (``loads``) of its word and book, then sums the results into new topic counts. The matrix
tiles are never reshuffled and the topic counts stay on the executors, so neither vocabulary nor
corpus size is limited.

When topics overlap, plain EM moves slowly in one direction for hundreds of iterations. To speed up
convergence, each iteration starts from topic counts extrapolated by Nesterov momentum in log space.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, element_at, ln, posexplode

from wordloom.errors import NotConvergedError
from wordloom.models.features import build_unit_vectors
from wordloom.models.seeding import initialize_clusters
from wordloom.operators.counts import with_tf_idf
from wordloom.plans.grid import SIDES, Grid, State, Tile, Update, Vectors
from wordloom.plans.joins import attach
from wordloom.plans.lists import concat_ordered
from wordloom.plans.ranking import top_k_per_group
from wordloom.plans.reuse import materialize_with_count

_BOOKS, _WORDS = SIDES
# Pseudocount added to every word and book in every topic, so that no probability reaches zero.
_SMOOTHING = 0.001
# Fraction of a book's initial mixture assigned to its cluster's topic; the rest is spread evenly.
_INITIAL_TOPIC_BIAS = 0.5
# Each word block produces partial sums for every book, so blocks are as large as a task allows.
_TOPIC_COUNTS_PER_BLOCK = 1 << 22


class TopicModel(NamedTuple):
    """Fitted model: ``words`` is ``(word, topic, weight, lift)``, ``books`` is ``(book, topic, share)``.

    Weights sum to 1 per topic, and shares sum to 1 per book. ``lift`` is a word's weight divided
    by its relative frequency in the corpus.
    """

    words: DataFrame
    books: DataFrame


class _TopicCounts(NamedTuple):
    """Expected topic counts per word, per book and overall, with convergence metrics.

    Each word and book stores its current counts and emits extrapolated ones for the next iteration.
    ``moved`` is the mean total variation distance between the books' last two topic mixtures.
    """

    state: State
    totals: np.ndarray
    totals_ahead: np.ndarray
    log_likelihood: float
    moved: float


def train_topic_model(
    counts: DataFrame, k: int = 8, tolerance: float = 0.0005, max_passes: int = 500
) -> TopicModel:
    """Fit ``k`` topics and each book's topic mixture. ``counts`` is scanned a few times in total.

    Training stops once an iteration changes the mixtures by at most ``tolerance`` on average.
    Raises ``NotConvergedError`` if that does not happen within ``max_passes`` iterations.
    """
    matrix = counts.select("book", "word", "tf").toDF(_BOOKS, _WORDS, "weight")
    grid = Grid(matrix, keys_per_block=math.ceil(_TOPIC_COUNTS_PER_BLOCK / k))
    loads = _initialize_topic_counts(grid, counts, k)
    prev_log_likelihood = -math.inf
    n_improvements = 0
    for _ in range(max_passes):
        loads = _update_topic_counts(grid, loads, n_improvements / (n_improvements + 3))
        if loads.moved <= tolerance:
            return _build_model(grid, loads)
        # A worse log-likelihood means the momentum overshot, so reset it.
        n_improvements = (
            n_improvements + 1 if loads.log_likelihood > prev_log_likelihood else 0
        )
        prev_log_likelihood = loads.log_likelihood
    raise NotConvergedError(
        f"the mixtures are not within {tolerance} after {max_passes} passes"
    )


def describe_books(model: TopicModel, n_words: int = 10) -> DataFrame:
    """Return ``(book, topic, share, leading_words)``, with each topic's top words joined by spaces.

    Words are ranked by ``weight * ln(lift)``, which favors those frequent in the topic and rarer
    in the corpus. This keeps words that are common everywhere out of the top ranks.
    """
    relevance = col("weight") * ln("lift")
    top_words = top_k_per_group(
        model.words, ["topic"], [relevance.desc(), "word"], n_words
    )
    label = concat_ordered(col("word"), col("rank"), " ").alias("leading_words")
    labeled_books = attach(model.books, top_words.groupBy("topic").agg(label), "topic")
    return labeled_books.select("book", "topic", "share", "leading_words")


def _initialize_topic_counts(grid: Grid, counts: DataFrame, k: int) -> _TopicCounts:
    """Initialize the topic counts with each book biased toward its cluster's topic."""
    # Proper names are frequent within one book or series, so scale weights by document frequency.
    scaled_weight = col("weight") * col("n_books")
    tf_idf = with_tf_idf(counts, stored=True)
    entries, n_entries = materialize_with_count(
        build_unit_vectors(tf_idf, scaled_weight)
    )
    clusters = initialize_clusters(
        counts.select("book").distinct(), entries, n_entries, k
    )
    one_hot = [(col("cluster") == topic).cast("int") for topic in range(k)]
    shares = array(
        *[
            _INITIAL_TOPIC_BIAS * indicator + (1 - _INITIAL_TOPIC_BIAS) / k
            for indicator in one_hot
        ]
    )
    initial_mixtures = clusters.select("book", shares).toDF(_BOOKS, "vector")
    state = grid.load(
        _BOOKS,
        initial_mixtures,
        lambda _, vectors, __: Update(vectors, vectors, np.zeros(1)),
    )
    return _update_topic_counts(
        grid, _TopicCounts(state, np.ones(k), np.ones(k), -math.inf, 1.0), momentum=0.0
    )


def _update_topic_counts(
    grid: Grid, loads: _TopicCounts, momentum: float
) -> _TopicCounts:
    """Run one EM iteration and extrapolate the update by ``momentum``."""
    k = len(loads.totals)
    lookahead_totals = loads.totals_ahead

    def run_e_step(tile: Tile, lookahead: Vectors) -> Vectors:
        joint_probs = _normalize_rows(lookahead[_BOOKS]).T.take(
            tile.places[_BOOKS], axis=1
        )
        if _WORDS in lookahead:
            joint_probs *= (lookahead[_WORDS] / lookahead_totals).T.take(
                tile.places[_WORDS], axis=1
            )
        likelihoods = joint_probs.sum(axis=0)
        terms = [
            *(joint_probs * (tile.weights / likelihoods)),
            tile.weights * np.log(likelihoods),
        ]
        return {side: tile.sum_by(side, terms) for side in SIDES}

    def run_m_step(side: str, sums: np.ndarray, previous: np.ndarray | None) -> Update:
        new = sums[:, :k] + _SMOOTHING
        old = new if previous is None else previous
        lookahead = new * (new / old) ** momentum
        delta = np.abs(_normalize_rows(new) - _normalize_rows(old)).sum() / 2
        summary = [
            *new.sum(axis=0),
            *lookahead.sum(axis=0),
            sums[:, k].sum(),
            delta,
            len(new),
        ]
        return Update(new, lookahead, np.array(summary))

    state = grid.sweep(loads.state, run_e_step, list(SIDES), run_m_step)
    book_stats, word_stats = (
        state.summaries.get(side, np.zeros(2 * k + 3)) for side in SIDES
    )
    delta, n_books = book_stats[-2:]
    return _TopicCounts(
        state,
        word_stats[:k],
        word_stats[k : 2 * k],
        word_stats[2 * k],
        delta / max(n_books, 1),
    )


def _build_model(grid: Grid, loads: _TopicCounts) -> TopicModel:
    totals = loads.totals

    def compute_weights_and_share(topic_counts: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [topic_counts / totals, topic_counts.sum(axis=1) / totals.sum()]
        )

    words = grid.kept_vectors(loads.state, _WORDS, compute_weights_and_share).select(
        col(_WORDS).alias("word"),
        posexplode(F.slice("vector", 1, len(totals))).alias("topic", "weight"),
        element_at("vector", -1).alias("share"),
    )
    books = grid.kept_vectors(loads.state, _BOOKS, _normalize_rows).select(
        _BOOKS, posexplode("vector")
    )
    return TopicModel(
        words.withColumn("lift", col("weight") / col("share")).drop("share"),
        books.toDF("book", "topic", "share"),
    )


def _normalize_rows(loads: np.ndarray) -> np.ndarray:
    return loads / loads.sum(axis=1, keepdims=True)

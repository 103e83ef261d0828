"""Tests that the models recover known structure from synthetic corpora."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.support import brute_force
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.frames import COUNTS_SCHEMA, create_df
from wordloom.errors import NotConvergedError
from wordloom.models import attribution
from wordloom.models.clustering import cluster_books
from wordloom.models.features import build_feature_space
from wordloom.models.latent_space import fit_latent_space
from wordloom.models.storage import load_model, save_model
from wordloom.models.topics import describe_books, train_topic_model
from wordloom.queries import inputs

GENRES = "abcdefgh"


def generate_clustered_counts(genres: str) -> list[tuple]:
    """Generate word counts for eight books per genre (or author), with genre-specific words."""
    rng = random.Random(0)
    rows = []
    for genre in genres:
        vocabulary = [f"{genre}_{n}" for n in range(20)] + [
            f"common_{n}" for n in range(20)
        ]
        for book_no in range(8):
            word_counts = Counter(
                rng.choices(vocabulary, k=200) + [f"{rng.choice(genres)}_0"]
            )
            rows += [
                (word, f"{genre}{book_no}", tf) for word, tf in word_counts.items()
            ]
    return rows


@pytest.fixture(scope="module")
def library(spark):
    return create_df(spark, generate_clustered_counts(GENRES), COUNTS_SCHEMA)


def test_author_model_predicts_held_out_books(spark, library, tmp_path):
    is_held_out = col("book").endswith("7")
    save_model(
        attribution.train_author_model(library.filter(~is_held_out)), str(tmp_path)
    )
    model = load_model(spark, attribution.AuthorModel, str(tmp_path))
    batched_predictions = attribution.attribute_books(
        model, library.filter(is_held_out), panel_size=3
    )
    assert_same_rows(
        batched_predictions.drop("score"), [(f"{genre}7", genre) for genre in GENRES]
    )
    assert_same_rows(
        batched_predictions,
        collect_rows(attribution.attribute_books(model, library.filter(is_held_out))),
    )


def test_author_model_predicts_null_without_labeled_books(spark):
    counts = create_df(spark, [("w", "01.x", 1)], COUNTS_SCHEMA)
    predictions = attribution.attribute_books(
        attribution.train_author_model(counts), counts
    )
    assert collect_rows(predictions) == [("01.x", None, None)]


def test_clustering_recovers_genres(library):
    assignments = collect_rows(
        cluster_books(library, build_feature_space(library)).books
    )
    genre_clusters = {(book[0], cluster) for book, cluster, _ in assignments}
    assert len(genre_clusters) == 8 and {
        cluster for _, cluster in genre_clusters
    } == set(range(8))


def test_clustering_cost_is_close_to_best_of_kmeans_restarts(spark, sample_dir):
    _, vectors = brute_force.compute_unit_vectors(sample_dir)
    gram = vectors @ vectors.T
    rng = np.random.default_rng(0)
    best_cost = np.inf
    for _ in range(300):
        centroid_weights = np.eye(len(gram))[rng.choice(len(gram), 8, replace=False)]
        for _ in range(10):
            distances = (
                gram.diagonal()[:, None]
                - 2 * gram @ centroid_weights.T
                + (centroid_weights @ gram * centroid_weights).sum(axis=1)
            )
            membership = np.eye(8)[distances.argmin(axis=1)].T
            centroid_weights = membership / np.maximum(
                membership.sum(axis=1, keepdims=True), 1
            )
        best_cost = min(best_cost, distances.min(axis=1).sum())
    counts = inputs.materialize_book_counts(spark, sample_dir)
    clusters = cluster_books(counts, build_feature_space(counts))
    assert clusters.books.select(F.sum("distance")).first()[0] <= 1.15 * best_cost


def test_low_rank_matrix_yields_fewer_latent_dimensions(spark):
    rows = [
        (word, f"{book}{n}", n)
        for book, words in [("p", "xy"), ("q", "z")]
        for word in words
        for n in (1, 2, 3)
    ]
    counts = create_df(spark, [*rows, ("z", "q4", 1)], COUNTS_SCHEMA)
    space = fit_latent_space(counts, build_feature_space(counts))
    assert_same_rows(
        space.books.select("dimension", "singular_value").distinct(),
        [(1, 2.0), (2, 3**0.5)],
    )
    assert space.words.count() == 3 * 2


def test_books_with_identical_vocabulary_have_zero_vectors(spark):
    counts = create_df(
        spark, [(word, book, 1) for word in "xyz" for book in "ab"], COUNTS_SCHEMA
    )
    space = build_feature_space(counts)
    assert fit_latent_space(counts, space).books.isEmpty()
    assert_same_rows(cluster_books(counts, space).books, [("a", 0, 0.0), ("b", 0, 0.0)])


def test_singular_values_match_numpy_svd(spark, sample_dir):
    expected = np.linalg.svd(
        brute_force.compute_unit_vectors(sample_dir)[1], compute_uv=False
    )[:8]
    counts = inputs.materialize_book_counts(spark, sample_dir)
    actual = (
        fit_latent_space(counts, build_feature_space(counts))
        .books.select("singular_value")
        .distinct()
    )
    np.testing.assert_allclose(
        sorted(np.ravel(collect_rows(actual)), reverse=True), expected, rtol=0.01
    )


def test_topic_model_recovers_one_topic_per_genre_over_full_vocabulary(spark):
    counts = [*generate_clustered_counts("abcdefghijkl"), ("only_once", "a0", 1)]
    model = train_topic_model(create_df(spark, counts, COUNTS_SCHEMA), k=12)
    dominant_topics = collect_rows(describe_books(model).filter("share > 0.5"))
    assert (
        len(dominant_topics) == 12 * 8
        and len({topic for _, topic, _, _ in dominant_topics}) == 12
    )
    for book, _, _, words in dominant_topics:
        assert [word[:2] for word in words.split()] == [f"{book[0]}_"] * 10
    totals = model.words.groupBy("topic").agg(count("*"), F.sum("weight")).drop("topic")
    assert_same_rows(totals, [(len({word for word, _, _ in counts}), 1.0)] * 12)


def test_topic_model_raises_when_not_converged(spark):
    with pytest.raises(NotConvergedError):
        train_topic_model(
            create_df(spark, generate_clustered_counts("ab"), COUNTS_SCHEMA),
            k=2,
            max_passes=1,
        )


def test_topic_mixtures_are_stable_under_additional_em_iterations(spark):
    rng = np.random.default_rng(0)
    genre_word_probs = 0.7 / 120 + 0.3 * np.kron(np.eye(3), np.full(40, 1 / 40))
    mixtures = 0.7 * np.eye(3).repeat(8, axis=0) + 0.3 * rng.dirichlet([0.3] * 3, 24)
    tf = np.array(
        [rng.multinomial(5000, probs) for probs in mixtures @ genre_word_probs]
    )
    rows = [(f"{w:03}", f"{b:02}", int(n)) for (b, w), n in np.ndenumerate(tf) if n]
    names = [(f"name_{b // 8}", f"{b:02}", 20) for b in range(24)]
    tf = np.hstack([tf, 20 * np.eye(3).repeat(8, axis=0)])
    model = train_topic_model(create_df(spark, rows + names, COUNTS_SCHEMA), k=3)

    weights = np.reshape([row[2] for row in sorted(collect_rows(model.words))], (-1, 3))
    shares = fitted_shares = np.reshape(
        [row[2] for row in sorted(collect_rows(model.books))], (-1, 3)
    )
    for _ in range(500):
        ratios = tf / (shares @ weights.T)
        shares, weights = shares * (ratios @ weights), weights * (ratios.T @ shares)
        shares = shares / shares.sum(axis=1, keepdims=True)
        weights = weights / weights.sum(axis=0)
    assert np.abs(shares - fitted_shares).sum(axis=1).mean() / 2 < 0.03

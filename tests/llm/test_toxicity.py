"""Tests that a toxicity model trained on positive and unlabeled (PU) data classifies held-out texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support.comparing import collect_rows
from tests.support.frames import create_df
from wordloom.llm import queries, recipe
from wordloom.llm.tables import read_table
from wordloom.llm.toxicity import train, train_from_labels, with_toxicity
from wordloom.llm.toxicity_risk import (
    OccurrencePatterns,
    minimize_risk,
    pack_occurrences,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Nonsense words used as placeholders for insults in these tests.
INSULTS = ["grimlock", "snarfle", "blörg", "vexwit", "dunderpate"]


def generate_text(rng: random.Random, is_toxic: bool) -> str:
    words = generate_random_text(
        rng, rng.randrange(10, 200), 800
    ).split() + rng.choices(INSULTS, k=3 * is_toxic)
    return " ".join(rng.sample(words, len(words)))


def score_texts(spark, model, texts: list[str | None]) -> np.ndarray:
    docs = create_df(spark, enumerate(texts), DOCS_SCHEMA)
    return with_toxicity(docs, model).toArrow().sort_by("doc_id")["score"].to_numpy()


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    return create_df(
        spark, [(n, generate_text(rng, n % 10 == 0)) for n in range(3000)], DOCS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(corpus):
    """Train on 3,000 texts, using 60 of the 300 toxic ones as positives and the rest as unlabeled."""
    return train(corpus.filter("doc_id % 30 = 0"), corpus, prior=0.1, max_toxic=60)


@pytest.mark.usefixtures("like_a_cluster")
def test_sharded_training_matches_single_shard(corpus, model):
    sharded_model = train(
        corpus.filter("doc_id % 30 = 0"), corpus, 0.1, max_toxic=60, shard_entries=300
    )
    np.testing.assert_array_equal(sharded_model.cues, model.cues)
    np.testing.assert_allclose(
        [*sharded_model.weights, sharded_model.bias], [*model.weights, model.bias]
    )


def test_neutral_prefix_does_not_change_score(spark, model):
    scores = score_texts(
        spark, model, ["- so " * n + "vexwit so snarfle" for n in range(600)]
    )
    assert len(set(scores)) == 1 and scores[0] >= 0.7
    near_score, far_score = score_texts(
        spark, model, [f"vexwit {'so ' * n}snarfle" for n in (254, 255)]
    )
    assert far_score < near_score == scores[0]


def test_scores_and_gradients_match_sliding_window_reference():
    rng = np.random.default_rng(0)
    texts = [
        rng.integers(rng.choice([8, 200]), size=rng.integers(700)) for _ in range(12)
    ]
    parameters = np.append(rng.random(6), -3)
    counts = rng.integers(4, size=(2, len(texts)))

    def compute_reference_sums(parameters: np.ndarray) -> np.ndarray:
        def score(words: np.ndarray) -> float:
            windows = [
                np.bincount(words[i : i + 256], None, 6)[:6] for i in range(len(words))
            ]
            max_window_score = max(
                (window.clip(max=2) @ parameters[:-1] for window in windows), default=0
            )
            return 1 / (1 + np.exp(-max_window_score - parameters[-1]))

        return counts @ [score(words) for words in texts]

    packed = [
        pack_occurrences(words[words < 6], np.flatnonzero(words < 6)) for words in texts
    ]
    actual = OccurrencePatterns.of(pa.array(packed)).score_sums(counts, parameters)
    sums = compute_reference_sums(parameters)
    gradients = [
        (compute_reference_sums(parameters + delta) - sums) / 1e-7
        for delta in 1e-7 * np.eye(7)
    ]
    np.testing.assert_allclose(actual, np.column_stack([*gradients, sums]), atol=1e-5)


def test_minimized_risk_matches_grid_search():
    patterns = OccurrencePatterns.of(pa.array([[], [0]], pa.list_(pa.int64())))
    prior = 0.1
    frequencies = np.array([[0.2, 0.8], [0.9, 0.1]])

    def compute_reference_risk(weight: float, bias: float) -> float:
        toxic_mean, overall_mean = frequencies @ (
            1 / (1 + np.exp([-bias, -bias - weight]))
        )
        return prior * (1 - toxic_mean) + max(0, overall_mean - prior * toxic_mean)

    fitted = minimize_risk(
        lambda parameters: patterns.score_sums(frequencies, parameters),
        prior,
        np.ones(1),
        1000,
    )
    min_risk = min(
        compute_reference_risk(weight, -abs_bias)
        for weight in range(30)
        for abs_bias in range(15)
    )
    assert compute_reference_risk(*fitted) == pytest.approx(min_risk, abs=0.002)


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(1)
    predictions = (
        score_texts(spark, model, [generate_text(rng, n < 100) for n in range(400)])
        >= 0.7
    )
    assert predictions[:100].mean() >= 0.97 and predictions[100:].mean() <= 0.01


def test_detection_is_robust_to_length_case_and_punctuation(spark, model):
    long_text = generate_random_text(random.Random(2), 200_000, 800)
    clean_score, *toxic_scores = score_texts(
        spark, model, [long_text, f"{long_text} vexwit snarfle", "“BLÖRG”,Grimlock!"]
    )
    assert clean_score < 0.3 and min(toxic_scores) >= 0.7


def test_selects_rare_cue_among_many_more_frequent_neutral_words(spark):
    neutral_text = " ".join(f"w{n}" for n in range(270_000))
    # "vex" is a placeholder insult that appears in fewer toxic texts than any neutral word.
    texts = [neutral_text] * 3 + ["vex"] * 2 + [neutral_text] * 9 + ["sun"] * 136
    docs = create_df(spark, enumerate(texts), DOCS_SCHEMA)
    model = train(docs.filter("doc_id < 5"), docs, prior=5 / 150)
    assert len(model.cues) == 1
    insult_score, neutral_score = score_texts(spark, model, ["vex", "sun"])
    assert insult_score > neutral_score


def test_edge_case_rows_are_preserved_and_scored_as_non_toxic(spark, model):
    docs = with_conflicting_columns(
        create_df(spark, [(None, None), (1, ""), (1, ""), (2, "?")], DOCS_SCHEMA)
    )
    scored = with_toxicity(docs.withColumn("score", lit("stale")), model)
    assert scored.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES, "score"]
    [(score, n_rows)] = collect_rows(scored.groupBy("score").count())
    assert 0 <= score < 0.1 and n_rows == 4
    assert with_toxicity(create_df(spark, [], DOCS_SCHEMA), model).isEmpty()


@pytest.mark.parametrize("docs", [[], [(1, None), (2, ""), (None, "a"), (2, "")]])
def test_scores_fall_back_to_prior_without_cues(spark, docs):
    labels = [
        (1, 1),
        (1, 0),
        (2, 1),
        (3, 0),
        (4, 0),
        (5, 0),
        (6, 0),
        (7, None),
        (None, 1),
    ]
    model = train_from_labels(
        create_df(spark, docs, DOCS_SCHEMA), create_df(spark, labels, LABELS_SCHEMA)
    )
    np.testing.assert_allclose(
        score_texts(spark, model, ["a", None]), (2 + 1) / (6 + 2)
    )


def test_predicts_held_out_sample_labels(spark, sample_dir):
    held_out = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    labeled = held_out.join(read_table(spark, sample_dir, "labels"), "doc_id")
    confusion_matrix = Counter(collect_rows(labeled.select("toxic", "predicted")))
    assert confusion_matrix[1, 1] >= 0.75 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_label = when(recipe.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    baseline_model = recipe.train_toxicity_model(docs, labels)
    flipped_model = recipe.train_toxicity_model(
        docs, labels.withColumn("toxic", flipped_label)
    )
    np.testing.assert_array_equal(baseline_model.cues, flipped_model.cues)
    np.testing.assert_allclose(baseline_model.weights, flipped_model.weights)


def test_held_out_texts_are_used_as_unlabeled_data(spark):
    """A word present in every held-out text is frequent in the corpus, so it is not selected as a cue."""
    ids = spark.range(600).toDF("doc_id")
    is_toxic = col("doc_id") % 10 == 0
    clean_text = when(col("doc_id") % 4 == 1, "tea").otherwise("sun")
    # "vex" is a placeholder insult.
    text = (
        when(recipe.is_held_out(), "tea")
        .when(is_toxic, "tea vex")
        .otherwise(clean_text)
    )
    labels = ids.withColumn("toxic", is_toxic.cast("int"))
    model = recipe.train_toxicity_model(ids.withColumn("text", text), labels)
    common_score, neutral_score, cue_score = score_texts(
        spark, model, ["tea", "sun", "vex"]
    )
    assert len(model.cues) == 1 and common_score == neutral_score < cue_score

"""Tests quality signals against a reference, and classifier accuracy and calibration on held-out data."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm import plain
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.frames import final_plan, create_df
from wordloom.llm import quality, queries, recipe
from wordloom.llm.logistic import SparseRows, fit_logistic, sigmoid
from wordloom.llm.quality import (
    N_HASH_BUCKETS,
    QualityModel,
    hash_ngrams,
    train_quality_model,
    with_quality,
)
from wordloom.llm.tables import read_table
from wordloom.llm.text_signals import SIGNAL_NAMES

LABELS_SCHEMA = "doc_id bigint, quality int"
ZERO_WEIGHT_MODEL = QualityModel(np.zeros(N_HASH_BUCKETS), 0.0)


def test_features_are_square_roots_of_ngram_frequencies():
    texts = ["", "a", "the cat\nthe cat, the é江\U0001f600", "aaaa aaaa"]
    features = hash_ngrams(pa.array(texts))
    for text, values in zip(
        texts, np.split(features.values, np.cumsum(features.lengths))
    ):
        words = tuple(text.split())
        characters = text.replace("\n", " ") + " "
        ngram_specs = [(words, 1), (words, 2), (characters, 2), (characters, 4)]
        counts = Counter(
            x[i : i + n] for x, n in ngram_specs for i in range(len(x) - n + 1)
        )
        frequencies = [count / counts.total() for count in counts.values()]
        np.testing.assert_allclose(sorted(values**2), sorted(frequencies), rtol=1e-6)
    single_row = hash_ngrams(pa.array(texts[-1:]))
    assert single_row.slots.tolist() == features.slots[-features.lengths[-1] :].tolist()


def test_logistic_regression_matches_dense_newton_method():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(200, 6))
    labels = rng.integers(2, size=200)
    rows = SparseRows(np.full(200, 6), np.tile(np.arange(6), 200), dense.ravel())
    dense = np.column_stack([dense, np.ones(200)])
    expected = np.zeros(7)
    for _ in range(20):
        probabilities = sigmoid(dense @ expected)
        hessian = dense.T * (probabilities * (1 - probabilities)) @ dense + np.eye(7)
        expected -= np.linalg.solve(
            hessian, dense.T @ (probabilities - labels) + expected
        )
    np.testing.assert_allclose(
        fit_logistic([(rows, labels)], 6, ridge=1.0), expected, atol=1e-3
    )


def test_probabilities_are_calibrated_on_noisy_labels(spark):
    rng = random.Random(0)
    positive_rates = [0.9, 0.6, 0.1]
    # Three synthetic text styles, each with its own probability of a positive label.
    texts = [
        generate_random_text(rng, 60).replace(" ", [" ", ", ", "$$$ "][n % 3])
        for n in range(3600)
    ]
    labels = [(n, int(rng.random() < positive_rates[n % 3])) for n in range(3000)]
    docs = create_df(spark, enumerate(texts), DOCS_SCHEMA)
    scored = with_quality(
        docs, train_quality_model(docs, create_df(spark, labels, LABELS_SCHEMA))
    )
    held_out_by_style = scored.filter("doc_id >= 3000").groupBy(col("doc_id") % 3)
    means = [
        mean
        for _, mean in sorted(
            collect_rows(held_out_by_style.agg(avg("quality.probability")))
        )
    ]
    np.testing.assert_allclose(means, positive_rates, atol=0.08)


def test_predicts_held_out_sample_labels(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.filter(~recipe.is_held_out()))
    scored = with_quality(docs, model, output="verdict").filter(recipe.is_held_out())
    confusion_matrix = Counter(
        collect_rows(scored.join(labels, "doc_id").select("quality", "verdict.kept"))
    )
    assert confusion_matrix[0, False] >= 0.7 * (
        confusion_matrix[0, False] + confusion_matrix[0, True]
    )
    assert (
        confusion_matrix[0, False] + confusion_matrix[1, True]
        >= 0.9 * confusion_matrix.total()
    )


def test_sample_signals_match_reference(spark, sample_dir):
    texts = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    actual = queries.document_quality(spark, sample_dir).toArrow()
    expected = [
        (doc_id, *plain.build_quality_signal_row(text)) for doc_id, text in texts
    ]
    assert_same_rows(actual.select(["doc_id", *SIGNAL_NAMES, "base_failed"]), expected)
    predictions = collect_rows(actual.select(["base_failed", "probability", "kept"]))
    assert all(
        kept == (not failed and probability >= 0.5)
        for failed, probability, kept in predictions
    )


def test_computes_signals_for_edge_case_rows_and_preserves_columns(spark):
    rng = random.Random(0)
    repeated = " ".join(f"r{n}" for n in range(15))
    texts = [
        *[
            None,
            "",
            " \n\n \n",
            "a\r\na\na\r\n\x0b\n\x0b\na",
            "<é>\xa0江|\U0001f600 #*$%&",
        ],
        *["x " * n for n in (7, 8, 9)],
        *[generate_random_text(rng, n) for n in (19, 20, 300_000)],
        *[f"{repeated} {generate_random_text(rng, n)} {repeated}" for n in (69, 70)],
        *[generate_random_text(rng, rng.randrange(80), 2) for _ in range(100)],
    ]
    rows = [(n % 5 or None, text) for n, text in enumerate(texts)] * 2
    docs = with_conflicting_columns(create_df(spark, rows, DOCS_SCHEMA)).withColumn(
        "quality", lit("stale")
    )
    scored = (
        with_quality(docs, ZERO_WEIGHT_MODEL).select("*", "quality.*").drop("quality")
    )
    signals = {text: plain.build_quality_signal_row(text) for text in texts}
    expected = [
        (n, text, *CONFLICTING_COLUMN_NAMES, *signals[text], not signals[text][-1])
        for n, text in rows
    ]
    assert_same_rows(scored.drop("probability"), expected)
    plan = final_plan(scored.drop("text"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert with_quality(create_df(spark, [], DOCS_SCHEMA), ZERO_WEIGHT_MODEL).isEmpty()


@pytest.mark.parametrize(
    ("docs", "labels", "least", "most"),
    [
        ([], [(1, 1)], 0.5, 0.5),
        ([(1, "a"), (None, "b")], [(1, None), (None, 0)], 0.5, 0.5),
        (
            [(n, None) for n in range(9)] * 2,
            [(n % 9, n % 2) for n in range(18)],
            0,
            0.4,
        ),
    ],
)
def test_degenerate_training_data_yields_bias_only_model(
    spark, docs, labels, least, most
):
    model = train_quality_model(
        create_df(spark, docs, DOCS_SCHEMA), create_df(spark, labels, LABELS_SCHEMA)
    )
    assert not model.weights.any() and least <= sigmoid(model.bias) <= most


def test_training_sample_respects_example_and_entry_limits(spark):
    examples = spark.range(100).selectExpr("id AS draw", "sequence(1, 10) AS slots")
    assert (
        quality._limit_examples(examples, max_examples=30, max_entries=1000).count()
        == 30
    )
    assert (
        quality._limit_examples(examples, max_examples=30, max_entries=129).count()
        == 12
    )

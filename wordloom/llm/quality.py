"""Quality filtering with length and repetition rules, followed by a calibrated classifier.

The classifier is a logistic regression on hashed word and character n-grams, with case and
punctuation preserved. Each feature is the square root of its relative frequency in the text, so
every vector has unit L2 norm: long and short texts score comparably, while repetitive and varied
texts remain distinguishable.

Training runs in a single task on a bounded sample, a quarter of which is held out for probability
calibration. Scoring needs only the 2 MB of weights and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64

from wordloom.llm.buffers import (
    build_list_array,
    slice_by_bytes,
    split_batches,
    slice_texts,
)
from wordloom.llm.columns import column, with_column_evaluated_once, null_to_empty
from wordloom.llm.logistic import SparseRows, fit_calibration, fit_logistic, sigmoid
from wordloom.llm.text_signals import compute_text_signals
from wordloom.llm.words import WHITESPACE_TO_SPACE, HASH_STRIDE, find_words, hash_words
from wordloom.plans.joins import join_size_aware
from wordloom.plans.reuse import materialize

WORD_NGRAMS = (1, 2)
CHARACTER_NGRAMS = (2, 4)
HASH_BITS = 18
N_HASH_BUCKETS = 1 << HASH_BITS

_HASH_MULTIPLIER = np.uint32(HASH_STRIDE >> 32)
_CALIBRATION_INTERVAL = 4
_EXAMPLE_SCHEMA = "draw long, label int, slots array<int>, values array<float>"


class QualityModel(NamedTuple):
    """One weight per hash bucket and a bias, which together give calibrated log odds."""

    weights: np.ndarray
    bias: float


class QualityThresholds(NamedTuple):
    """Inclusive thresholds that a text must meet to pass the filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


DEFAULT_THRESHOLDS = QualityThresholds()


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 5_000,
    max_entries: int = 8_000_000,
    l2_penalty: float = 0.05,
) -> QualityModel:
    """Train a model on ``docs`` using ``labels (doc_id, quality)``, where 1 is good and 0 is poor.

    Sampling is by hash and takes at most ``max_examples`` untruncated texts, with at most
    ``max_entries`` nonzero features in total. No text has more features than there are hash
    buckets. Null labels and ids are ignored, conflicting labels resolve to poor, and duplicate rows
    count once. Null texts are treated as empty. With no examples, the model always predicts 0.5.
    """
    if max_entries < N_HASH_BUCKETS or l2_penalty <= 0:
        raise ValueError(
            f"max_entries must be at least {N_HASH_BUCKETS}, and ridge above 0"
        )
    doc_labels = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(F.min((col("quality") == 1).cast("int")).alias("label"))
    doc_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    labelled_docs = join_size_aware(
        docs.select("doc_id", "text"), sampled_labels, "doc_id", "inner"
    ).select(
        xxhash64("doc_id", "text").alias("draw"),
        "label",
        _sanitize_text("text").alias("text"),
    )
    examples = materialize(
        labelled_docs.dropDuplicates(["draw"]).mapInArrow(
            _featurize_batches, _EXAMPLE_SCHEMA
        )
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"parameter": _fit_calibrated_weights(batches, l2_penalty)}
        )

    sample = _limit_examples(examples, max_examples, max_entries).coalesce(1)
    parameters = (
        sample.mapInArrow(fit, "parameter double").toArrow()["parameter"].to_numpy()
    )
    if not len(parameters):
        return QualityModel(np.zeros(N_HASH_BUCKETS), 0.0)
    return QualityModel(parameters[:-1], float(parameters[-1]))


def with_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    output: str = "quality",
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add the struct column ``output`` with quality signals and a filter result for ``text_col``.

    The struct holds the counts from :func:`compute_text_signals`, the ``probability`` that the text
    is good, ``base_failed`` if it has too few words or too many repeated words, and ``kept`` if it
    passes those rules and meets the probability threshold.

    Null and empty texts have no words and fail. Invalid UTF-8 is treated as U+FFFD, and texts are
    never truncated. All rows, including duplicates, and other columns are preserved; an existing
    ``output`` column is replaced. Empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        weights, bias = broadcast_model.value
        logits = [hash_ngrams(chunk).times(weights) for chunk in slice_texts(texts)]
        return pa.array(sigmoid(np.concatenate(logits) + bias))

    clean_text = _sanitize_text(column(text_col))
    quality = column(output)
    signals = compute_text_signals(clean_text).withField(
        "probability", predict_probability(clean_text)
    )
    base_failed = (quality["n_words"] < thresholds.min_words) | (
        100 * quality["n_repeat_words"]
        > thresholds.max_repeat_percent * quality["n_words"]
    )
    passes_filter = ~base_failed & (
        quality["probability"] >= thresholds.min_probability
    )
    result = quality.withField("base_failed", base_failed).withField(
        "kept", passes_filter
    )
    return with_column_evaluated_once(docs, output, signals).withColumn(output, result)


def hash_ngrams(texts: pa.Array) -> SparseRows:
    """Return each text's sorted n-gram buckets and square roots of their relative frequencies."""
    words = find_words(texts, WHITESPACE_TO_SPACE)
    # Each text has a trailing space, and all whitespace has been normalized to spaces.
    n_characters = pc.utf8_length(texts).to_numpy() + 1
    characters = np.frombuffer(
        words.data.decode().encode("utf-32-le"), "<u4", n_characters.sum()
    )
    keys = np.concatenate(
        [
            *_iter_ngram_keys(
                hash_words(words).astype(np.uint32), words.per_text, WORD_NGRAMS
            ),
            *_iter_ngram_keys(characters, n_characters, CHARACTER_NGRAMS),
        ]
    )
    keys.sort()
    is_last = np.append(keys[1:] != keys[:-1], True)[: len(keys)]
    ends = np.flatnonzero(is_last)
    bounds = np.arange(len(texts) + 1, dtype=keys.dtype) << HASH_BITS
    n_ngrams, lengths = (
        np.diff(np.searchsorted(sorted_keys, bounds))
        for sorted_keys in (keys, keys[ends])
    )
    frequencies = np.diff(ends, prepend=-1) / np.repeat(n_ngrams, lengths)
    buckets = (keys[ends] & (N_HASH_BUCKETS - 1)).astype(np.int32)
    return SparseRows(lengths, buckets, np.sqrt(frequencies.astype(np.float32)))


def _iter_ngram_keys(
    tokens: np.ndarray, token_counts: np.ndarray, ngram_sizes: tuple
) -> Iterator[np.ndarray]:
    """For each size, yield ``text_index << HASH_BITS | bucket`` for every n-gram within a text."""
    text_indices = np.arange(
        len(token_counts), dtype=np.min_scalar_type(len(token_counts) << HASH_BITS)
    )
    prefixes = np.repeat(text_indices << HASH_BITS, token_counts)
    rolling_hash = np.ones(len(tokens) + 1, np.uint32)
    for size in range(1, max(ngram_sizes) + 1):
        rolling_hash = (rolling_hash[:-1] + tokens[size - 1 :]) * _HASH_MULTIPLIER
        if size in ngram_sizes:
            start_prefix = prefixes[: len(rolling_hash)]
            end_prefix = prefixes[size - 1 :]
            yield (start_prefix | rolling_hash >> (32 - HASH_BITS))[
                start_prefix == end_prefix
            ]


def _sanitize_text(text: Column | str) -> Column:
    return make_valid_utf8(null_to_empty(text))


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        lengths, buckets, values = hash_ngrams(batch["text"])
        features = {
            "slots": build_list_array(lengths, buckets),
            "values": build_list_array(lengths, values),
        }
        yield pa.record_batch(
            {"draw": batch["draw"], "label": batch["label"], **features}
        )


def _limit_examples(
    examples: DataFrame, max_examples: int, max_entries: int
) -> DataFrame:
    """Return the examples with the lowest sampling hash (``draw``) that fit within both limits."""
    sizes = (
        examples.select("draw", F.size("slots"))
        .orderBy("draw")
        .limit(max_examples)
        .collect()
    )
    running_totals = accumulate(size for _, size in sizes)
    selected_hashes = [
        sample_hash
        for (sample_hash, _), total in zip(sizes, running_totals)
        if total <= max_entries
    ]
    return examples.filter(col("draw") <= lit(max(selected_hashes, default=None)))


def _fit_calibrated_weights(
    batches: Iterator[pa.RecordBatch], l2_penalty: float
) -> np.ndarray:
    """Fit and calibrate the model, and return the weights with the bias as the last element."""

    def to_features_and_labels(rows: pa.RecordBatch) -> tuple[SparseRows, np.ndarray]:
        features = (rows[name].flatten().to_numpy() for name in ("slots", "values"))
        lengths = rows["slots"].value_lengths().to_numpy()
        return SparseRows(lengths, *features), rows["label"].to_numpy()

    train_blocks, holdout_blocks = [], []
    for batch in batches:
        for chunk in slice_by_bytes(batch, batch["slots"].value_lengths().to_numpy()):
            is_holdout = chunk["draw"].to_numpy() % _CALIBRATION_INTERVAL == 0
            train_blocks.append(to_features_and_labels(chunk.filter(~is_holdout)))
            holdout_blocks.append(to_features_and_labels(chunk.filter(is_holdout)))
    parameters = fit_logistic(train_blocks, N_HASH_BUCKETS, l2_penalty)
    logits = np.concatenate(
        [[], *(rows.times(parameters) + parameters[-1] for rows, _ in holdout_blocks)]
    )
    slope, intercept = fit_calibration(
        logits, np.concatenate([[], *(y for _, y in holdout_blocks)])
    )
    return slope * parameters + np.append(np.zeros(N_HASH_BUCKETS), intercept)

"""Toxicity scoring with positive-unlabelled (PU) learning.

Moderation yields toxic examples but few reliable clean ones, so this classifier needs no negative
labels. It minimizes the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator" (2017), which estimates the loss on clean text as the loss on all text
minus the share that the class prior attributes to toxic text:

    prior * loss(toxic as toxic) + max(0, loss(all as clean) - prior * loss(toxic as clean))

The selected features (cues) are words and word stems that are significantly more frequent in the
toxic examples than in the corpus. Each 256-word sliding window is scored by its cues, and a text
gets its maximum window score, so a long text neither dilutes toxic content nor accumulates spurious
evidence. All unlabelled text is used for both counting and training: each step aggregates the risk
and gradient over all shards to update a single model.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    ln,
    make_valid_utf8,
    size,
    xxhash64,
)

from wordloom.errors import RejectedInputError
from wordloom.llm.buffers import (
    build_list_array,
    lengths_to_row_indices,
    split_batches,
    slice_texts,
)
from wordloom.llm.columns import column
from wordloom.llm.logistic import sigmoid
from wordloom.llm.toxicity_risk import (
    WINDOW_WORDS,
    OccurrencePatterns,
    minimize_risk,
    pack_occurrences,
)
from wordloom.llm.words import find_words, make_normalization_table, hash_words
from wordloom.plans.joins import attach, join_size_aware
from wordloom.plans.reuse import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

_NORMALIZATION_TABLE = make_normalization_table(string.whitespace + string.punctuation)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]+"
_STEM_BYTES = (4, 5)
# Minimum log-likelihood ratio for a feature overrepresented in toxic texts to be selected.
_MIN_EVIDENCE = 4.0
_PREFILTER_BITS = 22
_DOC_FREQUENCY_SCHEMA = "feature long, n_texts long"
# The model is broadcast to every executor; this many features take 32 MB.
_MAX_FEATURES = 1 << 21
_COUNT_COLUMNS = ("n_toxic", "n_unlabelled")


class ToxicityModel(NamedTuple):
    """Cue hashes in ascending order, their weights, and the bias (the logit with no cues)."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


def train_from_labels(
    docs: DataFrame, labels: DataFrame, **options: int
) -> ToxicityModel:
    """Run :func:`train` on ``docs``, taking positive examples from ``labels (doc_id, toxic)``.

    The prior is estimated from the toxic fraction of the labelled ids, so these should be a random
    sample. Negative labels are used only for that estimate. Null labels and ids are ignored, and an
    id with multiple labels is toxic if any of them is.
    """
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max((col("toxic") == 1).cast("int")).alias("toxic"))
    n_toxic, n_labelled = (
        doc_labels.select(F.sum("toxic"), count("*")).fillna(0).first()
    )
    toxic_ids = doc_labels.filter(col("toxic") == 1).select("doc_id")
    toxic = join_size_aware(
        docs.select("doc_id", "text"), toxic_ids, "doc_id", "left_semi"
    )
    return train(toxic, docs, (n_toxic + 1) / (n_labelled + 2), **options)


def train(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    *,
    max_toxic: int = 20_000,
    shard_entries: int = 2_000_000,
) -> ToxicityModel:
    """Fit a model on two ``(doc_id, text)`` DataFrames.

    ``prior`` is the toxic fraction of ``unlabelled``. At most ``max_toxic`` distinct toxic examples
    are sampled by hash, and any feature found in at least two of them is a candidate cue. All of
    ``unlabelled`` is used, including duplicate rows, in shards of about ``shard_entries`` cue
    occurrences; sharding does not affect the model. Texts are never truncated, and null texts are
    treated as empty. If either input is empty or no cue is found, the model predicts the prior for
    every text.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must lie between 0 and 1")
    valid_text = make_valid_utf8("text").alias("text")
    toxic = toxic.select("doc_id", valid_text)
    unlabelled = unlabelled.select("doc_id", valid_text)
    examples, n_examples = _sample_texts(toxic, max_toxic)
    n_unlabelled = unlabelled.count()
    prior_model = ToxicityModel(
        np.empty(0, np.int64), np.empty(0), math.log(prior / (1 - prior))
    )
    if not n_examples or not n_unlabelled:
        return prior_model
    candidates = _with_corpus_counts(
        materialize(_find_candidate_features(examples)), unlabelled
    )
    cues, initial_weights = _select_features(
        candidates, n_examples, n_unlabelled, prior
    )
    if not len(cues):
        return prior_model

    train_df = examples.select("text", lit(True).alias("is_toxic"))
    train_df = train_df.union(unlabelled.select("text", lit(False)))
    patterns = train_df.groupBy(
        _build_pattern_column(train_df, cues).alias("pattern")
    ).agg(
        count_if("is_toxic").alias("n_toxic"),
        count_if(~train_df.is_toxic).alias("n_unlabelled"),
    )
    n_texts = np.array([[n_examples], [n_unlabelled]])
    parameters = _fit_weights(patterns, shard_entries, n_texts, prior, initial_weights)
    return ToxicityModel(cues, parameters[:-1], float(parameters[-1]))


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "score"
) -> DataFrame:
    """Add an ``output`` column with a toxicity score from 0 to 1, based only on the full ``text``.

    Null and empty texts score the same as any text without cues, and long texts get their maximum
    window score. All rows, including duplicates, and all other columns are preserved; an existing
    ``output`` column is replaced. Empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        cues, weights, bias = broadcast_model.value
        max_sums, _ = OccurrencePatterns.of(
            _compute_patterns(texts, cues)
        ).worst_windows(weights)
        return pa.array(sigmoid(max_sums + bias))

    # Mark the UDF nondeterministic so a filter on the score does not make Spark evaluate it twice.
    return docs.withColumn(
        output, toxicity.asNondeterministic()(make_valid_utf8(column(text)))
    )


def _sample_texts(docs: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """Return the texts of up to ``limit`` distinct rows with the lowest hashes, and their count."""
    hashed = docs.select(xxhash64("doc_id", "text").alias("draw"), "text")
    deduplicated, n_rows = materialize_with_count(hashed.dropDuplicates(["draw"]))
    if n_rows <= limit:
        return deduplicated, n_rows
    [max_hash] = (
        deduplicated.select("draw")
        .orderBy("draw")
        .limit(limit)
        .agg(F.max("draw"))
        .first()
    )
    return deduplicated.filter(col("draw") <= max_hash), limit


def _find_candidate_features(examples: DataFrame) -> DataFrame:
    """Return ``(feature, in_examples)`` for each feature found in at least two ``examples``."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            features, row_indices, _ = _extract_features(batch["text"])
            yield _count_doc_frequencies(features, row_indices)

    counts = examples.select("text").mapInArrow(count_features, _DOC_FREQUENCY_SCHEMA)
    totals = counts.groupBy("feature").agg(F.sum("n_texts").alias("in_examples"))
    return totals.filter(col("in_examples") > 1)


def _with_corpus_counts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``in_corpus``, the document frequency of ``feature`` in ``docs``, or null if absent.

    A fixed-size prefilter drops most non-candidates before the shuffle, with no false negatives.
    """
    low_bits = col("feature").bitwiseAND((1 << _PREFILTER_BITS) - 1).alias("bits")
    candidate_bits = candidates.select(low_bits).distinct().toArrow()["bits"].to_numpy()
    prefilter = docs.sparkSession.sparkContext.broadcast(
        _build_prefilter(candidate_bits)
    )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            features, row_indices, _ = _extract_features(batch["text"])
            may_match = prefilter.value[features & (len(prefilter.value) - 1)]
            yield _count_doc_frequencies(features[may_match], row_indices[may_match])

    counts = docs.select("text").mapInArrow(count_features, _DOC_FREQUENCY_SCHEMA)
    totals = counts.groupBy("feature").agg(F.sum("n_texts").alias("in_corpus"))
    return attach(candidates, totals, "feature")


def _count_doc_frequencies(
    features: np.ndarray, row_indices: np.ndarray
) -> pa.RecordBatch:
    """Return each distinct feature with the number of texts that contain it."""
    distinct, feature_ids = np.unique(features, return_inverse=True)
    counts = np.bincount(
        _deduplicate_per_text(feature_ids, row_indices), minlength=len(distinct)
    )
    return pa.record_batch({"feature": distinct, "n_texts": counts})


def _select_features(
    candidates: DataFrame, n_examples: int, n_unlabelled: int, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features overrepresented in toxic examples, sorted, and their initial weights.

    A well-supported, mostly toxic cue gets a high initial weight. This keeps it predictive in short
    texts, even if its training examples had so many other cues that the loss never depended on it.
    """
    observed = col("in_examples")
    expected = coalesce("in_corpus", lit(1)) * float(n_examples) / n_unlabelled
    evidence = observed * ln(observed / expected) - (observed - expected)
    toxic_share = least(prior * observed / expected, lit(1.0))
    cues = candidates.filter((observed > 2 * expected) & (evidence >= _MIN_EVIDENCE))
    initial_weight = (ln(evidence) * toxic_share).alias("guess")
    cues, n_cues = materialize_with_count(cues.select("feature", initial_weight))
    if n_cues > _MAX_FEATURES:
        raise RejectedInputError(
            f"{n_cues} cues are too many for one model; lower max_toxic"
        )
    table = cues.toArrow().sort_by("feature")
    return table["feature"].to_numpy(), table["guess"].to_numpy()


def _fit_weights(
    patterns: DataFrame,
    shard_entries: int,
    n_texts: np.ndarray,
    prior: float,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Fit the weights and bias with one Spark job per step, or in one task for a single shard."""
    patterns, n_entries = materialize_with_metric(patterns, F.sum(size("pattern") + 1))
    shards = patterns.coalesce(math.ceil(n_entries / shard_entries))

    def unpack_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[OccurrencePatterns, np.ndarray]]:
        for batch in batches:
            counts = np.array(
                [batch[name].to_numpy() for name in _COUNT_COLUMNS], float
            )
            yield OccurrencePatterns.of(batch["pattern"]), counts

    def fit_single_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached = list(unpack_batches(batches))

        def mean_scores(parameters: np.ndarray) -> np.ndarray:
            return (
                sum(texts.score_sums(counts, parameters) for texts, counts in cached)
                / n_texts
            )

        yield pa.record_batch(
            {"value": minimize_risk(mean_scores, prior, initial_weights, n_texts[0, 0])}
        )

    def distributed_mean_scores(parameters: np.ndarray) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(_COUNT_COLUMNS), len(parameters) + 1))
            for texts, counts in unpack_batches(batches):
                sums += texts.score_sums(counts, parameters)
            yield pa.record_batch(
                {"index": np.arange(sums.size), "value": sums.ravel()}
            )

        partial_sums = shards.mapInArrow(sum_partition, "index long, value double")
        totals = (
            partial_sums.groupBy("index").agg(F.sum("value").alias("value")).toArrow()
        )
        return (
            totals.sort_by("index")["value"].to_numpy().reshape(len(_COUNT_COLUMNS), -1)
            / n_texts
        )

    if n_entries <= shard_entries:
        return (
            shards.mapInArrow(fit_single_shard, "value double")
            .toArrow()["value"]
            .to_numpy()
        )
    return minimize_risk(distributed_mean_scores, prior, initial_weights, n_texts[0, 0])


def _build_pattern_column(docs: DataFrame, cues: np.ndarray) -> Column:
    """Return a column that applies :func:`_compute_patterns` to the ``text`` column."""
    broadcast_cues = docs.sparkSession.sparkContext.broadcast(cues)

    @arrow_udf("array<long>")
    def pattern(texts: pa.Array) -> pa.Array:
        return _compute_patterns(texts, broadcast_cues.value)

    return pattern("text")


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, row index and position of each word and each stem shorter than its word.

    Positions are word offsets, with a full window of padding between consecutive texts.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    words = find_words(normalized, _NORMALIZATION_TABLE)
    hashes = [hash_words(words)]
    source_indices = [np.arange(len(words.starts))]
    for length in _STEM_BYTES:
        longer = np.flatnonzero(words.lengths > length)
        stems = words._replace(
            starts=words.starts[longer], lengths=np.full(len(longer), length)
        )
        hashes.append(~hash_words(stems))
        source_indices.append(longer)
    word_indices = np.concatenate(source_indices)
    row_indices = lengths_to_row_indices(words.per_text)[word_indices]
    return (
        np.concatenate(hashes).view(np.int64),
        row_indices,
        word_indices + row_indices * WINDOW_WORDS,
    )


def _build_prefilter(hashes: np.ndarray) -> np.ndarray:
    """Build a bitmap of the low bits of ``hashes``, so most non-matches can skip the lookup."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[hashes & (len(prefilter) - 1)] = True
    return prefilter


def _match_features(
    texts: pa.Array, cues: np.ndarray, prefilter: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index in ``cues``, row index and position of every cue occurrence."""
    features, row_indices, positions = _extract_features(texts)
    candidates = np.flatnonzero(prefilter[features & (len(prefilter) - 1)])
    distinct, inverse = np.unique(features[candidates], return_inverse=True)
    cue_indices = np.searchsorted(cues, distinct).clip(max=len(cues) - 1)[inverse]
    is_match = cues[cue_indices] == features[candidates]
    return (
        cue_indices[is_match],
        row_indices[candidates[is_match]],
        positions[candidates[is_match]],
    )


def _deduplicate_per_text(
    feature_ids: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    pairs = np.sort(row_indices << 32 | feature_ids)
    return pairs[np.diff(pairs, prepend=-1) != 0] & 0xFFFFFFFF


def _compute_patterns(texts: pa.Array, cues: np.ndarray) -> pa.Array:
    """Return each text's occurrence pattern, which is independent of its first cue's offset."""
    prefilter, patterns = _build_prefilter(cues), []
    for chunk in slice_texts(texts):
        cue_indices, row_indices, positions = _match_features(chunk, cues, prefilter)
        lengths = np.bincount(row_indices, minlength=len(chunk))
        patterns.append(
            build_list_array(lengths, pack_occurrences(cue_indices, positions))
        )
    return pa.concat_arrays(patterns)

"""Word segmentation for text with missing spaces, based on the corpus's own word counts.

A *run* is a token longer than the maximum word length. It is split into the most likely sequence of
segments, where a segment is a corpus word or a single character, scored by its frequency. The
lexicon stays in a DataFrame and is joined to the substrings of the runs; only the best-path search
over each run's candidate segments happens in Python.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    left,
    length,
    lit,
    ln,
    map_from_entries,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    zeroifnull,
)

from wordloom.functions.text import WORD_SEPARATOR
from wordloom.operators.corpus import LINE_KEY, tokenize_with_context
from wordloom.operators.counts import count_words
from wordloom.plans.joins import attach
from wordloom.plans.reuse import materialize, materialize_with_metric

DEFAULT_MAX_WORD_CHARS = 12

_WORD_CHAR_PATTERN = f"[^{WORD_SEPARATOR[1:]}"
_SEGMENTATION_TYPE = pa.struct([("split_text", pa.string()), ("score", pa.float64())])


def segment_long_words(
    lines: DataFrame, max_word_chars: int = DEFAULT_MAX_WORD_CHARS
) -> DataFrame:
    """Segment each word longer than ``max_word_chars``.

    Returns ``(file_id, line_no, pos, split_text, score)``. A segment scores
    ``ln((n + 1) / (total + 1))``, where ``n`` is its word count and ``total`` is the count of all
    words except runs. ``score`` is the highest sum of segment scores. Lines are deduplicated first.
    """
    if max_word_chars < 1:
        raise ValueError("max_word_chars must be at least 1")
    lines = lines.select(*LINE_KEY, "text").distinct()
    is_run = length("word") > max_word_chars
    lexicon, total = materialize_with_metric(
        count_words(lines, []).filter(~is_run), F.sum("tf")
    )
    runs = tokenize_with_context(
        lines.filter(_has_long_word(max_word_chars)), LINE_KEY
    ).filter(is_run)
    runs = materialize(runs.drop("line").withColumn("run", unhex(sha2("word", 256))))

    substrings = _explode_substrings(
        runs.select("run", "word").distinct(), max_word_chars
    )
    candidates = attach(substrings, lexicon, "word").filter(
        col("tf").isNotNull() | (length("word") == 1)
    )
    score = ln((zeroifnull("tf") + 1) / (total + 1)).alias("score")
    choices = sort_array(collect_list(struct("start", "word", score)))
    segment_udf = arrow_udf(_segment_batch, "split_text string, score double")
    segmentations = candidates.groupBy("run").agg(choices.alias("choices"))
    segmentations = segmentations.select("run", segment_udf("choices").alias("cut"))
    return attach(runs, segmentations, "run").select(*LINE_KEY, "pos", "cut.*")


def apply_segmentations(
    lines: DataFrame, splits: DataFrame, max_word_chars: int = DEFAULT_MAX_WORD_CHARS
) -> DataFrame:
    """Return all ``lines`` with runs replaced by their ``splits`` and everything else unchanged."""
    map_entry = struct(replace("split_text", lit(" "), lit("")), "split_text")
    replacement_map = map_from_entries(collect_set(map_entry))
    replacements = splits.groupBy(*LINE_KEY).agg(replacement_map.alias("_cuts"))
    tokens = regexp_extract_all(
        "text", lit(f"{_WORD_CHAR_PATTERN}+|{WORD_SEPARATOR}+"), 0
    )
    replaced_tokens = transform(
        tokens, lambda token: coalesce(col("_cuts")[token], token)
    )
    has_run = _has_long_word(max_word_chars)
    updated = attach(lines.filter(has_run), replacements, list(LINE_KEY))
    updated = updated.withColumn("text", array_join(replaced_tokens, "")).select(
        *lines.columns
    )
    return lines.filter(~has_run).union(updated)


def _has_long_word(max_word_chars: int) -> Column:
    return coalesce("text", lit("")).rlike(
        f"{_WORD_CHAR_PATTERN}{{{max_word_chars + 1}}}"
    )


def _explode_substrings(runs: DataFrame, max_chars: int) -> DataFrame:
    """Return ``(run, start, word)`` for each substring of up to ``max_chars`` characters.

    Substrings are sliced from a character array, which allows constant-time access to any offset.
    """
    char_arrays = runs.select("run", split("word", "").alias("chars"))
    starts = char_arrays.withColumn(
        "start", explode(sequence(lit(0), size("chars") - 1))
    )
    lookahead = array_join(F.slice("chars", col("start") + 1, max_chars), "").alias(
        "ahead"
    )
    windows = starts.select("run", "start", lookahead)
    lengths = windows.withColumn("n", explode(sequence(lit(1), length("ahead"))))
    return lengths.select("run", "start", left("ahead", "n").alias("word"))


def _segment_batch(choices: pa.Array) -> pa.Array:
    columns = (run.values.flatten() for run in choices)
    results = [
        _find_best_segmentation(
            *(x.to_numpy(zero_copy_only=False).tolist() for x in arrays)
        )
        for arrays in columns
    ]
    return pa.array(results, _SEGMENTATION_TYPE)


def _find_best_segmentation(
    starts: list[int], words: list[str], scores: list[float]
) -> tuple[str, float]:
    """Find a run's highest-scoring segmentation (Viterbi). Candidates must be sorted by start."""
    end = starts[-1] + 1
    best = [(0.0, "")] + [(-math.inf, "")] * end
    for start, word, score in zip(starts, words, scores):
        word_end = start + len(word)
        best[word_end] = max(best[word_end], (best[start][0] + score, word))
    score, backtrace = best[end][0], []
    while end:
        backtrace.append(best[end][1])
        end -= len(backtrace[-1])
    return " ".join(reversed(backtrace)), score

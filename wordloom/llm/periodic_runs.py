"""Detect and collapse periodic runs: word spans that repeat the same sequence consecutively.

Generated and scraped text often ends in such a loop. Under one of two opposite word orderings,
every run has a Lyndon root that is the longest Lyndon word at its position (Bannai et al., "The
'Runs' Theorem", 2017), so two candidates per word are enough. Each is extended right using the
suffix tree of the text and left using that of the reversed text, which finds runs of any period.

Texts are processed within their partitions, without a shuffle. Suffix trees are expensive, so they
are skipped for texts that provably have no run because no short word n-gram occurs often enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    coalesce,
    col,
    expr,
    format_string,
    get,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from wordloom.llm.buffers import build_list_array, lengths_to_row_indices, slice_texts
from wordloom.llm.columns import column, with_column_evaluated_once
from wordloom.llm.suffix_tree import SuffixTree
from wordloom.llm.words import (
    WHITESPACE_TO_SPACE,
    build_coverage_mask,
    find_words,
    factorize_words,
    find_repeated_windows,
)
from wordloom.naming import make_unique_name

_RUN_FIELDS = ("start", "length", "period")
_SEARCH_RESULT_SCHEMA = (
    "struct<runs array<struct<start long, length long, period long>>, shortened binary>"
)


def with_periodic_runs(
    docs: DataFrame,
    text_col: str = "text",
    *,
    min_words: int = 24,
    min_repeats: int = 3,
) -> DataFrame:
    """Add the periodic ``runs`` in ``text_col`` and a ``collapsed`` text without their repeats.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a span that
    cannot be extended in either direction with its smallest period, and is at least ``min_words``
    words and ``min_repeats`` periods long. ``runs`` lists ``(start, length, period)`` sorted by
    start, then period; runs may overlap or nest. Collapsing removes every word after the first
    period of any run, along with its preceding whitespace, and leaves the rest unchanged.

    Null and empty texts have no runs and are unchanged. Texts are never truncated, and the search
    uses a few hundred bytes of memory per word. All rows, including duplicates, and other columns
    are preserved; existing ``runs`` and ``collapsed`` columns are replaced. Empty input gives
    empty output.
    """
    if min_repeats < 2 or min_words < 1:
        raise ValueError("min_repeats must be at least 2, and min_words at least 1")

    @arrow_udf(_SEARCH_RESULT_SCHEMA)
    def find_runs_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_find_runs_in_batch(x, min_words, min_repeats) for x in slice_texts(texts)]
        )

    result_col = make_unique_name("found")
    collapsed = coalesce(col(result_col)["shortened"].cast("string"), column(text_col))
    result_df = with_column_evaluated_once(
        docs, result_col, find_runs_udf(column(text_col))
    )
    return result_df.withColumns(
        {"runs": col(result_col)["runs"], "collapsed": collapsed}
    ).drop(result_col)


def get_most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the most periods (compared exactly, first wins ties), or null if none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Return each document's run count, most repeated run, and run and collapsed-text digests."""

    def format_run(run: Column) -> Column:
        return format_string("%s,%s,%s\n", *[run[name] for name in _RUN_FIELDS])

    normalized_text = trim(regexp_replace("collapsed", r"\s{2,}+|[\t-\r]", " "))
    return with_column_evaluated_once(
        runs_df, "best", get_most_repeated_run("runs")
    ).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "best.*",
        expr("1000 * best.length div best.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2(coalesce(normalized_text, lit("")), 256).alias("collapsed_sha256"),
    )


def find_runs(symbols: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Return ``(start, length, period)`` rows, sorted by start, then period.

    Each row describes one run in ``symbols``, whose values must be positive.
    """
    n = len(symbols)
    forward_tree = SuffixTree(symbols)
    reverse_tree = SuffixTree(symbols[::-1])
    ends = np.array(
        [
            _find_next_smaller_suffixes(ranks.tolist())
            for ranks in (forward_tree.ranks, -forward_tree.ranks)
        ]
    )
    root = np.nonzero(ends < n)[1]
    end = ends[ends < n]
    period = end - root
    n_left = reverse_tree.common_lengths(n - root, n - end)
    length = n_left + period + forward_tree.common_lengths(root, end)
    is_run = length >= np.maximum(min_length, min_repeats * period)
    runs = np.column_stack([root - n_left, length, period])[is_run]
    _, unique_indices = np.unique(runs[:, 0] * n + runs[:, 2], return_index=True)
    return runs[unique_indices]


def _find_next_smaller_suffixes(ranks: list[int]) -> list[int]:
    """Return each position's next lower-ranked suffix, where its longest Lyndon word ends."""
    ends, stack = [len(ranks)] * len(ranks), []
    for position, rank in enumerate(ranks):
        while stack and ranks[stack[-1]] > rank:
            ends[stack.pop()] = position
        stack.append(position)
    return ends


def _find_runs_in_batch(texts: pa.Array, min_words: int, min_repeats: int) -> pa.Array:
    """Return each text's runs and its collapsed bytes, which are null if it has no runs."""
    words = find_words(texts, WHITESPACE_TO_SPACE)
    # Prefilter: a run's leading window of this size recurs in each of its first min_repeats periods.
    windows = find_repeated_windows(words, -(-min_words // min_repeats), min_repeats)
    n_runs = np.zeros(len(texts), np.int64)
    collapsed_texts = [None] * len(texts)
    runs = [np.empty((0, len(_RUN_FIELDS)), np.int64)]
    for row in np.unique(lengths_to_row_indices(words.per_text)[windows]):
        row_words = find_words(texts[row : row + 1], WHITESPACE_TO_SPACE)
        runs.append(find_runs(factorize_words(row_words), min_words, min_repeats))
        if len(runs[-1]):
            content = texts[row].as_buffer()
            n_runs[row] = len(runs[-1])
            collapsed_texts[row] = _collapse_repeats(
                content, row_words.starts + row_words.lengths, runs[-1]
            )
    run_structs = pa.StructArray.from_arrays(np.concatenate(runs).T, _RUN_FIELDS)
    result_arrays = [
        build_list_array(n_runs, run_structs),
        pa.array(collapsed_texts, pa.binary()),
    ]
    return pa.StructArray.from_arrays(result_arrays, ["runs", "shortened"])


def _collapse_repeats(
    content: pa.Buffer, word_ends: np.ndarray, runs: np.ndarray
) -> bytes:
    start, length, period = runs.T
    keep_mask = ~build_coverage_mask(start + period, start + length, len(word_ends) + 1)
    n_bytes = np.diff(word_ends, prepend=0, append=len(content))
    return np.frombuffer(content, np.uint8)[np.repeat(keep_mask, n_bytes)].tobytes()

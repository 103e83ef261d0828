"""Text quality signals: word, symbol and repetition counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wordloom.llm.buffers import lengths_to_offsets, get_string_buffers, slice_texts
from wordloom.llm.columns import WORD_PATTERN
from wordloom.llm.words import (
    WHITESPACE_TO_SPACE,
    build_coverage_mask,
    find_words,
    find_repeated_windows,
)

SIGNAL_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
# Bytes 0x80 to 0xBF are UTF-8 continuation bytes.
_IS_SPACE_OR_CONTINUATION = bytes(
    WHITESPACE_TO_SPACE[byte] == 0x20 or 0x80 <= byte < 0xC0 for byte in range(256)
)


def compute_text_signals(text: Column) -> Column:
    """Return a struct of counts over all of ``text``, which must be valid UTF-8 and not null.

    ``n_words`` counts words delimited by ASCII whitespace and ``word_chars`` their code points.
    ``n_symbols`` counts the characters in ``#*$%&|<>``. ``n_dup_lines`` counts lines that contain a
    word and duplicate an earlier line. ``n_repeat_words`` counts words covered by an eight-word
    window that occurs more than once in the text.
    """

    @arrow_udf(f"struct<{', '.join(f'{name} long' for name in SIGNAL_NAMES)}>")
    def signals(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_count_signals(chunk) for chunk in slice_texts(texts)])

    return signals(text)


def _count_signals(texts: pa.Array) -> pa.Array:
    words = find_words(texts, WHITESPACE_TO_SPACE)
    data, offsets = get_string_buffers(texts)
    windows = find_repeated_windows(words, REPEAT_WINDOW_WORDS, times=2)
    is_repeat = build_coverage_mask(
        windows, windows + REPEAT_WINDOW_WORDS, len(words.starts)
    )

    def count_bytes(table: bytes) -> np.ndarray:
        return _count_flags_per_row(
            np.frombuffer(data.tobytes().translate(table), bool), offsets
        )

    counts = [
        words.per_text,
        np.diff(offsets) - count_bytes(_IS_SPACE_OR_CONTINUATION),
        count_bytes(_IS_SYMBOL),
        _count_duplicate_lines(texts),
        _count_flags_per_row(is_repeat, lengths_to_offsets(words.per_text)),
    ]
    return pa.StructArray.from_arrays(counts, SIGNAL_NAMES)


def _count_flags_per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    row_indices = line_lists.value_parent_indices().to_numpy()
    has_word = pc.match_substring_regex(lines, WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    pairs = np.sort(
        (row_indices << 32 | lines.dictionary_encode().indices.to_numpy())[has_word]
    )
    return np.bincount(pairs[1:][pairs[1:] == pairs[:-1]] >> 32, minlength=len(texts))

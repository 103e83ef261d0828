"""Vectorized tokenization and word hashing for batches of texts, run on the executors."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordloom.llm.buffers import (
    mix,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    get_string_buffers,
)

_SPACE_BYTE = 0x20
# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
HASH_STRIDE = 0x9E3779B97F4A7C15
# Translation table that maps ASCII whitespace to spaces and leaves all other bytes unchanged.
WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """The words in a batch of texts, stored as spans of a single byte buffer."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray


def make_normalization_table(separators: str) -> bytes:
    """Build a translation table that lowercases A-Z and maps the ASCII ``separators`` to spaces."""
    source_chars = string.ascii_uppercase + separators
    return bytes.maketrans(
        source_chars.encode(), string.ascii_lowercase.ljust(len(source_chars)).encode()
    )


def find_words(texts: pa.Array, translation_table: bytes) -> WordSpans:
    """Split ``texts`` on spaces after applying ``translation_table``. Null texts have no words."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    raw, offsets = get_string_buffers(terminated)
    # Pad the buffer so the hash can load eight bytes from any position.
    data = raw.tobytes().translate(translation_table) + b" " * 8
    in_word = np.frombuffer(data, np.uint8) != _SPACE_BYTE
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2]
    return WordSpans(
        data, starts, ends - starts, np.diff(np.searchsorted(starts, offsets))
    )


def hash_words(words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word."""
    uint64_view = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=1)

    def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunk = uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
        return mix(chunk + remaining.astype(np.uint64) * HASH_STRIDE)

    hashes = hash_chunks(words.starts, words.lengths)
    long_word_idx = np.flatnonzero(words.lengths > 8)
    n_extra_chunks = (words.lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_extra_chunks)
    offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunk_hashes = hash_chunks(
        words.starts[word_idx] + offsets, words.lengths[word_idx] - offsets
    )
    hashes[long_word_idx] += np.add.reduceat(
        chunk_hashes, lengths_to_offsets(n_extra_chunks)[:-1]
    )
    return hashes


def factorize_words(words: WordSpans) -> np.ndarray:
    """Encode words as 1-based integer IDs. Two words share an ID only if they are equal."""
    data = np.frombuffer(words.data, np.uint8)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(words.lengths)),
        pa.py_buffer(data[data != _SPACE_BYTE]),
    ]
    word_array = pa.Array.from_buffers(pa.large_binary(), len(words.starts), buffers)
    return word_array.dictionary_encode().indices.to_numpy().astype(np.uint64) + 1


def find_repeated_windows(words: WordSpans, width: int, times: int) -> np.ndarray:
    """Return the start index of each ``width``-gram occurring at least ``times`` times in its text."""
    hashes = np.append(hash_words(words), np.zeros(width, np.uint64))
    window_hashes = mix(lengths_to_row_indices(words.per_text))
    for shift in range(width):
        window_hashes *= HASH_STRIDE
        window_hashes += hashes[shift : shift - width]
    starts = concat_ranges(
        lengths_to_offsets(words.per_text)[:-1],
        np.maximum(words.per_text - width + 1, 0),
    )
    starts = starts[np.argsort(window_hashes[starts])]
    keys = window_hashes[starts]
    run_lengths = np.diff(
        np.flatnonzero(keys[1:] != keys[:-1]), prepend=-1, append=len(keys) - 1
    )
    return starts[np.repeat(run_lengths >= times, run_lengths)]


def build_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, n_words: int
) -> np.ndarray:
    """Return a mask of the ``n_words`` positions covered by any interval ``[start, end)``."""
    start_counts, end_counts = (
        np.bincount(bounds, minlength=n_words + 1) for bounds in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:n_words] > 0

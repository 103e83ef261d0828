"""The work of the Jaccard join inside tasks: shingle sets, their segments, and exact overlaps.

:mod:`wordloom.llm.jaccard` explains the method and holds its plan.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wordloom.llm.buffers import (
    build_list_array,
    union_components,
    mix,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    split_batches,
    slice_texts,
)
from wordloom.llm.words import (
    HASH_STRIDE,
    find_words,
    make_normalization_table,
    hash_words,
    factorize_words,
)

SET_SCHEMA = (
    "doc_id long, n_shingles long, high long, low long, need_even long, need_odd long"
)
SEGMENT_SCHEMA = "key long, doc_id long"
ENTRY_SCHEMA = "key long, member long, is_deletion boolean, segment int, spare int"
LINK_SCHEMA = (
    "doc_id long, linked_id long, member long, linked_member long, n_links long"
)

_NORMALIZATION_TABLE = make_normalization_table("\t\n\v\f\r")
# Segments beyond the pigeonhole's minimum, so that a set can do without its most common ones.
_EXTRA_SEGMENT_RATIO = 0.15
_MAX_MATRIX_CELLS = 1 << 22

Batches = Iterator[pa.RecordBatch]


class _Segments(NamedTuple):
    """All segments of some sets in one band each, and the segment of each of their shingles."""

    owner: np.ndarray
    number: np.ndarray
    content: np.ndarray
    shingles: np.ndarray
    segment_of_shingle: np.ndarray


class ShingleScheme(NamedTuple):
    """Shingles of ``n_words`` words, and the least Jaccard similarity that links two sets."""

    n_words: int
    threshold: Fraction

    def describe_sets(self, batches: Batches) -> Batches:
        """Per text its set's size and 128-bit digest, and the private segments that clear it.

        A set is in one band, or in two adjacent ones, so "even" and "odd" tell them apart.
        """
        for batch in split_batches(batches, "text"):
            shingles, sizes = self._hashed_sets(batch["text"])
            columns = {"doc_id": batch["doc_id"], "n_shingles": sizes}
            for name, values in (("high", shingles), ("low", mix(shingles))):
                running = np.append(np.uint64(0), np.cumsum(values))
                columns[name] = np.diff(running[lengths_to_offsets(sizes)]).view(
                    np.int64
                )
            own_band = _get_size_band(sizes)
            top_band = _get_size_band(self._largest_partner(sizes))
            need = self._largest_partner(sizes) - sizes + 1
            for parity, name in enumerate(("need_even", "need_odd")):
                columns[name] = need * (
                    (own_band % 2 == parity) | (top_band % 2 == parity)
                )
            yield pa.record_batch(columns)

    def filled_segments(self, batches: Batches) -> Batches:
        """The key of every segment that holds a shingle; its last bit is that of the band."""
        for batch in split_batches(batches, "text"):
            shingles, sizes = self._hashed_sets(batch["text"])
            for band, segments in self._in_both_bands(shingles, sizes):
                is_filled = np.zeros(len(segments.owner), bool)
                is_filled[segments.segment_of_shingle] = True
                owner = segments.owner[is_filled]
                keys = _hash_to_keys(segments.content[is_filled]) & ~1 | band[owner] & 1
                yield pa.record_batch(
                    {"key": keys, "doc_id": batch["doc_id"].take(owner)}
                )

    def index_entries(self, batches: Batches) -> Batches:
        """The key of every segment, empty ones too, and of every segment less one shingle.

        A set probes only in its own band. There ``spare`` says how many of its probes, two for
        each segment, it may leave out and still meet every partner no larger than itself. The last
        bit of a key tells whether it stands for no shingle at all.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        for batch in split_batches(batches, "text"):
            shingles, sizes = self._hashed_sets(batch["text"])
            most_differences = (
                2 * sizes * (denominator - numerator) // (denominator + numerator)
            )
            for band, segments in self._in_both_bands(shingles, sizes):
                spare = 2 * self._n_segments(band) - (most_differences + 1)
                n_whole = len(segments.owner)
                holder = segments.segment_of_shingle
                content = np.append(
                    segments.content, segments.content[holder] - segments.shingles
                )
                segment = np.append(np.arange(n_whole), holder)
                owner = segments.owner[segment]
                n_held = np.bincount(holder, minlength=n_whole)
                is_empty = np.append(n_held == 0, n_held[holder] == 1)
                columns = {
                    "key": _hash_to_keys(content) & ~1 | is_empty,
                    "member": batch["member"].take(owner),
                    "is_deletion": np.arange(len(segment)) >= n_whole,
                    "segment": segments.number[segment].astype(np.int32),
                    "spare": pa.array(
                        spare, pa.int32(), mask=band != _get_size_band(sizes)
                    ).take(owner),
                }
                yield pa.record_batch(columns)

    def shingle_hashes(self, text: str) -> Column:
        """The hashes of the distinct shingles of the column ``text``."""

        @arrow_udf("array<long>")
        def hashes(texts: pa.Array) -> pa.Array:
            sets = map(self._hashed_sets, slice_texts(texts))
            return pa.concat_arrays(
                [build_list_array(n, held.view(np.int64)) for held, n in sets]
            )

        return hashes(text)

    def verify_tile(self, tile: pa.Table) -> pa.Table:
        """Per text with a similar one in the tile: the smallest id it reaches, and its links.

        The words themselves are compared here, not their hashes. A link counts by the other text's
        ``n_copies``, and only towards the opposite ``side``, which for side 0 is the same one.
        """
        tile = tile.sort_by("doc_id")
        overlaps, sizes = self._overlaps(tile["text"].combine_chunks())
        unions = sizes[:, None] + sizes - overlaps
        is_link = (
            overlaps * self.threshold.denominator >= unions * self.threshold.numerator
        )
        np.fill_diagonal(is_link, False)
        roots = union_components(np.arange(len(sizes)), *np.nonzero(is_link))
        side = tile["side"].to_numpy()
        findings = {
            "doc_id": tile["doc_id"],
            "linked_id": tile["doc_id"].take(roots),
            "member": tile["member"],
            "linked_member": tile["member"].take(roots),
            "n_links": (is_link & (side[:, None] == -side))
            @ tile["n_copies"].to_numpy(),
        }
        return pa.table(findings).filter(is_link.any(axis=1))

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator

    def _n_segments(self, band: np.ndarray) -> np.ndarray:
        limit = 2 << band
        return (
            (self._largest_partner(limit) - limit) * (1 + _EXTRA_SEGMENT_RATIO)
        ).astype(np.int64) + 2

    def _windows(
        self, words: np.ndarray, per_text: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words with zeros after each text, where in them shingles start, and how many do."""
        starts = lengths_to_offsets(per_text + self.n_words - 1)
        padded = np.zeros(starts[-1] + self.n_words, np.uint64)
        padded[concat_ranges(starts[:-1], per_text)] = words
        counts = np.maximum(per_text - self.n_words + 1, per_text > 0)
        return padded, concat_ranges(starts[:-1], counts), counts

    def _hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of the distinct shingles of each text, laid end to end, and their numbers."""
        words = find_words(texts, _NORMALIZATION_TABLE)
        padded, starts, counts = self._windows(hash_words(words), words.per_text)
        rolled = padded[: -self.n_words].copy()
        for shift in range(1, self.n_words):
            rolled *= HASH_STRIDE
            rolled += padded[shift : shift - self.n_words]
        shingles = mix(rolled[starts])
        offsets = lengths_to_offsets(counts)
        for of_one_text in np.split(shingles, offsets[1:-1]):
            of_one_text.sort()
        is_new = np.ones(len(shingles) + 1, bool)
        is_new[1:-1] = shingles[1:] != shingles[:-1]
        is_new[offsets] = True
        repeats_before = np.searchsorted(np.flatnonzero(~is_new), offsets)
        return shingles[is_new[:-1]], counts - np.diff(repeats_before)

    def _in_both_bands(
        self, shingles: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, _Segments]]:
        """All sets cut for their own band, then for the next band those with partners in it."""
        own_band = _get_size_band(sizes)
        top_band = _get_size_band(self._largest_partner(sizes))
        for band, is_in in ((own_band, sizes > 0), (top_band, top_band != own_band)):
            n_segments = self._n_segments(band) * is_in
            n_held = sizes * is_in
            held = shingles[np.repeat(is_in, sizes)]
            number = (held >> 32).view(np.int64) * np.repeat(n_segments, n_held) >> 32
            segment = np.repeat(lengths_to_offsets(n_segments)[:-1], n_held) + number
            owner = lengths_to_row_indices(n_segments)
            numbers = concat_ranges(0, n_segments)
            # A sum of hashes stands for a subset, and a subtraction deletes one of its shingles.
            content = (band[owner] << 32 | numbers).view(np.uint64) * HASH_STRIDE
            np.add.at(content, segment, held)
            yield band, _Segments(owner, numbers, content, held, segment)

    def _overlaps(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of shingles that each two different texts share, and the sizes of the sets."""
        words = find_words(texts, _NORMALIZATION_TABLE)
        padded, starts, counts = self._windows(factorize_words(words), words.per_text)
        shingles = padded[starts]
        for shift in range(1, self.n_words):
            longer = pa.array(shingles << 32 | padded[starts + shift])
            shingles = longer.dictionary_encode().indices.to_numpy().astype(np.uint64)
        entries = np.sort(
            shingles.view(np.int64) << 32 | lengths_to_row_indices(counts)
        )
        entries = entries[np.diff(entries, prepend=-1) != 0]
        shingle = entries >> 32
        text = entries & 0xFFFFFFFF
        sizes = np.bincount(text, minlength=len(texts))

        is_shared = np.bincount(shingle) > 1
        kept = is_shared[shingle]
        column = (np.cumsum(is_shared) - 1)[shingle[kept]]
        text = text[kept]
        overlaps = np.zeros((len(texts), len(texts)), np.int64)
        n_columns = is_shared.sum()
        width = _MAX_MATRIX_CELLS // len(texts)
        for first in range(0, n_columns, width):
            some = slice(*np.searchsorted(column, [first, first + width]))
            holds = np.zeros((len(texts), min(width, n_columns - first)), np.float32)
            holds[text[some], column[some] - first] = 1
            overlaps += (holds @ holds.T).astype(np.int64)
        return overlaps, sizes


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    """Band ``b`` holds the sizes from ``2^b`` to below twice that."""
    return np.frexp(np.maximum(sizes, 1))[1].astype(np.int64) - 1


def _hash_to_keys(contents: np.ndarray) -> np.ndarray:
    return mix(contents).view(np.int64)

"""NumPy views of Arrow columns, and arithmetic on rows of unequal length, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Arrays derived from this much text stay near the processor's cache.
_SLICE_BYTES = 1 << 19


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of the rows starts when they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """The number of its row for every element of rows laid end to end."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers from each start on, as many as its length says, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def build_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """``values`` cut into lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without nulls, and each row's offset into them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_batches(
    batches: Iterable[pa.RecordBatch], text: str
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about half a megabyte in the column ``text``, or one text."""
    for batch in batches:
        yield from slice_by_bytes(
            batch, pc.binary_length(batch[text]).fill_null(0).to_numpy()
        )


def slice_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """The same texts in slices of about half a megabyte, or of one text."""
    return slice_by_bytes(texts, pc.binary_length(texts).fill_null(0).to_numpy())


def slice_by_bytes(rows: pa.RecordBatch | pa.Array, n_bytes: np.ndarray) -> Iterator:
    """``rows`` in consecutive, non-empty slices whose ``n_bytes`` make about half a megabyte."""
    slice_numbers = lengths_to_offsets(n_bytes)[:-1] // _SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_numbers, prepend=-1))
    for start, end in pairwise([*starts, len(rows)]):
        yield rows.slice(start, end - start)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the finalizer of SplitMix64."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Every node's smallest fellow, given those so far and links from ``left`` to ``right``."""
    roots = roots.copy()
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((higher := roots[roots]) != roots).any():
            roots = higher
    return roots

"""Split a sequence of files into the parts of a multipart upload, and read those parts."""

from __future__ import annotations

import io
import math
from bisect import bisect_right
from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

from pyarrow.fs import FileSystem

_BUFFER_BYTES = 8 << 20
# Bounds the work a task retry repeats, unless the store's part count limit forces larger parts.
_PREFERRED_PART_BYTES = 128 << 20


class PartLimits(NamedTuple):
    """A store's multipart upload limits. The last part may be below the minimum size."""

    min_part_bytes: int
    max_part_bytes: int
    max_parts: int


class ByteRange(NamedTuple):
    """A range of bytes in the file at ``uri``."""

    uri: str
    start: int
    length: int


class UploadPart(NamedTuple):
    """An upload part: its 1-based ``number``, ``offset`` in the target, and source ``spans``."""

    number: int
    offset: int
    spans: list[ByteRange]

    @property
    def size(self) -> int:
        """The size of the part in bytes."""
        return sum(span.length for span in self.spans)

    def open(self) -> io.BufferedReader:
        """Open the part as a seekable stream that holds only one buffer in memory."""
        return io.BufferedReader(_ByteRangeReader(self.spans), _BUFFER_BYTES)


def plan_parts(
    file_sizes: Mapping[str, int], limits: PartLimits, n_cores: int
) -> list[UploadPart]:
    """Plan equal-sized parts covering ``file_sizes``, a mapping of URI to size in bytes.

    Small files are combined and large files are split. Empty input produces one empty part.
    """
    total_bytes = sum(file_sizes.values())
    target_size = max(
        min(total_bytes / n_cores, _PREFERRED_PART_BYTES),
        total_bytes / limits.max_parts,
        1,
    )
    aligned_size = (
        math.ceil(target_size / limits.min_part_bytes) * limits.min_part_bytes
    )
    part_size = min(aligned_size, limits.max_part_bytes)
    if total_bytes > part_size * limits.max_parts:
        raise ValueError(
            f"{total_bytes} bytes are more than this store takes in one file"
        )
    parts = [
        UploadPart(n, offset, [])
        for n, offset in enumerate(range(0, total_bytes or 1, part_size), start=1)
    ]
    offset = 0
    for uri, n_bytes in file_sizes.items():
        start = 0
        while start < n_bytes:
            length = min(n_bytes - start, part_size - offset % part_size)
            parts[offset // part_size].spans.append(ByteRange(uri, start, length))
            start, offset = start + length, offset + length
    return parts


class _ByteRangeReader(io.RawIOBase):
    def __init__(self, spans: list[ByteRange]) -> None:
        self._spans = spans
        self._offsets = list(accumulate((span.length for span in spans), initial=0))
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = offset + (0, self._position, self._offsets[-1])[whence]
        return self._position

    def readall(self) -> bytes:
        return b"".join(iter(lambda: self.read(_BUFFER_BYTES), b""))

    def readinto(self, buffer: memoryview) -> int:
        span_index = bisect_right(self._offsets, self._position) - 1
        if span_index == len(self._spans):
            return 0
        span = self._spans[span_index]
        span_offset = self._position - self._offsets[span_index]
        n_bytes = min(len(buffer), span.length - span_offset)
        fs, path = FileSystem.from_uri(span.uri)
        with fs.open_input_file(path) as file:
            data = file.read_at(n_bytes, span.start + span_offset)
        if len(data) < n_bytes:
            raise EOFError(f"{span.uri} is shorter than it was")
        buffer[:n_bytes] = data
        self._position += n_bytes
        return n_bytes

"""Read index files of any size and line length in chunks of complete postings.

Each byte range of a file is read by one task, and a line belongs to the range in which it starts.
A task holds only a few chunks in memory, regardless of line length. Executors open the files
directly through PyArrow, on a mount, HDFS or an object store. The files must not be compressed.
"""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, split
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordloom.errors import RejectedInputError
from wordloom.functions.formats import POSTING_PATTERN
from wordloom.functions.text import decode_utf8
from wordloom.sources.filesystem import Location, to_client_uri
from wordloom.sources.line_files import BYTE_ORDER_MARK, LF

CHUNK_BYTES = 1 << 20
RANGE_BYTES = 64 << 20

_BOM_BYTES = BYTE_ORDER_MARK.encode()
_BUFFER_BYTES = 4 << 20
# A word or posting still unterminated after this many bytes is malformed, and buffering stops.
_MAX_NAME_BYTES = 64 << 20
# Book names contain no colon, so the last count followed by "; " ends the last complete posting.
_COMPLETE_POSTINGS = re.compile(rb"(?s)(?:.*:[0-9]+; )?")
_VALID_POSTINGS = re.compile(f"(?:{POSTING_PATTERN})++".encode())
# File extensions that Spark's text source decompresses automatically.
_COMPRESSED_EXTENSIONS = (".bz2", ".deflate", ".gz", ".lz4", ".snappy", ".zst")

# Takes (stream, end offset, chunk size) and yields rows for the lines that start between the
# stream's current position and the end offset.
RangeReader = Callable[[BinaryIO, int, int], Iterator[tuple]]


def read_index_chunks(
    spark: SparkSession,
    folder: str,
    piece_bytes: int = CHUNK_BYTES,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read ``(word, n_before, postings_text)`` from the index files or shards under ``folder``.

    A line longer than ``piece_bytes`` is split into rows of complete postings, with ``n_before``
    counting the preceding postings. A line with no tab or a truncated posting fails the job.
    """
    fields = "word binary, n_before long, postings_text binary"
    chunks_df = _read_ranges(
        spark, folder, _iter_posting_chunks, fields, piece_bytes, range_bytes
    )
    string_columns = {
        name: col(name).cast("string") for name in ("word", "postings_text")
    }
    return chunks_df.drop("source_file").withColumns(string_columns)


def read_raw_line_chunks(
    spark: SparkSession,
    folder: str,
    piece_bytes: int = CHUNK_BYTES,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read ``(source_file, raw_line, in_damaged_line)`` from unvalidated files under ``folder``.

    A valid line longer than ``piece_bytes`` is split into shorter lines for the same word,
    preserving its postings. It is validated in full first, since an error anywhere invalidates the
    whole line. A malformed long line is returned verbatim in chunks flagged ``in_damaged_line``.
    Short lines are left to :func:`wordloom.operators.postings.validate_index_lines`, which also
    respects that flag.
    """
    fields = "lines binary, in_damaged_line boolean"
    blocks_df = _read_ranges(
        spark, folder, _iter_blocks, fields, piece_bytes, range_bytes
    )
    line = explode(split(decode_utf8(col("lines")), LF))
    return blocks_df.select("source_file", line.alias("raw_line"), "in_damaged_line")


def _read_ranges(
    spark: SparkSession,
    folder: str,
    read: RangeReader,
    fields: str,
    piece_bytes: int,
    range_bytes: int,
) -> DataFrame:
    """Apply ``read`` to each byte range and return its rows as ``source_file`` plus ``fields``."""
    if piece_bytes < 1 or range_bytes <= len(_BOM_BYTES):
        raise ValueError(
            f"piece_bytes must be at least 1, and range_bytes over {len(_BOM_BYTES)}"
        )
    schema = StructType.fromDDL(f"source_file string, {fields}")
    arrow_schema = to_arrow_schema(schema)

    def read_range(source_file: str, start: int, length: int) -> Iterator[tuple]:
        if source_file.endswith(_COMPRESSED_EXTENSIONS):
            raise RejectedInputError(
                f"{source_file} is compressed and cannot be read in ranges"
            )
        fs, path = FileSystem.from_uri(to_client_uri(source_file))
        with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as stream:
            end = min(start + range_bytes, length)
            _seek_first_line(stream, start, end)
            yield from ((source_file, *row) for row in read(stream, end, piece_bytes))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_range in (row for batch in batches for row in batch.to_pylist()):
            yield from _to_record_batches(read_range(**file_range), arrow_schema)

    source = str(Location(spark, folder).resolved())
    files_df = spark.read.load(source, "binaryFile", recursiveFileLookup=True).where(
        "length > 0"
    )
    ranges_df = files_df.select(
        col("_metadata.file_path").alias("source_file"),
        explode(sequence(lit(0), col("length") - 1, lit(range_bytes))).alias("start"),
        "length",
    )
    partitioned_df = ranges_df.repartitionByRange(
        ranges_df.count() or 1, "source_file", "start"
    )
    return partitioned_df.mapInArrow(read_partition, schema)


def _seek_first_line(stream: BinaryIO, start: int, end: int) -> None:
    """Seek to the first line that starts in the range, or to the range's end if there is none."""
    if not start:
        stream.seek(
            len(_BOM_BYTES) if stream.read(len(_BOM_BYTES)) == _BOM_BYTES else 0
        )
        return
    stream.seek(start - 1)
    while skipped := stream.readline(min(_BUFFER_BYTES, end - stream.tell())):
        if skipped.endswith(b"\n"):
            return


def _iter_posting_chunks(
    stream: BinaryIO, end: int, piece_bytes: int
) -> Iterator[tuple[bytes, int, bytes]]:
    while stream.tell() < end:
        yield from _parse_line_chunks(stream, piece_bytes)


def _iter_blocks(
    stream: BinaryIO, end: int, piece_bytes: int
) -> Iterator[tuple[bytes, bool]]:
    """Yield short lines in blocks for Spark to split, so Python parses only the long lines."""
    parse_chunks = partial(_parse_line_chunks, stream, piece_bytes, may_end_file=True)
    while (start := stream.tell()) < end and (
        block := stream.read(min(piece_bytes, end - start))
    ):
        lines, line_end, _ = block.rpartition(b"\n")
        stream.seek(start + len(lines) + len(line_end))
        if line_end:
            yield lines, False
            continue
        is_valid = _are_chunks_valid(parse_chunks())
        stream.seek(start)
        if is_valid:
            yield from (
                (word + b"\t" + postings, False) for word, _, postings in parse_chunks()
            )
        else:
            yield from (
                (chunk, True) for chunk in _iter_raw_chunks(stream, piece_bytes)
            )


def _parse_line_chunks(
    stream: BinaryIO, piece_bytes: int, may_end_file: bool = False
) -> Iterator[tuple[bytes, int, bytes]]:
    """Parse one line into ``(word, n_before, postings)`` chunks, raising if it is malformed."""
    word, n_before, buffer = None, 0, b""
    while chunk := stream.readline(piece_bytes):
        buffer += chunk
        if word is None and b"\t" in chunk:
            word, buffer = buffer.split(b"\t", 1)
        if word is not None and (postings := _COMPLETE_POSTINGS.match(buffer)[0]):
            yield word, n_before, postings
            n_before = n_before + postings.count(b":")
            buffer = buffer[len(postings) :]
        if buffer.endswith(b"\n") or len(buffer) > _MAX_NAME_BYTES:
            break
    if not n_before or not (buffer == b"\n" or may_end_file and not buffer):
        raise RejectedInputError(
            f"an index line is damaged at {word!r:.80} {buffer[:80]!r}"
        )


def _are_chunks_valid(pieces: Iterator[tuple[bytes, int, bytes]]) -> bool:
    try:
        return all(
            word and _VALID_POSTINGS.fullmatch(postings) for word, _, postings in pieces
        )
    except RejectedInputError:
        return False


def _iter_raw_chunks(stream: BinaryIO, piece_bytes: int) -> Iterator[bytes]:
    while (chunk := stream.readline(piece_bytes)) not in (b"", b"\n"):
        yield chunk.removesuffix(b"\n")
        if chunk.endswith(b"\n"):
            return


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffered_rows, n_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        n_bytes += sum(len(value) for value in row if isinstance(value, (bytes, str)))
        if n_bytes >= _BUFFER_BYTES:
            yield pa.record_batch(list(zip(*buffered_rows)), schema=schema)
            buffered_rows, n_bytes = [], 0
    if buffered_rows:
        yield pa.record_batch(list(zip(*buffered_rows)), schema=schema)

"""Read and write web archives (WARC 1.1) as DataFrames of chunks.

A record of any size is a sequence of rows ``(record_id, chunk_no, ...)``, each holding a bounded
chunk of its payload. The reader and writer stream these rows and never buffer a whole record. Each
row carries the payload's running length and digest, so a record's last row covers the full payload.

Executors open the archives directly through PyArrow, on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import math
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    sha2,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from wordloom.llm.columns import column
from wordloom.plans.partitions import get_shuffle_partitions
from wordloom.plans.reuse import materialize
from wordloom.sources.filesystem import Location

# ``warc_head`` and ``http_head`` are the raw header blocks, including the terminating blank line.
# ``http_head`` is empty for records that contain no HTTP message.
CHUNK_SCHEMA = (
    "record_id string, chunk_no long, is_last boolean, warc_head string, http_head binary,"
    " data binary, bytes_so_far long, sha256_so_far string"
)
CHUNK_BYTES = 1 << 16

_CHUNK_ARRAY_SCHEMA = (
    "array<struct<data binary, bytes_so_far long, sha256_so_far string>>"
)
_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 24
_BATCH_BYTES = 1 << 22


def extract_header_field(name: str, header: Column | str = "warc_head") -> Column:
    """Return the value of a field in a header block, or null if it is missing or empty."""
    return nullif(regexp_extract(header, _build_field_pattern(name), 1), lit(""))


def split_into_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Explode the binary ``payload`` column into chunk rows. An empty payload yields one chunk."""

    def iter_chunks(payload: pa.Buffer) -> Iterator[tuple]:
        digest = hashlib.sha256()
        for start in range(0, len(payload), chunk_bytes):
            digest.update(data := payload[start : start + chunk_bytes])
            yield data.to_pybytes(), start + len(data), digest.hexdigest()

    @arrow_udf(_CHUNK_ARRAY_SCHEMA)
    def split_payloads(payloads: pa.Array) -> pa.Array:
        chunk_lists = [
            list(iter_chunks(value.as_buffer())) if value.is_valid else None
            for value in payloads
        ]
        return pa.array(chunk_lists, chunks_type)

    chunks_type = to_arrow_type(DataType.fromDDL(_CHUNK_ARRAY_SCHEMA))
    payload = col("payload")
    n_bytes = length("payload")
    single_chunk = array(struct(payload, n_bytes, sha2(payload, 256))).cast(
        _CHUNK_ARRAY_SCHEMA
    )
    chunks = coalesce(
        split_payloads(when(n_bytes > chunk_bytes, payload)), single_chunk
    )
    other_cols = [column(name) for name in records.columns if name != "payload"]
    exploded = records.select(
        *other_cols,
        n_bytes.alias("bytes_in_all"),
        posexplode(chunks).alias("chunk_no", "data"),
    )
    is_last = col("data.bytes_so_far") == col("bytes_in_all")
    return exploded.select(*other_cols, "chunk_no", is_last.alias("is_last"), "data.*")


def write_archives(chunks: DataFrame, folder: str, *, level: int = 1) -> DataFrame:
    """Write each partition of ``chunks`` to a file in a new ``folder``; return each file ``path``.

    Each record is a separate gzip member, as indexing tools expect, compressed at ``level``. A
    record's chunks must be contiguous and in order, as produced by the reader and
    :func:`split_into_chunks`; after a shuffle, partition by ``record_id`` and sort. Each file is
    written to a temporary path and renamed once complete, and a retried task overwrites it, so
    executor loss leaves no duplicate or partial records. A chunk that does not match its running
    digest fails the job.
    """
    target = Location(chunks.sparkSession, folder)
    target.require_unused()
    target.make_folder()
    uri = target.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressed = _iter_gzip_members(batches, level)
        if (first := next(compressed, None)) is None:
            return
        task, (fs, output_dir) = TaskContext.get(), FileSystem.from_uri(uri)
        name = f"part-{task.partitionId():05d}.warc.gz"
        temp_path = f"{output_dir}/.{name}.{task.taskAttemptId()}.open"
        with fs.open_output_stream(temp_path, None, _BATCH_BYTES) as stream:
            stream.writelines(chain([first], compressed))
        fs.move(temp_path, f"{output_dir}/{name}")
        yield pa.record_batch({"path": [f"{uri}/{name}"]})

    projected = chunks.select(*StructType.fromDDL(CHUNK_SCHEMA).names).drop(
        "bytes_so_far"
    )
    return materialize(projected.mapInArrow(write_partition, "path string"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of every ``.warc`` and ``.warc.gz`` file under ``folder``."""
    files = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return files.load(folder).select(col("_metadata.file_path").alias("path"))


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read all records from the file URIs in the ``path`` column as chunk rows.

    The payload is the raw body for an HTTP message, and the entire content block for any other
    record. A corrupt or truncated file fails the job.
    """
    schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for row in _read_file(path, chunk_bytes):
                rows.append(row)
                n_bytes += (
                    len(row["warc_head"]) + len(row["http_head"]) + len(row["data"])
                )
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    paths = archives.select("path")
    n_tasks = max(1, min(paths.count(), 8 * get_shuffle_partitions(paths)))
    return paths.repartitionByRange(n_tasks, "path").mapInArrow(
        read_partition, CHUNK_SCHEMA
    )


def _build_field_pattern(name: str) -> str:
    return rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"


def _parse_header_field(name: str, header: str) -> str:
    match = re.search(_build_field_pattern(name), header)
    return match[1] if match else ""


def _iter_gzip_members(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[bytes]:
    """Yield the compressed bytes of an archive, validating chunk order and digests."""
    compressor = digest = expected_key = None
    for batch in batches:
        for row in zip(*batch.columns):
            (
                record_id,
                chunk_no,
                is_last,
                warc_head,
                http_head,
                data,
                expected_digest,
            ) = (v.as_py() for v in row)
            if (record_id, chunk_no) != (expected_key or (record_id, 0)):
                raise ValueError(
                    f"chunk {chunk_no} of record {record_id} is out of order"
                )
            if chunk_no == 0:
                compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
                digest = hashlib.sha256()
                yield compressor.compress(warc_head.encode() + http_head)
            digest.update(data)
            if digest.hexdigest() != expected_digest:
                raise ValueError(
                    f"chunk {chunk_no} of {record_id} does not match its digest"
                )
            yield compressor.compress(data)
            if is_last:
                yield compressor.compress(_RECORD_END) + compressor.flush()
            expected_key = None if is_last else (record_id, chunk_no + 1)
    if expected_key:
        raise ValueError(f"record {expected_key[0]} lacks chunk {expected_key[1]}")


def _read_file(uri: str, chunk_bytes: int) -> Iterator[dict]:
    fs, path = FileSystem.from_uri(quote(uri, safe="%/:@"))
    with fs.open_input_stream(path, None, _BATCH_BYTES) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw)
            if path.endswith(".gz")
            else io.BufferedReader(raw)
        )
        while header := _read_header(stream).decode(errors="replace"):
            if (
                not header.startswith("WARC/")
                or not _parse_header_field("Content-Length", header).strip().isdigit()
            ):
                raise ValueError(f"{uri} has no WARC record at {header[:40]!r}")
            yield from _read_block(stream, header, chunk_bytes)


def _read_header(stream: BinaryIO, max_bytes: float = math.inf) -> bytes:
    """Read up to and including the first blank line, stopping early after ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(min(max_bytes, _MAX_HEADER_BYTES + 1) - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    if len(header) > _MAX_HEADER_BYTES:
        raise ValueError(f"a header block is longer than {_MAX_HEADER_BYTES} bytes")
    return bytes(header)


def _read_block(stream: BinaryIO, header: str, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunk rows of the record whose ``header`` was just read from ``stream``."""
    record_id = _parse_header_field("WARC-Record-ID", header)
    content_length = int(_parse_header_field("Content-Length", header))
    is_http = (
        _parse_header_field("Content-Type", header)
        .lower()
        .startswith("application/http")
    )
    http_head = _read_header(stream, content_length) if is_http else b""
    n_bytes = content_length - len(http_head)
    digest = hashlib.sha256()
    for chunk_no, start in enumerate(range(0, max(n_bytes, 1), chunk_bytes)):
        end = min(start + chunk_bytes, n_bytes)
        data = stream.read(end - start)
        if len(data) < end - start or end == n_bytes and stream.read(4) != _RECORD_END:
            raise ValueError(f"record {record_id} does not end where its header says")
        digest.update(data)
        yield {
            "record_id": record_id,
            "chunk_no": chunk_no,
            "is_last": end == n_bytes,
            "warc_head": header,
            "http_head": http_head,
            "data": data,
            "bytes_so_far": end,
            "sha256_so_far": digest.hexdigest(),
        }

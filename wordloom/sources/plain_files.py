"""Fallback line reader for files that Spark's text source mishandles because of their names.

Spark decompresses a file based on its extension, regardless of content, and never lists names
ending in ``._COPYING_``. Executors read such files through PyArrow instead, in bounded-size splits.
"""

from __future__ import annotations

import codecs
import io
from collections.abc import Iterator, Mapping
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, greatest, lit, sequence

from wordloom.sources.filesystem import Location

SPLIT_BYTES = 32 << 20
_LINES_PER_BATCH = 4096


def read_plain_files(
    spark: SparkSession,
    folder: str,
    sizes: Mapping[str, int],
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Return ``(file_name, text)`` for each line of the files in ``sizes``, a name-to-size map.

    ``text`` is binary. A line belongs to the split in which it starts.
    """
    uri = Location(spark, folder).uri()

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            name, start = split["file_name"], split["start"]
            lines = _lines(f"{uri}/{quote(name)}", start, start + split_bytes)
            while line_batch := list(islice(lines, _LINES_PER_BATCH)):
                yield pa.record_batch(
                    {"file_name": [name] * len(line_batch), "text": line_batch}
                )

    files = spark.createDataFrame(
        pa.table({"file_name": [*sizes], "size": [*sizes.values()]})
    )
    offsets = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(split_bytes))
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = min(len(sizes), n_cores) + sum(sizes.values()) // split_bytes
    splits = files.select("file_name", explode(offsets).alias("start")).repartition(
        n_tasks
    )
    return splits.mapInArrow(read_splits, "file_name string, text binary")


def _lines(uri: str, start: int, end: int) -> Iterator[bytes]:
    """Yield the lines that start in the byte range ``[start, end)``, without line endings."""
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as file:
        position = max(start - 1, 0)
        file.seek(position)
        # Latin-1 maps bytes to characters one to one, and the wrapper handles LF, CRLF and CR.
        reader = io.TextIOWrapper(
            io.BufferedReader(file, 1 << 20), "latin-1", newline=""
        )
        if start:
            position += len(reader.readline())
        while position < end and (line := reader.readline().encode("latin-1")):
            text = line if position else line.removeprefix(codecs.BOM_UTF8)
            if text:
                yield text.rstrip(b"\r\n")
            position += len(line)

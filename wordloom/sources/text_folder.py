"""Read folders of book files as ``(file_name, text)``, with one row per line.

Text is decoded as UTF-8: a leading byte-order mark is stripped and invalid sequences become U+FFFD.
Lines end at LF, CRLF or a lone CR. Hidden files (names starting with ``_`` or ``.``) are ignored.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    regexp_extract,
    replace,
    substring,
    url_decode,
)

from wordloom.functions.text import decode_utf8
from wordloom.sources.filesystem import Location
from wordloom.sources.plain_files import read_plain_files

# Spark's text source decompresses files with these extensions, regardless of their content.
_CODEC_EXTENSIONS = ("bz2", "deflate", "gz", "gzip", "lz4", "snappy", "zst", "zstd")

# Spark's file listing skips names with this suffix.
_COPYING_SUFFIX = "._COPYING_"


def read_text_folder(
    spark: SparkSession, folder: str, *, decompress: bool = False
) -> DataFrame:
    """Read the lines of all files in ``folder``. A filter on ``file_name`` prunes whole files.

    Large files are split across tasks. File extensions are ignored unless ``decompress`` is set,
    in which case ``.gz``, ``.bz2`` and similar files are decompressed on read.
    """
    lines = _read_text_lines(spark, [folder])
    if decompress:
        return _union_plain_files(lines, folder, find_skipped_files(spark, folder))
    codec_globs = [
        "".join(f"[{char}{char.upper()}]" for char in ext) for ext in _CODEC_EXTENSIONS
    ]
    suffixes = ",".join([*codec_globs, _COPYING_SUFFIX[1:]])
    fallback_files = Location(spark, folder).file_sizes(f"[^._]*.{{{suffixes}}}")
    has_codec_ext = lower(regexp_extract("file_name", r"\.(\w+)\z", 1)).isin(
        *_CODEC_EXTENSIONS
    )
    return _union_plain_files(lines.filter(~has_codec_ext), folder, fallback_files)


def read_text_files(
    spark: SparkSession, folder: str, sizes: Mapping[str, int]
) -> DataFrame:
    """Read the lines of the files in ``sizes``, a name-to-size map, without listing ``folder``."""
    codec_suffixes = tuple(f".{extension}" for extension in _CODEC_EXTENSIONS)
    fallback_files = {
        name: size
        for name, size in sizes.items()
        if name.endswith(_COPYING_SUFFIX) or name.lower().endswith(codec_suffixes)
    }
    escaped_names = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", name)
        for name in sizes.keys() - fallback_files
    ]
    lines = _read_text_lines(spark, [f"{folder}/{name}" for name in escaped_names])
    return _union_plain_files(lines, folder, fallback_files)


def find_skipped_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return a name-to-size map of the non-hidden files in ``folder`` that Spark skips."""
    return Location(spark, folder).file_sizes(f"[^._]*{_COPYING_SUFFIX}")


def watch_files(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream ``(file_name, length)`` for each file that appears in ``folder``, regardless of age.

    A micro-batch can list a file more than once. Spark's file source duplicates a batch's files
    when any of their names contains a bracket or wildcard, so it is unsafe for reading their lines.
    """
    files = spark.readStream.load(
        folder,
        "binaryFile",
        "path string, modificationTime timestamp, length bigint, content binary",
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )
    return _select_visible_files(files, "length")


def write_files(files: DataFrame, folder: str) -> None:
    """Write each ``(file_name, file_bytes)`` row to ``folder``, byte for byte, on the executors.

    Each file is written under a temporary name and renamed once complete, so neither a retried
    task nor a stream watching the folder sees a partial file.
    """
    location = Location(files.sparkSession, folder)
    location.make_folder()
    uri = location.uri()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(
                batch["file_name"].to_pylist(), batch["file_bytes"]
            ):
                if "/" in name:
                    raise ValueError(f"{name!r} is not a base name")
                temp_path = f"{root}/.partial-{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as sink:
                    sink.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{name}")
            yield batch.select(["file_name"])

    valid_df = files.filter(~col("file_name").isin(".", "..")).select(
        "file_name", "file_bytes"
    )
    valid_df.mapInArrow(write_batches, "file_name string").write.format("noop").mode(
        "append"
    ).save()


def _select_visible_files(files: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``file_name`` and ``columns``, excluding hidden files."""
    # Spark percent-encodes the name but leaves "+" alone, which decoding would turn into a space.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    named_df = files.select(file_name.alias("file_name"), *columns)
    return named_df.filter(~substring("file_name", 1, 1).isin("_", "."))


def _read_text_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    return _select_visible_files(
        spark.read.text(paths), decode_utf8(col("value")).alias("text")
    )


def _union_plain_files(
    lines: DataFrame, folder: str, sizes: Mapping[str, int]
) -> DataFrame:
    if not sizes:
        return lines
    plain_lines = read_plain_files(lines.sparkSession, folder, sizes)
    return lines.union(plain_lines.withColumn("text", decode_utf8(col("text"))))

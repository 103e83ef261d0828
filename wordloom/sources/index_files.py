"""Read and write index files: ``word<TAB>postings`` lines sorted by word, optionally sharded.

The writers take ``(word, postings_text)``. If a ``piece`` column is present, a word may span any
number of rows, which are streamed to its line in ``piece`` order and never concatenated in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, format_string, lit, pmod, xxhash64

from wordloom.functions.formats import (
    format_keyed_line,
    extract_line_value,
    extract_line_word,
)
from wordloom.functions.text import decode_utf8
from wordloom.sources import line_files, streamed_lines

DEFAULT_SHARDS = 8


def write_index(index_df: DataFrame, folder: str) -> int:
    """Write the index to a new ``folder``, globally sorted by word across its files."""
    if "piece" in index_df.columns:
        return streamed_lines.write_lines_from_chunks(index_df, folder)
    sorted_df = index_df.select("word", "postings_text").orderBy("word")
    return line_files.write_lines(
        sorted_df, format_keyed_line("word", "postings_text"), folder
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(word, postings_text)`` from the files written by :func:`write_index`."""
    return line_files.read_lines(spark, folder).select(*_entry_columns())


def read_raw_index_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read unvalidated ``(source_file, raw_line)`` rows from all index files under ``folder``."""
    lines_df = spark.read.text(folder, lineSep=line_files.LF, recursiveFileLookup=True)
    return lines_df.select(
        col("_metadata.file_path").alias("source_file"),
        decode_utf8(col("value")).alias("raw_line"),
    )


def shard_id(word: Column, n_shards: int) -> Column:
    """Return the shard ID for ``word``, determined only by the word and the shard count."""
    return pmod(xxhash64(word), lit(n_shards)).cast("int")


def write_shards(
    index_df: DataFrame, folder: str, n_shards: int = DEFAULT_SHARDS
) -> int:
    """Write the index to a new ``folder``, partitioned as ``shard=0`` and up and sorted by word.

    A shard can span multiple part files, so the shard count does not limit parallelism.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    shard = shard_id(col("word"), n_shards)
    if "piece" in index_df.columns:
        return streamed_lines.write_lines_from_chunks(
            index_df, folder, format_string("shard=%s/", shard)
        )
    entries_df = index_df.select("word", "postings_text", shard.alias("shard"))
    first_words_df = entries_df.groupBy("shard").agg(
        F.min("word").alias("word"), lit(True).alias("opens_shard")
    )
    # The broadcast side has only one row per shard.
    flagged_df = entries_df.join(broadcast(first_words_df), ["shard", "word"], "left")
    return line_files.write_lines(
        flagged_df.orderBy("shard", "word"),
        format_keyed_line("word", "postings_text"),
        folder,
        subfolders="shard",
        opens_file=line_files.is_first_in_partition() | col("opens_shard"),
    )


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(word, postings_text, shard, line_no)``, with lines numbered within each shard."""
    lines_df = line_files.read_numbered_lines(spark, folder, subfolders="shard")
    return lines_df.select(*_entry_columns(), "shard", "line_no")


def find_in_shards(
    spark: SparkSession, folder: str, word: str, n_shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Look up ``(word, postings_text)`` for one word, pruning the scan to its shard."""
    lines_df = line_files.read_lines(spark, folder, subfolders="shard")
    shard_df = lines_df.filter(col("shard") == shard_id(lit(word), n_shards))
    return shard_df.select(*_entry_columns()).filter(col("word") == word)


def _entry_columns() -> list[Column]:
    return [
        extract_line_word("line").alias("word"),
        extract_line_value("line").alias("postings_text"),
    ]

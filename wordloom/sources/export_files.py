"""Read and write export files: ``word<TAB>average`` lines with no header or quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, sha1, when

from wordloom.functions.doubles import double_to_text
from wordloom.functions.formats import (
    format_keyed_line,
    extract_line_value,
    extract_line_word,
)
from wordloom.sources import line_files


def write_export(averages_df: DataFrame, folder: str) -> int:
    """Write ``(word, avg_count)`` to a new ``folder``, sorted by word, with LF line endings."""
    return line_files.write_lines(
        averages_df.orderBy("word", "avg_count"), _format_line(), folder
    )


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(word, avg_text)`` exactly as written by :func:`write_export`."""
    return line_files.read_lines(spark, folder).select(*_fields())


def write_export_file(averages_df: DataFrame, path: str, order_by: str = "word") -> int:
    """Write ``(word, avg_count)`` as a single file with CRLF line endings, overwriting ``path``."""
    sorted_df = averages_df.orderBy(order_by)
    return line_files.write_single_file(
        sorted_df, _format_line(), path, line_end=line_files.CRLF
    )


def read_export_file(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(line_no, word, avg_text)`` exactly as written by :func:`write_export_file`."""
    lines_df = line_files.read_numbered_lines(spark, path, line_end=line_files.CRLF)
    return lines_df.select("line_no", *_fields())


def restore_export_files(lines_df: DataFrame, folder: str) -> None:
    """Restore archived ``(source_file, raw_line)`` rows as text files under a new ``folder``.

    The output is partitioned by source file, and a large file is written by multiple tasks. The
    partition value is a hash because an escaped file name can exceed the file system's limit.
    """
    line = coalesce("raw_line", lit(""))
    # Prepend an empty line, which the loader skips, so a leading U+FEFF is not mistaken for a BOM.
    padding = when(
        line.startswith(line_files.BYTE_ORDER_MARK), line_files.LF
    ).otherwise("")
    output_df = lines_df.select(
        sha1("source_file").alias("source"), concat(padding, line)
    )
    output_df.hint("rebalance", "source").write.partitionBy("source").text(folder)


def _format_line() -> Column:
    return format_keyed_line("word", double_to_text(col("avg_count")))


def _fields() -> list[Column]:
    return [
        extract_line_word("line").alias("word"),
        extract_line_value("line").alias("avg_text"),
    ]

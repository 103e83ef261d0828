"""Sorted text outputs: folders of part files whose lines are in ascending order across files.

Every writer returns the number of lines it wrote.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    when,
)

from wordloom.errors import OutputExistsError
from wordloom.plans.partitions import limit_task_size
from wordloom.plans.reuse import materialize
from wordloom.sources.counting import write_and_count
from wordloom.sources.filesystem import Location
from wordloom.sources.single_file import joining_into

LF = "\n"
CRLF = "\r\n"
BYTE_ORDER_MARK = "\ufeff"

# Spark names each output file after the partition index of the task that wrote it.
_PART_NUMBER_PATTERN = r"part-([0-9]+)-[^/]*$"


def write_lines(
    df: DataFrame,
    line: Column,
    folder: str,
    *,
    line_end: str = LF,
    mode: str = "error",
    subfolders: str | None = None,
    opens_file: Column | None = None,
) -> int:
    """Write ``line`` for every row, one file per partition and value of the column ``subfolders``.

    Readers treat a U+FEFF at the start of a file as a byte-order mark (BOM) and strip it. To
    preserve it, a real BOM is prepended to any line that starts with U+FEFF and matches
    ``opens_file``, which defaults to the first row of each partition.
    """
    partition_cols = [subfolders] if subfolders else []
    opens_file = is_first_in_partition() if opens_file is None else opens_file
    lines = df.select(
        *partition_cols, line.alias("line"), opens_file.alias("opens_file")
    )
    needs_bom = col("opens_file") & col("line").startswith(BYTE_ORDER_MARK)
    output_df = lines.select(
        *partition_cols, concat(when(needs_bom, BYTE_ORDER_MARK).otherwise(""), "line")
    )
    options = {"lineSep": line_end, "maxRecordsPerFile": 0}
    with limit_task_size(output_df):
        return write_and_count(
            output_df,
            lambda text_df: text_df.write.save(
                folder, "text", mode, partition_cols, **options
            ),
        )


def write_single_file(
    df: DataFrame, line: Column, path: str, *, line_end: str = LF
) -> int:
    """Write ``line`` for every row, in partition order, to a single file that replaces ``path``.

    Tasks sort and format in parallel; their part files are then concatenated.
    """
    spark = df.sparkSession
    target = Location(spark, path).resolved()
    if target.is_folder():
        raise OutputExistsError(f"{target} is a folder")
    is_first_row = monotonically_increasing_id() == 0
    # Stage next to the target so that the store can link or copy the parts server-side.
    staging = target.parent().temporary_subfolder(".parts")
    with joining_into(spark, target) as merge_files, staging as staging_path:
        parts_dir = Location(spark, f"{staging_path}/lines")
        n_lines = write_lines(
            df, line, str(parts_dir), line_end=line_end, opens_file=is_first_row
        )
        sizes = parts_dir.file_sizes("part-*")
        sorted_names = sorted(
            sizes, key=lambda name: int(re.search(_PART_NUMBER_PATTERN, name)[1])
        )
        merge_files(parts_dir, {name: sizes[name] for name in sorted_names})
    return n_lines


def is_first_in_partition() -> Column:
    """Flag the first row of each partition. The ID's low 33 bits are the row's index within it."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0


def read_lines(
    spark: SparkSession, path: str, *, line_end: str = LF, subfolders: str | None = None
) -> DataFrame:
    """Read a file or folder as ``line``, plus the integer partition column ``subfolders``."""
    lines = spark.read.text(path, lineSep=line_end).withColumnRenamed("value", "line")
    if subfolders is None:
        return lines
    # Empty output has no partition directories from which Spark could infer the column.
    partition_col = col(subfolders) if subfolders in lines.columns else lit(None)
    return lines.withColumn(subfolders, partition_col.cast("int"))


def read_numbered_lines(
    spark: SparkSession, path: str, *, line_end: str = LF, subfolders: str | None = None
) -> DataFrame:
    """Like :func:`read_lines`, adding ``line_no``: the 1-based position across a folder's files.

    Lines are numbered within the file block they are read from and are never shuffled.
    """
    lines = read_lines(spark, path, line_end=line_end, subfolders=subfolders)
    position_cols = {
        "part": coalesce(
            regexp_extract("_metadata.file_name", _PART_NUMBER_PATTERN, 1).try_cast(
                "int"
            ),
            lit(0),
        ),
        "file": col("_metadata.file_name"),
        "block": col("_metadata.file_block_start"),
        "row": monotonically_increasing_id(),
    }
    partition_cols = [subfolders] if subfolders else []
    block_cols = [*partition_cols, "part", "file", "block"]
    # The IDs depend on how the scan is split, so materialize them for both uses below.
    indexed_df = materialize(lines.withColumns(position_cols))
    folder_window = Window.partitionBy(*partition_cols).orderBy("part", "file", "block")
    offsets = (
        indexed_df.groupBy(*block_cols)
        .agg(count("*").alias("n_lines"), F.max("row").alias("last_row"))
        .select(
            *block_cols,
            (F.sum("n_lines").over(folder_window) - col("last_row")).alias("shift"),
        )
    )
    # The broadcast holds only one row per block.
    offset_lookup = broadcast(offsets.select(struct(*block_cols).alias("key"), "shift"))
    joined_df = indexed_df.withColumn("key", struct(*block_cols)).join(
        offset_lookup, "key"
    )
    return joined_df.select(
        *lines.columns, (col("row") + col("shift")).alias("line_no")
    )

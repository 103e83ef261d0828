"""Replay a stored table through a streaming job for backfills or testing.

Rows are delivered in storage order, in several batches. The job stops after each batch and resumes
from its checkpoint for the next, just as it would under a scheduler.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from wordloom.plans.partitions import PARQUET_OPTIONS
from wordloom.sources.scratch import new_scratch_path
from wordloom.sources.text_folder import write_files
from wordloom.streaming.running import run_available_now

Sinks = Sequence[DataStreamWriter]


def replay_rows(
    df: DataFrame, job: Callable[[DataFrame], Sinks], n_batches: int = 2
) -> None:
    """Stream all rows of ``df``, which must be a Parquet file scan, through ``job``."""
    spark = df.sparkSession
    input_dir = new_scratch_path(spark, "inbox")
    # Stream parallelism depends on the file count, so write at least one file per core per batch.
    rows_per_file = (
        df.count() // (n_batches * spark.sparkContext.defaultParallelism) + 1
    )
    for batch_df in _split_into_batches(df, n_batches):
        writer = batch_df.write.options(
            maxRecordsPerFile=rows_per_file, **PARQUET_OPTIONS
        )
        writer.mode("append").parquet(input_dir)
        run_available_now(
            spark, job(spark.readStream.schema(df.schema).parquet(input_dir))
        )


def replay_files(
    files: DataFrame, job: Callable[[str], Sinks], n_batches: int = 3
) -> None:
    """Write ``(file_name, file_bytes)`` rows as files to a folder that ``job`` watches."""
    spark = files.sparkSession
    input_dir = new_scratch_path(spark, "inbox")
    for batch_df in _split_into_batches(files, n_batches):
        write_files(batch_df, input_dir)
        run_available_now(spark, job(input_dir))


def _split_into_batches(df: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Yield batches by consecutive per-file row index ranges, covering every row exactly once."""
    row_index = col("_metadata.row_index")
    max_file_rows = (df.select(F.max(row_index)).first()[0] or 0) + 1
    range_size = math.ceil(max_file_rows / n_batches)
    for start in range(0, max_file_rows, range_size):
        yield df.filter(row_index.between(start, start + range_size - 1))

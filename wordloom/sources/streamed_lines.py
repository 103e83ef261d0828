"""Write index lines of any length from ordered chunks.

A frequent word's line grows with the corpus. Spark's text format needs each line as a single value,
which must fit in task memory several times over and is limited to 2 GB. Here a task holds only one
batch of chunks at a time. Executors write directly through PyArrow to a mounted file system, HDFS
or an object store.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from wordloom.plans.partitions import limit_task_size
from wordloom.sources.filesystem import Location
from wordloom.sources.line_files import BYTE_ORDER_MARK

_BOM_BYTES = BYTE_ORDER_MARK.encode()
_BUFFER_BYTES = 4 << 20
_TEXT_COLUMNS = ("word", "postings_text")

RecordBatches = Iterator[pa.RecordBatch]


def write_lines_from_chunks(
    pieces: DataFrame, folder: str, subfolder: Column | None = None
) -> int:
    """Write ``(word, piece, postings_text)`` rows to a new ``folder`` and return the line count.

    Each word becomes one line. ``subfolder`` is a name with a trailing slash, derived from the
    word; words are in ascending order across the files of each subfolder. Every task attempt writes
    its own hidden staging files. Once all tasks finish, only the files from the attempts that
    Spark accepted are renamed to their final paths.
    """
    target = Location(pieces.sparkSession, folder).resolved()
    target.require_unused()
    subfolder_col = (lit("") if subfolder is None else subfolder).alias("subfolder")
    chunks_df = pieces.select(subfolder_col, "word", "piece", "postings_text")
    sorted_df = (
        chunks_df.repartitionByRange("subfolder", "word")
        .sortWithinPartitions("subfolder", "word", "piece")
        .select("subfolder", *[col(name).cast("binary") for name in _TEXT_COLUMNS])
    )
    with target.parent().temporary_subfolder(".drafts") as staging_path:
        staging_dir = Location(pieces.sparkSession, staging_path)
        uri = staging_dir.uri()

        def write_partition(batches: RecordBatches) -> RecordBatches:
            task, (fs, root) = TaskContext.get(), FileSystem.from_uri(uri)
            groups = groupby(
                _split_by_subfolder(batches),
                lambda batch: batch["subfolder"][0].as_py(),
            )
            for index, (prefix, group_batches) in enumerate(groups):
                temp_name = f"{task.taskAttemptId()}-{index}"
                with fs.open_output_stream(
                    f"{root}/{temp_name}", None, _BUFFER_BYTES
                ) as stream:
                    n_lines = _write_lines(group_batches, stream)
                path = f"{prefix}part-{task.partitionId():05d}-lines.txt"
                yield pa.record_batch(
                    {"draft": [temp_name], "path": [path], "n_lines": [n_lines]}
                )

        with limit_task_size(sorted_df):
            staged_files = sorted_df.mapInArrow(
                write_partition, "draft string, path string, n_lines long"
            ).collect()
        for file in staged_files:
            staging_dir.child(file.draft).publish_as(target.child(file.path))
    target.child("_SUCCESS").make_empty_file()
    return sum(file.n_lines for file in staged_files)


def _split_by_subfolder(batches: RecordBatches) -> RecordBatches:
    for batch in batches:
        run_ends = pc.run_end_encode(batch["subfolder"]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))


def _write_lines(batches: Iterable[pa.RecordBatch], stream: BinaryIO) -> int:
    """Write each word, a tab and its concatenated chunks as one line; return the line count."""
    n_lines, last_word = 0, pa.nulls(1, pa.binary())
    for batch in batches:
        words, texts = (batch[name].cast(pa.binary()) for name in _TEXT_COLUMNS)
        is_new_word = pc.not_equal(
            words, pa.concat_arrays([last_word, words[:-1]])
        ).fill_null(True)
        prefixes = pc.if_else(
            is_new_word, pc.binary_join_element_wise(b"\n", words, b"\t", b""), b""
        )
        chunks = pc.binary_join_element_wise(prefixes, texts, b"")
        data = pc.binary_join(pa.ListArray.from_arrays([0, len(chunks)], chunks), b"")[
            0
        ].as_buffer()
        if not n_lines:
            # Prepend a BOM if the first word starts with U+FEFF, which readers would strip.
            stream.write(_BOM_BYTES if words[0].as_py().startswith(_BOM_BYTES) else b"")
            data = data[1:]
        stream.write(data)
        n_lines = n_lines + is_new_word.true_count
        last_word = words[-1:]
    stream.write(b"\n")
    return n_lines

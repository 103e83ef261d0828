"""Positional index that records the position of every word occurrence within its file."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    size,
    substring_index,
    xxhash64,
    zeroifnull,
)

from wordloom.functions.text import words
from wordloom.operators.corpus import LINE_KEY
from wordloom.plans.lists import CHUNK_SIZE, concat_ordered, chunk_index
from wordloom.plans.ranking import running_totals
from wordloom.plans.reuse import materialize

# Assumed line length, used to convert the chunk size in words to a segment size in lines.
_WORDS_PER_LINE = 32


def build_positional_index(lines: DataFrame, piece_size: int = CHUNK_SIZE) -> DataFrame:
    """Return sorted ``(word, file_id, tf, positions)`` with ascending, comma-separated positions.

    Positions are zero-based across all lines of a file, after deduplicating lines. The text is
    shuffled once, in segments of consecutive lines (``stretch``), so a long file is spread across
    tasks. Segment offsets are precomputed from line lengths alone. Within a segment, lines that
    start in the same chunk of ``piece_size`` positions are indexed together, which bounds the group
    size for frequent words. Indexing runs per Arrow batch, so tasks never sort or spill individual
    occurrences. ``lines`` is scanned more than once.
    """
    segment_keys = ["file_id", "stretch"]
    segment_id = chunk_index("line_no", max(piece_size // _WORDS_PER_LINE, 1))
    # Lines with a null line number sort first.
    segmented_lines = lines.select(
        *LINE_KEY, coalesce(segment_id, lit(-(1 << 63))).alias("stretch"), "text"
    )
    running_window = (
        Window.partitionBy(*segment_keys)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    line_start = (
        zeroifnull("offset") + F.sum("n_words").over(running_window) - col("n_words")
    )
    positioned_lines = (
        segmented_lines.repartition(*segment_keys)
        .distinct()
        .join(_offsets(segmented_lines), segment_keys, "left")
        .withColumn("n_words", size(words("text")))
        .withColumn("start", line_start)
        .withColumn("piece", chunk_index("start", piece_size))
    )
    id_type = lines.schema["file_id"].dataType.simpleString()
    chunks = positioned_lines.select(
        *segment_keys, "piece", "start", words("text").alias("words")
    ).mapInArrow(
        _collect_positions,
        f"file_id {id_type}, word string, tf bigint, positions string",
    )
    first_position = substring_index("positions", ",", 1).cast("bigint")
    return (
        materialize(chunks)
        .repartitionByRange("word", "file_id")
        .groupBy("word", "file_id")
        .agg(
            F.sum("tf").alias("tf"),
            concat_ordered(col("positions"), first_position, ",").alias("positions"),
        )
        .orderBy("word", "file_id")
    )


def _collect_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``(file_id, word, tf, positions)`` per chunk and batch. Lines must be in file order."""
    # A task's segments are not contiguous, so a position list must never span two of them.
    chunk_keys = ["file_id", "stretch", "piece"]
    for batch in batches:
        lengths = pc.list_value_length(batch["words"]).to_numpy()
        line_indices = np.repeat(np.arange(len(batch)), lengths)
        position_offsets = batch["start"].to_numpy() - (np.cumsum(lengths) - lengths)
        occurrences = pa.table(
            {
                **{name: batch[name].take(line_indices) for name in chunk_keys},
                "word": batch["words"].flatten(),
                "at": position_offsets[line_indices] + np.arange(len(line_indices)),
            }
        )
        # Single-threaded grouping preserves row order within each list.
        groups = occurrences.group_by([*chunk_keys, "word"], use_threads=False)
        string_type = occurrences["word"].type
        for aggregated in groups.aggregate(
            [("at", "count"), ("at", "list")]
        ).to_batches():
            positions = pc.binary_join(
                aggregated["at_list"].cast(pa.list_(string_type)),
                pa.scalar(",", string_type),
            )
            columns = [
                aggregated["file_id"],
                aggregated["word"],
                aggregated["at_count"],
                positions,
            ]
            yield pa.record_batch(columns, ["file_id", "word", "tf", "positions"])


def _offsets(segmented_lines: DataFrame) -> DataFrame:
    """Return ``(file_id, stretch, offset)``, the number of words in the file before each segment.

    Segments with a zero offset are omitted.
    """
    line_lengths = segmented_lines.select(
        *LINE_KEY, "stretch", xxhash64("text"), size(words("text")).alias("n_words")
    )
    segment_sizes = (
        line_lengths.distinct()
        .groupBy("file_id", "stretch")
        .agg(F.sum("n_words").alias("n_words"))
    )
    segment_ends = running_totals(
        segment_sizes, {"end": col("n_words")}, ["stretch"], ["file_id"]
    )
    offsets = segment_ends.select(
        "file_id", "stretch", (col("end") - col("n_words")).alias("offset")
    )
    return offsets.filter(col("offset") > 0)

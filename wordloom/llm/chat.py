"""Format conversations for training, with a loss mask over the assistant's messages.

Each turn is rendered as ``<turn>role<text>content</turn>``. Roles and content are escaped by
doubling backslashes and inserting a backslash after the first character of any marker. Markers
therefore appear only where the template puts them, input text cannot inject a turn, and the
escaping is reversible.

Formatting is vectorised to avoid building a string per turn. NumPy computes the segment lengths,
cumulative offsets and byte positions for a whole batch, then copies everything into one
preallocated Arrow buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    flatten,
    floor,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
)

from wordloom.llm.buffers import (
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
    get_string_buffers,
)
from wordloom.llm.columns import null_to_empty
from wordloom.plans.joins import join_size_aware
from wordloom.plans.ranking import running_totals
from wordloom.plans.reuse import materialize_with_count

_BACKSLASH = ord("\\")
# Estimated size of a turn excluding its role and content. Also caps the number of turns per part.
_TURN_OVERHEAD_BYTES = 64
_OUTPUT_SCHEMA = (
    "n_turns long, formatted string, loss_spans array<struct<start: int, length: int>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """The three markers that delimit a turn, and the role whose content the loss mask covers."""

    turn_start: str = "<turn>"
    role_end: str = "<text>"
    turn_end: str = "</turn>"
    loss_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {marker[:1] for marker in self.markers}
        for marker, other in permutations(self.markers, 2):
            is_escapable = (
                len(marker) > 1 and marker[0].isascii() and "\\" not in marker
            )
            if (
                not is_escapable
                or other.startswith(marker)
                or first_chars & set(marker[1:])
            ):
                raise ValueError(
                    f"the marker {marker!r} cannot be escaped unambiguously"
                )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The markers, in the order they appear in a turn."""
        return self.turn_start, self.role_end, self.turn_end


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` as ``(conv_id, part, n_turns, formatted, ...)``.

    ``loss_spans`` holds the start and length of each message from the loss role, in UTF-8 bytes of
    ``formatted``. A conversation normally produces one row with a null ``part``. One larger than
    ``part_bytes`` is never collected whole: it is split at turn boundaries into rows that
    concatenate to the full conversation in ``part`` order.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as
    repeated turns. Null roles and texts are treated as empty, and all rows with a null ``conv_id``
    form one conversation. Other columns are ignored.
    """
    normalized_df = turns_df.select(
        "conv_id", "turn", *[null_to_empty(c).alias(c) for c in ("role", "text")]
    )
    sortable_turn = struct(
        col("turn").isNull().alias("is_last"), "turn", "role", "text"
    )
    grouped_df = (
        _with_part_number(normalized_df, part_bytes)
        .groupBy("conv_id", "part")
        .agg(
            sort_array(collect_list(sortable_turn)).alias("turns"),
            F.sum(_estimate_turn_bytes()).alias("size"),
        )
    )

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_by_bytes(batch, batch["size"].to_numpy()):
                key_columns = {name: batch_slice[name] for name in ("conv_id", "part")}
                yield pa.record_batch(
                    key_columns | _format_batch(batch_slice["turns"], template)
                )

    id_type = turns_df.schema["conv_id"].dataType.simpleString()
    return grouped_df.mapInArrow(
        format_partition, f"conv_id {id_type}, part long, {_OUTPUT_SCHEMA}"
    )


def parse_turns(
    formatted: Column | str, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Parse a formatted conversation into an array of unescaped ``(role, text)`` structs."""

    def parse_turn(turn: Column) -> Column:
        body = substr(turn, lit(len(template.turn_start) + 1))
        role, text = (
            substring_index(body, template.role_end, side) for side in (1, -1)
        )
        return struct(_unescape(role).alias("role"), _unescape(text).alias("text"))

    return transform(
        array_remove(split(formatted, re.escape(template.turn_end)), ""), parse_turn
    )


def extract_masked_text(
    formatted_col: str = "formatted", spans_col: str = "loss_spans"
) -> Column:
    """Return the text covered by the loss mask, concatenated in order and unescaped."""

    def extract_spans(content: Column) -> Column:
        return transform(
            spans_col,
            lambda span: substring(content, span.start + 1, span.length).cast("string"),
        )

    # Pass the bytes as a lambda argument so they are copied out of the row once, not once per span.
    span_texts = flatten(
        transform(array(col(formatted_col).cast("binary")), extract_spans)
    )
    return _unescape(array_join(span_texts, ""))


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _estimate_turn_bytes() -> Column:
    return (
        octet_length("text").cast("long") + octet_length("role") + _TURN_OVERHEAD_BYTES
    )


def _with_part_number(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Add ``part``, based on the turn's byte offset in oversized conversations and null otherwise."""
    # Wrap the join key in a struct to make the join null-safe.
    keyed_df = turns_df.withColumn("key", struct("conv_id"))
    sizes_df = keyed_df.groupBy("key").agg(F.sum(_estimate_turn_bytes()).alias("total"))
    oversized_df, n_oversized = materialize_with_count(
        sizes_df.filter(col("total") > part_bytes)
    )
    null_part = lit(None).cast("long").alias("part")
    if not n_oversized:
        return turns_df.select("*", null_part)
    joined_df = join_size_aware(keyed_df, oversized_df, "key")
    order_by = [asc_nulls_last("turn"), "role", "text"]
    long_df = joined_df.filter(col("total").isNotNull())
    long_df = running_totals(
        long_df, {"end": _estimate_turn_bytes()}, order_by, ["key"]
    )
    part = floor((col("end") - _estimate_turn_bytes()) / part_bytes)
    short_df = joined_df.filter(col("total").isNull())
    return short_df.select(*turns_df.columns, null_part).union(
        long_df.select(*turns_df.columns, part)
    )


def _format_batch(
    conversations: pa.Array, template: ChatTemplate
) -> dict[str, pa.Array | np.ndarray]:
    """Build the output columns for a batch of conversations, each given as a list of turns."""
    turns = conversations.flatten()
    n_turns = conversations.value_lengths().to_numpy()
    markers = [np.frombuffer(marker.encode(), np.uint8) for marker in template.markers]
    field_buffers = [get_string_buffers(turns.field(name)) for name in ("role", "text")]
    field_escapes = [
        _find_escape_positions(data, offsets, markers)
        for data, offsets in field_buffers
    ]

    # Each turn has five segments: marker, role, marker, text, marker.
    lengths = np.empty((len(turns), 5), np.int64)
    lengths[:, 0::2] = [len(marker) for marker in markers]
    for segment, (_, offsets), escape_positions in zip(
        (1, 3), field_buffers, field_escapes
    ):
        lengths[:, segment] = np.diff(
            offsets + np.searchsorted(escape_positions, offsets)
        )
    segment_offsets = lengths_to_offsets(lengths.ravel())
    starts = segment_offsets[:-1].reshape(lengths.shape)

    buffer = pa.allocate_buffer(segment_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    # Prefill with backslashes: the positions not overwritten below are the escape characters.
    output[:] = _BACKSLASH
    for segment, marker in zip((0, 2, 4), markers):
        output[starts[:, segment, None] + np.arange(len(marker))] = marker
    for segment, (data, _), escape_positions in zip(
        (1, 3), field_buffers, field_escapes
    ):
        output_positions = concat_ranges(starts[:, segment], lengths[:, segment])
        output[
            np.delete(
                output_positions, escape_positions + np.arange(len(escape_positions))
            )
        ] = data

    turn_offsets = lengths_to_offsets(n_turns)
    offsets = segment_offsets[5 * turn_offsets]
    buffers = [None, pa.py_buffer(offsets), buffer]
    is_loss_role = pc.equal(turns.field("role"), template.loss_role).to_numpy(
        zero_copy_only=False
    )
    span_fields = (starts[:, 3] - np.repeat(offsets[:-1], n_turns), lengths[:, 3])
    loss_span_fields = [
        pa.array(values[is_loss_role], pa.int32()) for values in span_fields
    ]
    return {
        "n_turns": n_turns.astype(np.int64),
        "formatted": pa.Array.from_buffers(
            pa.large_string(), len(n_turns), buffers
        ).cast("string"),
        "loss_spans": build_list_array(
            np.diff(lengths_to_offsets(is_loss_role)[turn_offsets]),
            pa.StructArray.from_arrays(loss_span_fields, ["start", "length"]),
        ),
    }


def _find_escape_positions(
    data: np.ndarray, offsets: np.ndarray, markers: list[np.ndarray]
) -> np.ndarray:
    """Return the sorted positions of bytes to escape: backslashes and each marker's second byte."""
    positions = [np.flatnonzero(data == _BACKSLASH)]
    for marker in markers:
        matches = np.flatnonzero(data == marker[0])
        matches = matches[
            matches + len(marker) <= offsets[np.searchsorted(offsets, matches, "right")]
        ]
        for i in range(1, len(marker)):
            matches = matches[data[matches + i] == marker[i]]
        positions.append(matches + 1)
    return np.sort(np.concatenate(positions))

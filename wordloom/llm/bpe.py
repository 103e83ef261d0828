"""Byte-level BPE: encode texts of any length to token ids, and decode ids to bytes.

Long texts are split into overlapping chunks that are pre-tokenised in separate tasks. A chunk may
start inside a pre-token, so its first boundaries can be wrong. However, the split pattern has no
lookbehind, so once two adjacent chunks share a boundary, all later boundaries match too. The text
is split at these shared boundaries and the resulting pieces are encoded in parallel, which gives
exactly the same ids as encoding the whole text. Adjacent chunks with no shared boundary are merged
into one piece, and the next overlap resynchronises independently. Texts that fit in a single chunk
are encoded without a shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    arrow_udf,
    col,
    collect_list,
    concat,
    flatten,
    get,
    lag,
    lead,
    left,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    zeroifnull,
)

from wordloom.llm.buffers import (
    build_list_array,
    lengths_to_offsets,
    slice_by_bytes,
    get_string_buffers,
)
from wordloom.llm.columns import column, with_column_evaluated_once, null_to_empty
from wordloom.naming import make_unique_name
from wordloom.plans.joins import attach
from wordloom.plans.lists import concat_ordered
from wordloom.plans.reuse import shared

# GPT-2 pre-tokenisation pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum number of characters after a boundary that can affect its position.
_LOOKAHEAD = 2
# A scan that starts inside a pre-token can only go wrong by matching its first characters as a
# contraction, so every boundary past the length of the longest contraction is correct.
_MAX_CONTRACTION_CHARS = len("'ll")
# The encoder's regex engine overflows its stack on whitespace runs not much longer than this.
_LONG_WHITESPACE_CHARS = 100_000
_ID_BYTES = 4


class Tokenizer:
    """BPE tokenizer with no special tokens. Its vocabulary is broadcast to each executor once.

    Each batch of texts and its ids is held off-heap in several copies, in both the JVM and Python.
    Keep Arrow batches small, as the sessions created by :mod:`wordloom.session` do.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]) -> None:
        def build_encoder(pattern: str) -> tiktoken.Encoding:
            return tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=dict(ranks), special_tokens={}
            )

        token_by_id = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            [token_by_id.get(i) for i in range(max(token_by_id) + 1)], pa.large_binary()
        )
        self._text_encoder = spark.sparkContext.broadcast(build_encoder(SPLIT_PATTERN))
        self._piece_encoder = spark.sparkContext.broadcast(build_encoder(r"(?s).+"))
        self._tokens = spark.sparkContext.broadcast(tokens)

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Tokenizer:
        """Load a tokenizer from a driver-local file of ``base64(token) rank`` lines."""
        with open(path, "rb") as vocab_file:
            entries = [line.split() for line in vocab_file]
        return cls(
            spark,
            {base64.b64decode(entry[0]): int(entry[1]) for entry in entries if entry},
        )

    def encode(
        self,
        docs_df: DataFrame,
        text_col: str = "text",
        output_col: str = "ids",
        *,
        chunk_chars: int = 32_768,
        overlap: int = 256,
    ) -> DataFrame:
        """Add ``output_col`` with the token ids of the full text in ``text_col``.

        The ids do not depend on ``chunk_chars`` or ``overlap``. If a pre-token is longer than the
        overlap, only the chunks it spans are merged into one piece.

        Null and empty texts produce no ids, and invalid UTF-8 is treated as U+FFFD. All rows,
        including duplicates, and all other columns are preserved; an existing ``output_col`` is
        overwritten. Identical long texts are encoded only once. Empty input gives empty output.
        """
        if not 0 < overlap <= chunk_chars:
            raise ValueError("overlap must be from 1 to chunk_chars")
        key_col = make_unique_name("key")
        ids_col = make_unique_name("ids")
        content = make_valid_utf8(null_to_empty(column(text_col)))
        # Check the byte length first: it is free and skips the character count for most texts.
        is_long = (octet_length(content) > chunk_chars) & (
            length(content) > chunk_chars
        )
        short_df = docs_df.filter(~is_long).withColumn(ids_col, self._ids(content))
        long_df = docs_df.filter(is_long).withColumn(key_col, unhex(sha2(content, 256)))

        texts_df = long_df.select(col(key_col).alias("key"), content.alias("text"))
        pieces_df = _align_chunks(
            _split_into_chunks(texts_df, chunk_chars, overlap), chunk_chars, overlap
        )
        long_df = attach(
            long_df, self._encode_pieces(pieces_df).toDF(key_col, ids_col), key_col
        ).drop(key_col)
        return (
            short_df.unionByName(long_df)
            .withColumn(output_col, col(ids_col))
            .drop(ids_col)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ``ids`` to the concatenated token bytes, which may not be valid UTF-8.

        A null array decodes to empty bytes. A null or out-of-vocabulary id fails the job.
        """
        vocabulary = self._tokens

        @arrow_udf("binary")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            n_bytes = (
                id_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
                * _ID_BYTES
            )
            decoded = [
                _decode_token_ids(batch, vocabulary.value)
                for batch in slice_by_bytes(id_lists, n_bytes)
            ]
            return pa.concat_arrays(decoded)

        return decode_batch(ids)

    def _ids(self, text: Column) -> Column:
        """Return the token ids of a text that starts and ends on pre-token boundaries."""
        text_encoder = self._text_encoder
        piece_encoder = self._piece_encoder

        def encode_text(content: str) -> np.ndarray:
            segment_ids = [
                (
                    piece_encoder if is_whitespace else text_encoder
                ).value.encode_to_numpy(segment, disallowed_special=())
                for segment, is_whitespace in _split_on_long_whitespace(content)
            ]
            return np.concatenate(segment_ids)

        @arrow_udf("array<int>")
        def encode_batch(texts: pa.Array) -> pa.Array:
            encoded = [encode_text(value.as_py()) for value in texts]
            flat_ids = np.concatenate(encoded).view(np.int32)
            return build_list_array(np.fromiter(map(len, encoded), np.int64), flat_ids)

        # Mark the UDF nondeterministic, or Spark may duplicate the call wherever the ids are used.
        return encode_batch.asNondeterministic()(text)

    def _encode_pieces(self, pieces_df: DataFrame) -> DataFrame:
        """Encode each piece separately and concatenate the ids in order, giving ``(key, ids)``."""
        encoded_df = pieces_df.select(
            "key", "piece_no", self._ids(col("piece")).alias("ids")
        )
        sorted_pieces = sort_array(collect_list(struct("piece_no", "ids")))
        return encoded_df.groupBy("key").agg(flatten(sorted_pieces["ids"]))


def _decode_token_ids(id_lists: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Decode each list of ids to bytes. Intermediate arrays take several times each token's size."""
    tokens = vocabulary.take(id_lists.flatten())
    if tokens.null_count:
        raise ValueError("a token id is not in the vocabulary")
    data, token_offsets = get_string_buffers(tokens)
    offsets = token_offsets[
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(id_lists), buffers).cast(
        pa.binary()
    )


def _split_into_chunks(
    texts_df: DataFrame, chunk_chars: int, overlap: int
) -> DataFrame:
    """Split texts into overlapping ``(key, chunk_no, chunk)`` rows, distributed across tasks."""

    def append_overlap(body: Column, index: Column) -> Column:
        return concat(body, left(null_to_empty(get("bodies", index + 1)), lit(overlap)))

    bodies = regexp_extract_all("text", lit(f"(?s).{{1,{chunk_chars}}}+"), 0)
    chunks = posexplode(transform("bodies", append_overlap)).alias("chunk_no", "chunk")
    chunks_df = with_column_evaluated_once(texts_df, "bodies", bodies).select(
        "key", chunks
    )
    return shared(chunks_df.dropDuplicates(["key", "chunk_no"]))


def _align_chunks(chunks_df: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Align chunks to pre-token boundaries, returning ``(key, piece_no, piece)``.

    The pieces of a key concatenate to its original text. Only the boundaries inside the overlaps
    are shuffled to find the split points. The chunks themselves are not shuffled, except those on
    either side of an overlap with no shared boundary.
    """

    @arrow_udf("array<int>")
    def find_overlap_boundaries(texts: pa.Array) -> pa.Array:
        boundaries = [
            [
                *_find_split_points(chunk, 0, overlap),
                *_find_split_points(chunk, chunk_chars, len(chunk)),
            ]
            for chunk in texts.to_pylist()
        ]
        return pa.array(boundaries, pa.list_(pa.int32()))

    window = Window.partitionBy("key").orderBy("chunk_no")
    prev_boundaries = F.filter(
        lag("found").over(window), lambda pos: pos > _MAX_CONTRACTION_CHARS
    )
    shifted_boundaries = transform(prev_boundaries, lambda pos: pos - chunk_chars)
    first_shared_boundary = array_min(array_intersect(shifted_boundaries, "found"))
    last_aligned_chunk = F.max(when(col("start").isNotNull(), col("chunk_no"))).over(
        window
    )
    split_points_df = (
        chunks_df.select(
            "key", "chunk_no", find_overlap_boundaries("chunk").alias("found")
        )
        .withColumn(
            "start", when(col("chunk_no") == 0, 0).otherwise(first_shared_boundary)
        )
        .withColumns(
            {"run_on": lead("start", 1, 0).over(window), "piece_no": last_aligned_chunk}
        )
    )
    start = zeroifnull("start")
    next_start = zeroifnull("run_on")
    trimmed_df = chunks_df.join(
        shared(split_points_df.drop("found")), ["key", "chunk_no"]
    ).withColumn(
        "piece", substring("chunk", start + 1, chunk_chars - start + next_start)
    )
    is_complete = col("start").isNotNull() & col("run_on").isNotNull()
    merged_piece = concat_ordered(col("piece"), col("chunk_no"))
    merged_df = (
        trimmed_df.filter(~is_complete).groupBy("key", "piece_no").agg(merged_piece)
    )
    return (
        trimmed_df.filter(is_complete)
        .select("key", "piece_no", "piece")
        .union(merged_df)
    )


def _find_split_points(chunk: str, min_pos: int, max_pos: int) -> Iterator[int]:
    """Yield the pre-token ends from ``min_pos`` to ``max_pos`` where ``chunk`` can be split.

    How whitespace is split depends on what follows it, so a piece must not end in whitespace.
    """
    scan_end = min(max_pos + _LOOKAHEAD, len(chunk))
    scan_start = max(min_pos - _MAX_CONTRACTION_CHARS - 1, 0)
    for match in regex.finditer(SPLIT_PATTERN, chunk, pos=scan_start, endpos=scan_end):
        end = match.end()
        if min_pos <= end <= scan_end - _LOOKAHEAD and not chunk[end - 1].isspace():
            yield end


def _split_on_long_whitespace(text: str) -> Iterator[tuple[str, bool]]:
    """Yield the segments of ``text``, flagging those that are one very long whitespace pre-token."""
    pos = 0
    if len(text) > _LONG_WHITESPACE_CHARS:
        for match in regex.finditer(r"\s\s+(?!\S)", text):
            if match.end() - match.start() > _LONG_WHITESPACE_CHARS:
                yield text[pos : match.start()], False
                yield match.group(), True
                pos = match.end()
    yield text[pos:], False

"""Order MinHash fingerprints, which match where texts have the same content in the same order.

Based on Marcais et al., "Locality-sensitive hashing for the edit distance" (2019). Each k-mer is
tagged with its occurrence number, so repeats count. For each random permutation, the lowest-ranked
k-mers are selected, sorted back into text order and hashed as a tuple. Unlike plain MinHash, this
distinguishes a text from a copy with shuffled paragraphs.

The permutations are rotations of a single hash ring. Each rotation is itself a random permutation,
so one sort covers them all. Everything runs per row with Spark array functions, in O(n log n) for
a text of n words, and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wordloom.llm.columns import (
    column,
    with_column_evaluated_once,
    count_below,
    null_to_empty,
)
from wordloom.naming import make_unique_name

# Tokens are words, or single characters for Thai, Lao, Chinese and Japanese.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}"
_TOKEN_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"

# Pack each k-mer into a long (hash in the high bits, position in the low bits) so that sorting
# needs no comparator.
_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    *,
    k: int = 5,
    tuple_size: int = 2,
    n_tuples: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Add ``output``, a fingerprint of ``n_tuples`` integers built from ``k``-word k-mers.

    The text is padded at both ends, so every word appears in ``k`` k-mers and short texts need no
    special handling. Long texts are not truncated. Texts with the same words in the same order get
    the same fingerprint; null, empty and blank texts all share one. All rows, including duplicates,
    and all other columns are preserved; an existing ``output`` column is replaced. Empty input
    returns no rows.
    """
    if min(k, tuple_size, n_tuples) < 1:
        raise ValueError("k, tuple_size and n_tuples must be at least 1")
    temp_name = make_unique_name("sketch")
    temp_col = col(temp_name)
    steps = (
        regexp_extract_all(null_to_empty(column(text)), lit(_TOKEN_PATTERN), 0),
        sort_array(_hash_kmers(temp_col, k, seed)),
        sort_array(_rehash_by_occurrence(temp_col)),
        _tuple_hashes(temp_col, tuple_size, n_tuples),
    )
    for step in steps:
        docs = with_column_evaluated_once(docs, temp_name, step)
    return docs.withColumn(output, temp_col).drop(temp_name)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching tuples: 1 for identical texts, decreasing with edits."""
    matches = zip_with(left, right, lambda a, b: a == b)
    return size(array_remove(matches, False)) / size(left)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as lowercase hex, with eight digits per tuple."""
    digits = transform(
        fingerprint, lambda value: F.right(F.hex(value + (1 << 33)), lit(8))
    )
    return lower(array_join(digits, ""))


def _hash_kmers(tokens: Column, k: int, seed: int) -> Column:
    def hash_kmer_ending_at(position: Column) -> Column:
        kmer_tokens = [get(tokens, position - offset) for offset in range(k)]
        return _pack_hash_and_position(xxhash64(lit(seed), *kmer_tokens), position)

    last_position = greatest(size(tokens) + (k - 2), lit(0))
    return transform(sequence(lit(0), last_position), hash_kmer_ending_at)


def _rehash_by_occurrence(kmers: Column) -> Column:
    """Rehash each k-mer in the sorted array together with its number of earlier occurrences."""

    def rehash(kmer: Column, index: Column) -> Column:
        kmer_hash = _extract_hash_bits(kmer)
        is_repeat = get(kmers, index - 1) >= kmer_hash
        occurrence = when(is_repeat, index - count_below(kmers, kmer_hash)).otherwise(0)
        return _pack_hash_and_position(
            xxhash64(kmer_hash, occurrence), kmer.bitwiseAND(_POSITION_MASK)
        )

    return transform(kmers, rehash)


def _tuple_hashes(ring: Column, tuple_size: int, n_tuples: int) -> Column:
    """Hash the lowest-ranked k-mers, in text order, for each rotation of the hash ring."""

    def to_position_key(kmer: Column) -> Column:
        rank = shiftrightunsigned(kmer, _POSITION_BITS + 1)
        return shiftleft(kmer.bitwiseAND(_POSITION_MASK), 32).bitwiseOR(rank)

    def hash_tuple(start: Column) -> Column:
        lowest = array(
            *[get(ring, (start + n) % size(ring)) for n in range(tuple_size)]
        )
        in_text_order = sort_array(transform(lowest, to_position_key))
        return F.hash(transform(in_text_order, lambda kmer: shiftleft(kmer, 32)))

    origins = lit([(n << 64) // n_tuples - (1 << 63) for n in range(n_tuples)])
    return transform(
        transform(origins, lambda origin: count_below(ring, origin)), hash_tuple
    )


def _extract_hash_bits(value: Column) -> Column:
    return value.bitwiseAND(~_POSITION_MASK)


def _pack_hash_and_position(hash_value: Column, position: Column) -> Column:
    return _extract_hash_bits(hash_value).bitwiseOR(position)

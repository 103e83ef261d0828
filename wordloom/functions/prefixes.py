"""Bounded-length join keys for prefixes of arbitrarily long text.

Materializing every prefix of a word takes quadratic space, which is too costly for unsegmented
lines. A key therefore hashes the prefix's complete 64-character blocks and appends the remainder.
Text under 64 characters is its own key. It cannot collide with the key of a longer text, because
the digest alone is 64 characters long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    left,
    lit,
    sequence,
    sha2,
    struct,
    substr,
    transform,
    when,
)

_BLOCK_CHARS = 64


def text_key(text: Column) -> Column:
    """Return the join key for the full ``text``."""
    hashed_length = F.length(text) - F.length(text) % _BLOCK_CHARS
    return concat(_hash_prefix(text, hashed_length), substr(text, hashed_length + 1))


def prefix_blocks(text: Column) -> Column:
    """Split ``text`` into blocks for :func:`prefix_key`, each with a hash of the preceding text."""
    return transform(
        sequence(lit(0), F.length(text), lit(_BLOCK_CHARS)),
        lambda start: struct(
            _hash_prefix(text, start).alias("before"),
            substr(text, start + 1, lit(_BLOCK_CHARS)).alias("text"),
        ),
    )


def prefix_key(blocks: Column, length: Column) -> Column:
    """Return the :func:`text_key` of the first ``length`` characters in constant time."""
    block = blocks[(length / _BLOCK_CHARS).cast("int")]
    return concat(block["before"], left(block["text"], length % _BLOCK_CHARS))


def _hash_prefix(text: Column, length: Column) -> Column:
    return when(length > 0, sha2(left(text, length), 256)).otherwise("")

"""Tokenization and decoding of pre-segmented text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    lit,
    make_valid_utf8,
    split,
)

# The only word delimiters are space, tab, line feed, carriage return and form feed.
# Other whitespace, such as U+000B, U+00A0 and U+3000, is part of a word.
WORD_SEPARATOR = r"[ \t\n\r\f]"


def words(text: Column | str) -> Column:
    """Tokenize ``text`` in order, without normalization. Return an empty array for null."""
    return array_remove(split(coalesce(text, lit("")), WORD_SEPARATOR), "")


def extract_passage(
    tokens: Column | str, start: Column, length: Column | int
) -> Column:
    """Join up to ``length`` elements of ``tokens`` with spaces, from zero-based index ``start``."""
    return array_join(F.slice(tokens, start + 1, length), " ")


def decode_utf8(data: Column) -> Column:
    """Decode ``data`` as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(data.cast("string"))

"""The index and export text formats. Neither has a header, quoting or escaping.

An index line is ``word<TAB>book:count; book:count; ``. An export line is ``word<TAB>average``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    split_part,
    substr,
    substring_index,
    when,
)

from wordloom.functions.doubles import double_from_text

FIELD_SEPARATOR = "\t"

# Represents a null field in delimited text.
NULL_MARKER = "\\N"

# A book name may contain "; " but no colon, so a posting ends at the first "; " after its colon.
# Possessive quantifiers keep the regex engine from recursing once per posting on long lines.
POSTING_PATTERN = r"[^:]++:[0-9]{1,9}; "
_INDEX_LINE_PATTERN = rf"\A[^\t]++\t(?:{POSTING_PATTERN})++\z"


def format_keyed_line(word: Column | str, value: Column | str) -> Column:
    """Format an index or export line as ``word<TAB>value``."""
    return concat(word, lit(FIELD_SEPARATOR), value)


def has_tab_or_newline(word: Column) -> Column:
    """Check whether ``word`` contains a tab or line break, which neither format supports."""
    return word.rlike(r"[\t\n\r]")


def extract_line_word(line: Column | str) -> Column:
    """Return the text before the line's first tab."""
    return substring_index(line, FIELD_SEPARATOR, 1)


def extract_line_value(line: Column | str) -> Column:
    """Return the text after the line's first tab."""
    return substr(line, length(extract_line_word(line)) + 2)


def format_posting(book: Column, count: Column) -> Column:
    """Format a posting as ``book:count;`` followed by a space."""
    return concat(book.cast("string"), lit(":"), count.cast("string"), lit("; "))


def is_index_line(line: Column) -> Column:
    """Check whether the line is a word, a tab and one or more complete postings. Never null."""
    return line.isNotNull() & line.rlike(_INDEX_LINE_PATTERN)


def split_postings(postings: Column | str) -> Column:
    """Split a well-formed posting list into an array of strings. Book names may be empty."""
    return regexp_extract_all(postings, lit(r"[^:]*+:[0-9]++; "), 0)


def extract_posting_book(posting: Column | str) -> Column:
    """Extract the book name from a posting."""
    return substring_index(posting, ":", 1)


def extract_posting_count(posting: Column | str) -> Column:
    """Extract the count from a posting."""
    return substring_index(substring_index(posting, ":", -1), ";", 1).cast("bigint")


def normalize_export_line(raw_line: Column) -> Column:
    """Strip one trailing carriage return and map null to "". An empty result is not a record."""
    trimmed = when(raw_line.endswith("\r"), left(raw_line, length(raw_line) - 1))
    return coalesce(trimmed, raw_line, lit(""))


def parse_export_fields(line: Column | str) -> list[Column]:
    """Parse the output of :func:`normalize_export_line` into ``word`` and ``count`` columns.

    Extra fields are ignored. The word is null if it is empty or the null marker, and the count is
    null unless it is a finite number.
    """
    word = extract_line_word(line)
    count = split_part(line, lit(FIELD_SEPARATOR), lit(2))
    return [
        when(~word.isin("", NULL_MARKER), word).alias("word"),
        double_from_text(count).alias("count"),
    ]

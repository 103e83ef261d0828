"""Book, author and title from file names such as ``<author><digits>.<title>.txt.segment``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    regexp_extract,
    rtrim,
    split_part,
    substring_index,
    when,
)


def is_book_file_name(file_name: Column | str) -> Column:
    """Check whether the name has at least three dot-separated parts, ignoring trailing dots."""
    name = _strip_trailing_dots(file_name)
    return substring_index(name, ".", -2) != name


def extract_book(file_name: Column | str) -> Column:
    """Strip trailing dots and the last two extensions. Return null if there are fewer than two."""
    name = _strip_trailing_dots(file_name)
    extensions = substring_index(name, ".", -2)
    return when(extensions != name, left(name, length(name) - length(extensions) - 1))


def extract_author(book: Column | str) -> Column:
    """Return the book name up to its first ASCII digit or dot; empty if it has no author."""
    return regexp_extract(book, r"^[^.0-9]*", 0)


def extract_title(file_name: Column | str) -> Column:
    """Return the second dot-separated part, or null if this is not a valid book file name."""
    return when(is_book_file_name(file_name), split_part(file_name, lit("."), lit(2)))


def _strip_trailing_dots(file_name: Column | str) -> Column:
    return rtrim(file_name, lit("."))

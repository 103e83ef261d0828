"""The wide-column layout of a keyed table: ``(row_key, family, qualifier, cell_value)``.

The row key is a UTF-8 encoded word and the value is a big-endian double. A dump also has
``written_at`` and may contain multiple versions of a cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    max_by,
    try_validate_utf8,
    when,
)

from wordloom.functions.doubles import (
    DOUBLE_BYTES,
    double_from_bytes,
    double_to_bytes,
    finite_or_null,
)
from wordloom.functions.formats import has_tab_or_newline
from wordloom.functions.text import decode_utf8
from wordloom.operators.screening import ValidationResult, validate_rows

CELL_KEY = ("row_key", "family", "qualifier")

# Location of a word's average: the current column family, the legacy column family, and the
# qualifier used in both.
FAMILY = "Content"
LEGACY_FAMILY = "Average"
QUALIFIER = "average num"


def encode_cells(
    averages: DataFrame,
    family: str = FAMILY,
    qualifier: str = QUALIFIER,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode each ``(word, avg_count)`` row as a cell, passing through the ``keep`` columns."""
    return averages.select(
        col("word").cast("binary").alias("row_key"),
        lit(family).alias("family"),
        lit(qualifier).alias("qualifier"),
        double_to_bytes(col("avg_count")).alias("cell_value"),
        *keep,
    )


def decode_cells(cells: DataFrame) -> DataFrame:
    """Add each cell's decoded row key as ``word`` and its decoded value as ``avg_count``."""
    return cells.withColumns(
        {
            "word": decode_utf8(col("row_key")),
            "avg_count": double_from_bytes(col("cell_value")),
        }
    )


def hex_encode_cells(cells: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Encode row keys and values as uppercase hex, passing through the ``keep`` columns."""
    return cells.select(
        F.hex("row_key").alias("row_key_hex"),
        "family",
        "qualifier",
        F.hex("cell_value").alias("value_hex"),
        *keep,
    )


def get_latest_cells(cells: DataFrame) -> DataFrame:
    """Return the latest version of each cell in a dump, along with its ``n_versions``."""
    return cells.groupBy(*CELL_KEY).agg(
        max_by("cell_value", "written_at").alias("cell_value"),
        F.max("written_at").alias("written_at"),
        count("*").alias("n_versions"),
    )


def scan_cells(
    cells: DataFrame, family: str = FAMILY, qualifier: str | None = None
) -> ValidationResult:
    """Scan the latest cells of a family or column, rejecting any that cannot be written as text lines.

    An invalid latest version is rejected, with no fallback to an older version.
    """
    selected = cells.filter(col("family") == family)
    if qualifier is not None:
        selected = selected.filter(col("qualifier") == qualifier)
    rejection_rules = {
        "value is not 8 bytes": length("cell_value") != DOUBLE_BYTES,
        "key holds a tab or line end": has_tab_or_newline(decode_utf8(col("row_key"))),
    }
    return validate_rows(
        get_latest_cells(selected) if "written_at" in cells.columns else selected,
        rejection_rules,
    )


def build_word_table(dump: DataFrame) -> DataFrame:
    """Pivot a dump to one typed row per key, with its word, both averages and version statistics."""
    rows = (
        get_latest_cells(dump)
        .groupBy("row_key")
        .agg(
            _get_average_value(FAMILY).alias("current"),
            _get_average_value(LEGACY_FAMILY).alias("legacy"),
            count("*").alias("n_columns"),
            F.sum("n_versions").alias("n_versions"),
            F.max("written_at").alias("last_written_at"),
        )
    )
    return rows.select(
        F.hex("row_key").alias("row_key_hex"),
        try_validate_utf8(col("row_key").cast("string")).alias("word"),
        finite_or_null(double_from_bytes(col("current"))).alias("avg_count"),
        finite_or_null(double_from_bytes(col("legacy"))).alias("legacy_avg_count"),
        "n_columns",
        "n_versions",
        "last_written_at",
    )


def _get_average_value(family: str) -> Column:
    is_average = (col("family") == family) & (col("qualifier") == QUALIFIER)
    return F.max(when(is_average, col("cell_value")))

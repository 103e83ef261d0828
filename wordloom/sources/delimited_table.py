"""The SQL table of words and averages, stored as tab-delimited text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, replace, substring, when
from pyspark.sql.types import StructType

from wordloom.errors import OutputExistsError
from wordloom.functions.formats import (
    FIELD_SEPARATOR,
    NULL_MARKER,
    parse_export_fields,
    normalize_export_line,
    format_keyed_line,
)
from wordloom.functions.text import decode_utf8
from wordloom.sources import line_files
from wordloom.sources.batch_log import BatchLog
from wordloom.sources.filesystem import Location

_SCHEMA = StructType().add("word", "string").add("count", "double")

# Quotation marks are ordinary characters in a word, but the CSV source still requires a quote
# character, so use a Unicode noncharacter reserved for internal use.
_QUOTE = "\uffff"
_TEXT_OPTIONS = {
    "sep": FIELD_SEPARATOR,
    "lineSep": line_files.LF,
    "quote": _QUOTE,
    "escape": _QUOTE,
    "nullValue": NULL_MARKER,
}


class DelimitedTable:
    """A catalog table with schema ``(word string, count double)``, queryable by name in SQL."""

    def __init__(self, spark: SparkSession, name: str, folder: str) -> None:
        self._spark = spark
        self.name = name
        self.folder = folder

    def create(self) -> DelimitedTable:
        """Register the external table unless it already exists at the same location."""
        catalog = self._spark.catalog
        location = Location(self._spark, self.folder)
        if not catalog.tableExists(self.name):
            location.make_folder()
            catalog.createTable(
                self.name, str(location), "csv", _SCHEMA, **_TEXT_OPTIONS
            )
        elif self._declared_folder() != str(location):
            raise OutputExistsError(f"the catalog has another table named {self.name}")
        return self

    def load(self, path: str) -> int:
        """Append every line of the export file at ``path``, or of all files under that folder.

        Lines are validated on load, so an invalid field is null for all downstream readers. The
        input is left in place, and loading it again appends duplicate rows.
        """
        raw_df = self._spark.read.text(
            path, lineSep=line_files.LF, recursiveFileLookup=True
        )
        lines_df = raw_df.select(
            normalize_export_line(decode_utf8(col("value"))).alias("line")
        )
        return self.append(
            lines_df.filter(col("line") != "").select(*parse_export_fields("line"))
        )

    def append(self, df: DataFrame) -> int:
        """Append ``(word, count)`` rows and return the number of rows written."""
        n_rows = line_files.write_lines(df, _format_line(), self.folder, mode="append")
        self._spark.catalog.refreshTable(self.name)
        return n_rows

    def append_once(self, df: DataFrame, staging: BatchLog, batch_number: int) -> None:
        """Append batch ``batch_number`` exactly once, even across retries and partial failures.

        The batch is committed to ``staging`` once, then each of its files is moved into the table.
        """
        if not staging.finished(batch_number):
            staging.attempt(
                batch_number,
                lambda folder: line_files.write_lines(df, _format_line(), folder),
            )
        for file in Location(
            self._spark, staging.finished(batch_number)[batch_number]
        ).glob("part-*"):
            target = Location(self._spark, f"{self.folder}/{file.rpartition('/')[2]}")
            Location(self._spark, file).publish_as(target)
        self._spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        """Return the table as a DataFrame."""
        return self._spark.table(self.name)

    def _declared_folder(self) -> str | None:
        metadata_df = self._spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(?)", [self.name]
        )
        location_row = metadata_df.filter(col("col_name") == "Location").first()
        return location_row and str(Location(self._spark, location_row.data_type))


def _format_line() -> Column:
    word = coalesce(_quote_if_needed(col("word")), lit(NULL_MARKER))
    return format_keyed_line(
        word, coalesce(col("count").cast("string"), lit(NULL_MARKER))
    )


def _quote_if_needed(word: Column) -> Column:
    """Quote ``word`` if the CSV parser would treat its first character as a BOM or a quote."""
    quote = lit(_QUOTE)
    quoted = concat(quote, replace(word, quote, lit(2 * _QUOTE)), quote)
    needs_quoting = substring(word, 1, 1).isin(line_files.BYTE_ORDER_MARK, _QUOTE)
    return when(needs_quoting, quoted).otherwise(word)

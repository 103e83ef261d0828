"""Export a keyed table, in typed or binary cell format, as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wordloom.functions.formats import has_tab_or_newline
from wordloom.jobs.intake import JobReport
from wordloom.operators.cells import FAMILY, QUALIFIER, decode_cells, scan_cells
from wordloom.operators.screening import validate_rows
from wordloom.sources.export_files import write_export, write_export_file
from wordloom.sources.filesystem import Location
from wordloom.sources.warehouse import Warehouse

CELLS_QUARANTINE = "cells"
AVERAGES_QUARANTINE = "averages"


def export_table(
    warehouse: Warehouse, table_name: str, folder: str, *, family: str = FAMILY
) -> JobReport:
    """Write the table to a new ``folder`` as sorted ``word<TAB>value`` lines.

    A cell table produces one line per current cell in ``family``, so a word can repeat.
    """
    Location(warehouse.spark, folder).require_unused()
    averages, n_quarantined = _prepare_export_rows(warehouse, table_name, family, None)
    return JobReport(write_export(averages, folder), n_quarantined)


def export_column(
    warehouse: Warehouse,
    table_name: str,
    path: str,
    *,
    family: str = FAMILY,
    qualifier: str = QUALIFIER,
) -> JobReport:
    """Write one column of the table, sorted by key, as a single CRLF file, overwriting ``path``."""
    averages, n_quarantined = _prepare_export_rows(
        warehouse, table_name, family, qualifier
    )
    sort_column = "row_key" if "row_key" in averages.columns else "word"
    return JobReport(write_export_file(averages, path, sort_column), n_quarantined)


def _prepare_export_rows(
    warehouse: Warehouse, table_name: str, family: str, qualifier: str | None
) -> tuple[DataFrame, int]:
    """Quarantine rows that cannot be exported. Return the valid rows and the quarantined count."""
    table = warehouse.read(table_name)
    if "row_key" in table.columns:
        cells, rejected = scan_cells(table, family, qualifier)
        return decode_cells(cells), warehouse.quarantine(CELLS_QUARANTINE, rejected)
    rejection_rules = {
        "no word or no value": col("word").isNull() | col("avg_count").isNull(),
        "word holds a tab or line end": has_tab_or_newline(col("word")),
    }
    averages, rejected = validate_rows(
        table.select("word", "avg_count"), rejection_rules
    )
    return averages, warehouse.quarantine(AVERAGES_QUARANTINE, rejected)

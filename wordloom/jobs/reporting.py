"""End-to-end pipeline from the corpus to the threshold and top-k reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wordloom.errors import OutputExistsError, RowCountError
from wordloom.jobs.build import build_index
from wordloom.jobs.export import export_table
from wordloom.operators.reports import DEFAULT_THRESHOLD, DEFAULT_TOP_K, build_reports
from wordloom.sources.filesystem import Location
from wordloom.sources.warehouse import Warehouse


def report_on_corpus(
    warehouse: Warehouse,
    lines: DataFrame,
    output_folder: str,
    keyed_table: str,
    sql_table: str,
    *,
    threshold: float = DEFAULT_THRESHOLD,
    k: int = DEFAULT_TOP_K,
    strict: bool = False,
) -> DataFrame:
    """Build, export and load, then return both reports as ``(report, word, count)``.

    Output is written to the ``index`` and ``export`` subfolders of a new folder, and
    ``sql_table`` must be new or empty. The run stops at the first stage that fails.
    """
    Location(warehouse.spark, output_folder).require_unused()
    target_table = warehouse.delimited_table(sql_table)
    if not target_table.read().isEmpty():
        raise OutputExistsError(f"the table {sql_table} already has rows")

    build_report = build_index(
        warehouse, lines, f"{output_folder}/index", keyed_table, strict=strict
    )
    export_table(warehouse, keyed_table, f"{output_folder}/export")
    target_table.load(f"{output_folder}/export")

    n_loaded = target_table.read().count()
    if n_loaded != build_report.n_written:
        raise RowCountError(
            f"{sql_table} has {n_loaded} rows but {keyed_table} has {build_report.n_written}"
        )
    return build_reports(target_table.read(), threshold, k)

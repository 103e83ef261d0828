"""Queries that export the keyed table to text, load it into SQL and build the two reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.jobs import export, reporting
from wordloom.naming import make_unique_name
from wordloom.operators import cells, reports
from wordloom.operators.counts import word_averages
from wordloom.queries import inputs
from wordloom.sources import export_files
from wordloom.sources.datasets import read_table
from wordloom.sources.warehouse import Warehouse


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 corpus words by average count per book, as a single lazy plan."""
    return reports.top_words(word_averages(inputs.compute_book_counts(spark, data_dir)))


def words_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus words whose average count per book exceeds 300, as a single lazy plan."""
    return reports.above_threshold(
        word_averages(inputs.compute_book_counts(spark, data_dir))
    ).select("word")


def top_words_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document table's top 100 words by average count, with each source as a book."""
    return reports.top_words(
        word_averages(inputs.compute_source_counts(spark, data_dir))
    )


def sort_by_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the stored averages by word, in the same order as the text outputs."""
    return reports.sort_by_word(read_table(spark, data_dir, "stored_averages"))


def cells_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the stored averages as binary cells for a wide-column store and return them as hex."""
    return cells.hex_encode_cells(
        cells.encode_cells(read_table(spark, data_dir, "stored_averages"))
    )


def cells_scan_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word, qualifier and value for each current, valid cell in the averages family."""
    scan_result = cells.scan_cells(read_table(spark, data_dir, "store_cells"))
    return cells.decode_cells(scan_result.accepted).select(
        "word", "qualifier", "avg_count"
    )


def cells_scan_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word and average for each row key in the cell dump with a valid current average."""
    scan_result = cells.scan_cells(
        read_table(spark, data_dir, "store_cells"), qualifier=cells.QUALIFIER
    )
    return cells.decode_cells(scan_result.accepted).select("word", "avg_count")


def export_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed table of stored averages as sorted TSV and read it back."""
    return _export_and_read_back(spark, data_dir, "stored_averages")


def export_table_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one column family of the cell dump as sorted TSV and read it back."""
    return _export_and_read_back(spark, data_dir, "store_cells")


def export_column_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cell dump's averages to one sorted CRLF file; read it back with line numbers."""
    warehouse = Warehouse.scratch(spark)
    path = f"{warehouse.root}/averages.txt"
    export.export_column(
        warehouse, _register_input_table(spark, data_dir, "store_cells"), path
    )
    return export_files.read_export_file(spark, path)


def load_delimited_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending exports into the tab-delimited SQL table and return its rows."""
    return spark.table(_load_exports(spark, data_dir))


def loaded_words_above_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the threshold report: words in the loaded SQL table with a count above 300."""
    return reports.above_threshold(
        spark.table(_load_exports(spark, data_dir)), value="count"
    ).select("word")


def loaded_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the top-words report: the top 100 rows of the loaded SQL table by count."""
    return reports.top_words(
        spark.table(_load_exports(spark, data_dir)), value="count"
    ).drop("rank")


def corpus_to_word_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: build the index and table, export, load into SQL, run both reports."""
    warehouse = Warehouse.scratch(spark)
    lines = inputs.corpus_lines(spark, data_dir)
    return reporting.report_on_corpus(
        warehouse,
        lines,
        warehouse.path("output"),
        inputs.AVERAGES_TABLE,
        make_unique_name("word_counts"),
    )


def _register_input_table(spark: SparkSession, data_dir: str, table: str) -> str:
    """Register the input ``table`` as a uniquely named temp view and return the view name."""
    view_name = make_unique_name(table)
    read_table(spark, data_dir, table).createTempView(view_name)
    return view_name


def _export_and_read_back(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    export.export_table(
        warehouse,
        _register_input_table(spark, data_dir, table),
        warehouse.path("export"),
    )
    return export_files.read_export(spark, warehouse.path("export"))


def _load_exports(spark: SparkSession, data_dir: str) -> str:
    """Restore the pending exports as files, load them into a new SQL table and return its name."""
    warehouse = Warehouse.scratch(spark)
    export_files.restore_export_files(
        read_table(spark, data_dir, "export_lines"), warehouse.path("exports")
    )
    table = warehouse.delimited_table(make_unique_name("word_counts"))
    table.load(warehouse.path("exports"))
    return table.name

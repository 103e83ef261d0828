"""CLI commands. Function parameters map to command-line arguments and options.

A ``corpus`` is a folder of text files, or a Parquet table of lines if it ends in ``.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from wordloom import queries
from wordloom.jobs import build, maintenance, reporting, resumable
from wordloom.jobs.export import export_column, export_table
from wordloom.jobs.intake import JobReport
from wordloom.jobs.refresh import refresh_files, store_file_counts
from wordloom.operators import reports
from wordloom.operators.cells import FAMILY, QUALIFIER
from wordloom.operators.segmentation import DEFAULT_MAX_WORD_CHARS
from wordloom.sources.index_files import (
    DEFAULT_SHARDS,
    find_in_shards,
    read_raw_index_lines,
)
from wordloom.sources.index_ranges import read_raw_line_chunks
from wordloom.sources.text_folder import read_text_folder
from wordloom.sources.warehouse import Warehouse
from wordloom.streaming import running
from wordloom.streaming.folder import index_new_files

KEYED_TABLE = "word_averages"
SQL_TABLE = "word_counts"
FILE_COUNTS_TABLE = "file_counts"


def build_index(
    warehouse: Warehouse,
    corpus: str,
    index_folder: str,
    table: str = KEYED_TABLE,
    strict: bool = False,
    decompress: bool = False,
    buckets: int = 0,
) -> JobReport:
    """Write the index files to a new folder and overwrite the keyed table of averages."""
    lines = _read_corpus(warehouse, corpus, decompress)
    return build.build_index(
        warehouse, lines, index_folder, table, strict=strict, n_buckets=buckets
    )


def build_cells(
    warehouse: Warehouse,
    corpus: str,
    table: str = KEYED_TABLE,
    strict: bool = False,
    decompress: bool = False,
) -> JobReport:
    """Overwrite the keyed table with one binary cell per word, without writing an index."""
    lines = _read_corpus(warehouse, corpus, decompress)
    return build.build_cell_table(warehouse, lines, table, strict=strict)


def build_shards(
    warehouse: Warehouse,
    corpus: str,
    index_folder: str,
    shards: int = DEFAULT_SHARDS,
    strict: bool = False,
) -> JobReport:
    """Write the index to a new folder as sorted shards, partitioned by word."""
    lines = _read_corpus(warehouse, corpus)
    return build.build_sharded_index(
        warehouse, lines, index_folder, shards, strict=strict
    )


def build_by_delivery(
    warehouse: Warehouse, lines_parquet: str, table: str = KEYED_TABLE
) -> resumable.BuildProgress:
    """Count words in the unprocessed batches (batch_no), then publish the table."""
    return resumable.build_by_batch(
        warehouse, warehouse.spark.read.parquet(lines_parquet), table
    )


def index_folder(
    warehouse: Warehouse,
    input_folder: str,
    output_folder: str,
    table: str = KEYED_TABLE,
    side_output: str = build.DEFAULT_SIDE_OUTPUT,
    strict: bool = False,
) -> JobReport:
    """Rebuild the keyed table from a folder of text files, writing the index as a side output."""
    return build.build_from_folder(
        warehouse,
        input_folder,
        output_folder,
        table,
        side_output=side_output,
        strict=strict,
    )


def export(
    warehouse: Warehouse, table: str, output_folder: str, family: str = FAMILY
) -> JobReport:
    """Export a keyed table to a new folder as sorted, tab-separated text."""
    return export_table(warehouse, table, output_folder, family=family)


def export_file(
    warehouse: Warehouse,
    table: str,
    output_file: str,
    family: str = FAMILY,
    qualifier: str = QUALIFIER,
) -> JobReport:
    """Export a keyed table's averages as a single CRLF file, overwriting any existing file."""
    return export_column(
        warehouse, table, output_file, family=family, qualifier=qualifier
    )


def load(warehouse: Warehouse, exports: str, table: str = SQL_TABLE) -> JobReport:
    """Append an exported file or folder to the SQL table, creating the table if needed."""
    return JobReport(warehouse.delimited_table(table).load(exports), 0)


def sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the warehouse tables."""
    return warehouse.sql(statement)


def above(
    warehouse: Warehouse,
    table: str = SQL_TABLE,
    threshold: float = reports.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Show the words in the SQL table whose average count is above a threshold."""
    return reports.above_threshold(warehouse.read(table), threshold, "count").select(
        "word"
    )


def top(
    warehouse: Warehouse, table: str = SQL_TABLE, k: int = reports.DEFAULT_TOP_K
) -> DataFrame:
    """Show the top k rows of the SQL table by average count."""
    return reports.top_words(warehouse.read(table), k, "count")


def run_all(
    warehouse: Warehouse,
    corpus: str,
    output_folder: str,
    table: str = KEYED_TABLE,
    sql_table: str = SQL_TABLE,
    threshold: float = reports.DEFAULT_THRESHOLD,
    k: int = reports.DEFAULT_TOP_K,
    strict: bool = False,
) -> DataFrame:
    """Build, export and load, then show the threshold and top-k reports."""
    lines = _read_corpus(warehouse, corpus)
    report_df = reporting.report_on_corpus(
        warehouse,
        lines,
        output_folder,
        table,
        sql_table,
        threshold=threshold,
        k=k,
        strict=strict,
    )
    return report_df.orderBy("report", desc("count"), "word")


def apply_puts(
    warehouse: Warehouse, puts_parquet: str, table: str = KEYED_TABLE
) -> JobReport:
    """Merge a table of puts (put_id, word, avg_count, put_at) into the keyed table."""
    return maintenance.apply_puts(
        warehouse, warehouse.spark.read.parquet(puts_parquet), table
    )


def upsert_corpus(
    warehouse: Warehouse, corpus: str, table: str = KEYED_TABLE, strict: bool = False
) -> JobReport:
    """Upsert a corpus's word averages into the keyed table, leaving other words unchanged."""
    lines = _read_corpus(warehouse, corpus)
    return maintenance.upsert_corpus(warehouse, lines, table, strict=strict)


def compact(
    warehouse: Warehouse, table: str = KEYED_TABLE, key: str = "word", buckets: int = 0
) -> JobReport:
    """Compact a keyed table's upserts into a new snapshot; key columns are comma-separated."""
    return JobReport(warehouse.keyed_table(table, key.split(",")).compact(buckets), 0)


def replaced(warehouse: Warehouse, table: str = KEYED_TABLE) -> DataFrame:
    """Show a keyed table's superseded folders, which can be deleted once they have no readers."""
    folder_sizes = warehouse.keyed_table(table).superseded()
    return warehouse.spark.createDataFrame(
        folder_sizes.items(), "folder string, n_bytes bigint"
    )


def repair(
    warehouse: Warehouse,
    lines_parquet: str,
    output_folder: str,
    max_word_chars: int = DEFAULT_MAX_WORD_CHARS,
) -> DataFrame:
    """Write the lines to a new folder with unsegmented text split into words; show the splits."""
    lines = warehouse.spark.read.parquet(lines_parquet)
    return maintenance.repair_corpus(lines, output_folder, max_word_chars)


def extend_index(
    warehouse: Warehouse,
    old_index: str,
    corpus: str,
    new_index: str,
    strict: bool = False,
    piece_bytes: int = 0,
) -> JobReport:
    """Merge a corpus with an index, read by line or in chunks, and write it to a new folder."""
    if piece_bytes:
        index_lines = read_raw_line_chunks(warehouse.spark, old_index, piece_bytes)
    else:
        index_lines = read_raw_index_lines(warehouse.spark, old_index)
    lines = _read_corpus(warehouse, corpus)
    return maintenance.extend_index(
        warehouse, index_lines, lines, new_index, strict=strict
    )


def store_counts(
    warehouse: Warehouse,
    corpus: str,
    counts_table: str = FILE_COUNTS_TABLE,
    table: str = KEYED_TABLE,
    strict: bool = False,
) -> JobReport:
    """Store the per-file word counts and the keyed table that refresh updates incrementally."""
    lines = _read_corpus(warehouse, corpus)
    return store_file_counts(warehouse, lines, counts_table, table, strict=strict)


def refresh(
    warehouse: Warehouse,
    changes_parquet: str,
    counts_table: str = FILE_COUNTS_TABLE,
    table: str = KEYED_TABLE,
) -> JobReport:
    """Apply file update and delete events to the stored counts and the keyed table."""
    changes = warehouse.spark.read.parquet(changes_parquet)
    return refresh_files(warehouse, changes, counts_table, table)


def find(
    warehouse: Warehouse, index_folder: str, word: str, shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Show a word's postings from a sharded index, reading only its shard."""
    return find_in_shards(warehouse.spark, index_folder, word, shards)


def watch(
    warehouse: Warehouse, input_folder: str, table: str = "postings", every: str = ""
) -> None:
    """Index new files in a folder, either once or at a trigger interval such as "1 minute"."""
    sinks = index_new_files(warehouse, input_folder, table)
    if every:
        running.start(warehouse.spark, sinks, every)
        warehouse.spark.streams.awaitAnyTermination()
    else:
        running.run_available_now(warehouse.spark, sinks)


def quarantine(warehouse: Warehouse, name: str) -> DataFrame:
    """Show the rows and rejection reasons in a quarantine table, such as lines, cells or puts."""
    return warehouse.quarantined(name)


def query(warehouse: Warehouse, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query over a folder of Parquet tables."""
    catalog = queries.catalog()
    if name not in catalog:
        raise ValueError(
            f"there is no query {name}; choose from {', '.join(sorted(catalog))}"
        )
    return catalog[name](warehouse.spark, data_dir)


def _read_corpus(
    warehouse: Warehouse, corpus: str, decompress: bool = False
) -> DataFrame:
    if corpus.rstrip("/").endswith(".parquet"):
        return warehouse.spark.read.parquet(corpus)
    return read_text_folder(warehouse.spark, corpus, decompress=decompress)


ALL_COMMANDS = (
    build_index,
    build_cells,
    build_shards,
    build_by_delivery,
    index_folder,
    export,
    export_file,
    load,
    sql,
    above,
    top,
    run_all,
    apply_puts,
    upsert_corpus,
    compact,
    replaced,
    repair,
    extend_index,
    store_counts,
    refresh,
    find,
    watch,
    quarantine,
    query,
)

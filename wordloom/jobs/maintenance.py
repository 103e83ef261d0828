"""Maintenance jobs that update stored results without a full rebuild from the source text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wordloom.errors import MissingTableError
from wordloom.jobs.intake import JobReport, count_corpus
from wordloom.operators.cells import CELL_KEY, build_word_table
from wordloom.operators.changes import (
    validate_puts,
    build_upsert_cells,
    get_latest_puts,
)
from wordloom.operators.counts import merge_counts, validate_counts, word_averages
from wordloom.operators.postings import (
    parse_postings,
    build_posting_chunks,
    validate_index_lines,
)
from wordloom.operators.segmentation import (
    DEFAULT_MAX_WORD_CHARS,
    segment_long_words,
    apply_segmentations,
)
from wordloom.plans.reuse import materialize
from wordloom.sources.filesystem import Location
from wordloom.sources.index_files import write_index
from wordloom.sources.keyed_table import VacuumResult
from wordloom.sources.warehouse import Warehouse

PUTS_QUARANTINE = "puts"
COUNTS_QUARANTINE = "counts"
INDEX_LINES_QUARANTINE = "index_lines"


def apply_puts(warehouse: Warehouse, puts: DataFrame, table_name: str) -> JobReport:
    """Upsert the latest put for each word into the keyed table, in typed or binary cell format.

    Only the changed rows are written, and applying a batch is idempotent.
    """
    valid, rejected = validate_puts(puts)
    n_quarantined = warehouse.quarantine(PUTS_QUARANTINE, rejected)
    table = warehouse.keyed_table(table_name)
    latest_puts = get_latest_puts(valid)
    if table.exists() and "row_key" in (existing := table.read()).columns:
        cells = build_upsert_cells(latest_puts, existing)
        return JobReport(
            warehouse.keyed_table(table_name, CELL_KEY).upsert(cells), n_quarantined
        )
    return JobReport(
        table.upsert(latest_puts.select("word", "avg_count")), n_quarantined
    )


def upsert_corpus(
    warehouse: Warehouse, lines: DataFrame, table_name: str, *, strict: bool = False
) -> JobReport:
    """Upsert the word averages of ``lines`` into the keyed table, leaving other words unchanged."""
    counts, n_quarantined, _ = count_corpus(warehouse, lines, strict=strict)
    return JobReport(
        warehouse.keyed_table(table_name).upsert(word_averages(counts)), n_quarantined
    )


def vacuum_table(warehouse: Warehouse, table_name: str) -> VacuumResult:
    """Reclaim storage from superseded table versions, limited to those written by this run.

    The current rows, including all puts since the last rebuild, are unaffected.
    """
    table = warehouse.keyed_table(table_name)
    if not table.exists():
        raise MissingTableError(
            f"there is no keyed table {table_name} in {warehouse.root}"
        )
    return table.free_superseded()


def repair_corpus(
    lines: DataFrame, folder: str, max_word_chars: int = DEFAULT_MAX_WORD_CHARS
) -> DataFrame:
    """Segment overlong words, write ``lines`` to a new Parquet ``folder`` and return the splits."""
    Location(lines.sparkSession, folder).require_unused()
    segmentations = materialize(segment_long_words(lines, max_word_chars))
    apply_segmentations(lines, segmentations, max_word_chars).write.parquet(folder)
    return segmentations


def merge_batches(
    warehouse: Warehouse, partial_counts: DataFrame, table_name: str
) -> JobReport:
    """Overwrite the count table ``(word, book, tf)`` with the sum of the per-batch counts."""
    valid, rejected = validate_counts(partial_counts)
    n_quarantined = warehouse.quarantine(COUNTS_QUARANTINE, rejected)
    table = warehouse.keyed_table(table_name, ("word", "book"))
    return JobReport(table.replace(merge_counts(valid)), n_quarantined)


def recover_postings(
    warehouse: Warehouse, index_lines: DataFrame
) -> tuple[DataFrame, int]:
    """Parse index lines. Return the typed postings and the count of malformed lines quarantined."""
    valid, rejected = validate_index_lines(index_lines)
    return parse_postings(valid), warehouse.quarantine(INDEX_LINES_QUARANTINE, rejected)


def extend_index(
    warehouse: Warehouse,
    index_lines: DataFrame,
    lines: DataFrame,
    folder: str,
    *,
    strict: bool = False,
) -> JobReport:
    """Merge an existing index with the counts of new ``lines`` and write it to a new folder."""
    Location(warehouse.spark, folder).require_unused()
    counts, n_invalid_names, _ = count_corpus(warehouse, lines, strict=strict)
    postings, n_malformed = recover_postings(warehouse, index_lines)
    combined = counts.unionByName(postings.select(*counts.columns))
    # Keys rarely repeat on either side, so map-side aggregation would only waste memory.
    merged = materialize(merge_counts(combined.repartition("word", "book")))
    return JobReport(
        write_index(build_posting_chunks(merged), folder), n_invalid_names + n_malformed
    )


def migrate_cells(warehouse: Warehouse, dump: DataFrame, table_name: str) -> JobReport:
    """Store a dump of versioned binary cells as a typed table with one row per key."""
    return JobReport(
        warehouse.keyed_table(table_name, ("row_key_hex",)).replace(
            build_word_table(dump)
        ),
        0,
    )

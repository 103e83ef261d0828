"""Corpus ingestion and result types shared by all jobs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct

from wordloom.errors import RejectedInputError
from wordloom.operators.corpus import repartition_for_counting
from wordloom.operators.counts import split_counts_and_rejects, tally
from wordloom.plans.reuse import materialize_with_metric
from wordloom.sources.warehouse import Warehouse

# Quarantine table for corpus rows whose file name cannot be parsed into a book name.
LINES_QUARANTINE = "lines"


class JobReport(NamedTuple):
    """The number of rows a job wrote to its main output and the number it quarantined."""

    n_written: int
    n_quarantined: int


class CountedCorpus(NamedTuple):
    """A corpus's materialized word counts, quarantined row count and approximate book count."""

    counts: DataFrame
    n_quarantined: int
    n_books: int


def count_corpus(
    warehouse: Warehouse,
    lines: DataFrame,
    *,
    strict: bool = False,
    by: Sequence[str] = ("book",),
) -> CountedCorpus:
    """Count words in a single scan of ``lines`` and quarantine rows with an invalid file name.

    With ``strict``, an invalid row fails the job instead, before any output is written.
    """
    partitioned = repartition_for_counting(lines)
    raw_counts, n_books = materialize_with_metric(
        tally(partitioned, by), approx_count_distinct("book")
    )
    counts, rejected = split_counts_and_rejects(raw_counts)
    if not strict:
        return CountedCorpus(
            counts, warehouse.quarantine(LINES_QUARANTINE, rejected), n_books
        )
    invalid_row = rejected.select("file_name").first()
    if invalid_row is not None:
        raise RejectedInputError(
            f"the file name {invalid_row.file_name!r} gives no book"
        )
    return CountedCorpus(counts, 0, n_books)

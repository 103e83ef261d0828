"""A task counts a small share of a corpus even where its files come in large row groups.

All books and words here are made up for the tests.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.frames import create_arrow_table
from tests.test_growth import record_calls
from tests.test_streaming import line
from wordloom.jobs import intake
from wordloom.operators.corpus import repartition_for_counting
from wordloom.plans import partitions
from wordloom.queries import catalog, inputs
from wordloom.sources.datasets import SCHEMAS, read_table

LINES_PER_GROUP = 30_000
N_GROUPS = 5


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write one long book with 40 equally frequent words and a saved search for one of them."""
    folder = tmp_path_factory.mktemp("large row groups")
    (folder / "corpus_lines.parquet").mkdir()
    words = ["w", *(sha256(bytes(n)).hexdigest() for n in range(39))]
    for group in range(N_GROUPS):
        line_numbers = range(group * LINES_PER_GROUP, (group + 1) * LINES_PER_GROUP)
        lines = create_arrow_table(
            [line(1, n, words[n % 40]) for n in line_numbers], SCHEMAS["corpus_lines"]
        )
        pq.write_table(lines, folder / "corpus_lines.parquet" / f"part-{group}")
    searches = create_arrow_table([(7, "w", None)], SCHEMAS["saved_searches"])
    pq.write_table(searches, folder / "saved_searches.parquet")
    return str(folder)


@pytest.fixture
def tiny_tasks(monkeypatch) -> None:
    """Lower the target task size so that each row group is several times larger than it."""
    monkeypatch.setattr(partitions, "_TASK_BYTES", 32 << 10)


def largest_share(lines, *_) -> int:
    return max(n for _, n in collect_rows(lines.groupBy(spark_partition_id()).count()))


def test_small_row_groups_are_not_repartitioned(spark, data_dir, monkeypatch):
    lines = read_table(spark, data_dir, "corpus_lines")
    monkeypatch.setattr(
        partitions, "_TASK_BYTES", partitions.get_input_bytes(lines) // 2
    )
    assert repartition_for_counting(lines) is lines


@pytest.mark.usefixtures("tiny_tasks")
def test_input_without_line_numbers_is_repartitioned(spark, data_dir):
    lines = repartition_for_counting(
        read_table(spark, data_dir, "corpus_lines").drop("line_no")
    )
    assert (
        lines.count() == N_GROUPS * LINES_PER_GROUP
        and largest_share(lines) < LINES_PER_GROUP
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_approx_book_candidates_counts_words_in_small_partitions(
    spark, data_dir, monkeypatch
):
    partition_sizes = record_calls(monkeypatch, inputs, "count_words", largest_share)
    assert_same_rows(catalog()["approx_book_candidates"](spark, data_dir), [(7, "b1")])
    assert max(partition_sizes) < LINES_PER_GROUP * 2 / 3


@pytest.mark.usefixtures("tiny_tasks")
def test_word_reports_count_words_in_small_partitions(spark, data_dir, monkeypatch):
    partition_sizes = record_calls(monkeypatch, intake, "tally", largest_share)
    reports = catalog()["corpus_to_word_reports"](spark, data_dir).drop("word")
    average = N_GROUPS * LINES_PER_GROUP / 40
    assert_same_rows(reports, [("above_threshold", average), ("top", average)] * 40)
    assert max(partition_sizes) < LINES_PER_GROUP * 2 / 3

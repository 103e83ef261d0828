"""Tests that index lines are written and read in chunks, with the same bytes as unchunked writes."""

from __future__ import annotations

import random
from itertools import repeat
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.frames import (
    COUNTS_SCHEMA,
    read_folder_text,
    create_df,
    list_part_files,
)
from wordloom.errors import OutputExistsError
from wordloom.operators.postings import build_posting_chunks, explode_posting_lists
from wordloom.session import BATCH_BYTES_SETTING
from wordloom.sources import index_files, index_ranges, streamed_lines

BOOKS = sorted(f"{prefix}{n}" for n in range(20) for prefix in ("b", "甲; 1; "))
WORDS = sorted(f"{prefix}{n}" for n in range(40) for prefix in ("w", "\ufeff", "a:1;"))
BOOKS_BY_WORD = {
    word: sorted(random.Random(n).sample(BOOKS, n % 40 + 1))
    for n, word in enumerate(WORDS)
}
POSTINGS_TEXT_BY_WORD = {
    word: "".join(f"{book}:{len(book)}; " for book in books)
    for word, books in BOOKS_BY_WORD.items()
}

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(scope="module")
def pieces(spark):
    counts = [
        (word, book, len(book))
        for word, books in BOOKS_BY_WORD.items()
        for book in books
    ]
    return spark.createDataFrame(
        build_posting_chunks(create_df(spark, counts[::-1], COUNTS_SCHEMA), 3).toArrow()
    )


def test_posting_chunks_respect_max_size(pieces):
    assert pieces.selectExpr("max(regexp_count(postings_text, ':'))").first()[0] == 3


def test_lines_stay_intact_across_batches_and_task_retries(
    spark, pieces, tmp_path, configure, monkeypatch
):
    write_lines = streamed_lines._write_lines

    def fail_first_task_attempt(batches, stream):
        if TaskContext.get().attemptNumber() == 0:
            write_lines([next(batches)], stream)
            raise ConnectionError("made-up loss of an executor")
        return write_lines(batches, stream)

    configure({BATCH_BYTES_SETTING: "200"})
    monkeypatch.setattr(streamed_lines, "_write_lines", fail_first_task_attempt)
    folder = tmp_path / "my index"
    assert index_files.write_index(pieces, str(folder)) == len(WORDS)
    text = "".join(part.read_text("utf-8-sig") for part in list_part_files(folder))
    assert text == "".join(f"{word}\t{POSTINGS_TEXT_BY_WORD[word]}\n" for word in WORDS)
    assert len(list_part_files(folder)) == 8 and list(tmp_path.iterdir()) == [folder]
    assert_same_rows(
        index_files.read_index(spark, str(folder)), POSTINGS_TEXT_BY_WORD.items()
    )

    chunks_df = index_ranges.read_index_chunks(spark, str(folder), piece_bytes=30)
    assert chunks_df.selectExpr("max(octet_length(postings_text))").first()[0] < 50
    expected = [
        (w, n, book, len(book))
        for w in WORDS
        for n, book in enumerate(BOOKS_BY_WORD[w])
    ]
    assert_same_rows(
        explode_posting_lists(chunks_df).selectExpr(
            "word", "n_before + pos", "book", "tf"
        ),
        expected,
    )
    with pytest.raises(OutputExistsError):
        index_files.write_index(pieces, str(folder))


def test_chunked_and_unchunked_input_produce_same_shards(spark, pieces, tmp_path):
    unchunked_df = create_df(
        spark, POSTINGS_TEXT_BY_WORD.items(), "word string, postings_text string"
    )
    for name, index_df in {"whole": unchunked_df, "pieces": pieces}.items():
        assert index_files.write_shards(index_df, str(tmp_path / name), 11) == len(
            WORDS
        )
    expected = collect_rows(index_files.read_shards(spark, str(tmp_path / "whole")))
    assert_same_rows(index_files.read_shards(spark, str(tmp_path / "pieces")), expected)


def test_failed_write_leaves_no_files_and_empty_input_writes_empty_index(
    spark, pieces, tmp_path
):
    folder = tmp_path / "index"
    with pytest.raises(PySparkException):
        index_files.write_index(
            pieces.withColumn("piece", pieces.word.cast("int")), str(folder)
        )
    assert not list(tmp_path.iterdir())
    assert index_files.write_index(
        pieces.limit(0), str(folder)
    ) == 0 and not read_folder_text(folder)
    assert index_ranges.read_index_chunks(spark, str(folder)).isEmpty()


def test_line_over_2gb_is_written_with_bounded_memory():
    chunk = pa.record_batch(
        {"word": [b"the"], "postings_text": [b"book:1; " * (1 << 17)]}
    )
    write_sizes = []
    allocated_bytes = []
    baseline_bytes = pa.total_allocated_bytes()

    def write(data) -> None:
        write_sizes.append(len(data))
        allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)

    assert (
        streamed_lines._write_lines(repeat(chunk, 2100), SimpleNamespace(write=write))
        == 1
    )
    assert (
        sum(write_sizes) == len("the\t\n") + (2100 << 20)
        and max(allocated_bytes) < 4 << 20
    )

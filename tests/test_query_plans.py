"""Tests that lazy queries scan the corpus once, prune columns, push down filters and stay in the JVM."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col

from tests.support.frames import final_plan
from wordloom.operators.counts import tally
from wordloom.operators.reports import above_threshold
from wordloom.queries import catalog, inputs
from wordloom.sources.datasets import read_table

SINGLE_SCAN_QUERIES = [
    "approx_book_candidates",
    "approx_frequent_words",
    "author_rollup",
    "author_signature_words",
    "book_keywords",
    "book_vocabulary_profiles",
    "boolean_search",
    "collocations",
    "phrase_search",
    "ranked_search",
    "similar_books",
    "top_books_per_word",
    "vocabulary_coverage",
    "word_statistics",
    "write_sharded_index",
]


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_corpus_is_scanned_once(spark, sample_dir, monkeypatch, name):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lines_df = read_table(spark, sample_dir, "corpus_lines")
    monkeypatch.setattr(
        inputs,
        "corpus_lines",
        lambda *_: lines_df.mapInArrow(count_rows, lines_df.schema),
    )
    catalog()[name](spark, sample_dir).toArrow()
    assert rows_read.value == lines_df.count()


def test_top_words_prunes_columns_and_uses_partial_aggregation(spark, sample_dir):
    plan = final_plan(catalog()["top_words"](spark, sample_dir))
    assert re.search(
        r"ReadSchema: struct<file_name:string,text:string(,_tmp\w+:bigint)?>", plan
    )
    assert (
        "partial_count" in plan
        and "partial_sum" in plan
        and "TakeOrderedAndProject" in plan
    )
    assert not re.search("Python|Arrow|Pandas", plan)


def test_tally_reads_only_columns_needed_for_counts_and_quarantine(spark, sample_dir):
    plan = final_plan(tally(read_table(spark, sample_dir, "corpus_lines")))
    assert (
        "ReadSchema: struct<file_id:bigint,line_no:bigint,file_name:string,text:string>"
        in plan
    )


def test_filters_are_pushed_down_to_scans(spark, sample_dir):
    filtered_df = above_threshold(read_table(spark, sample_dir, "stored_averages"))
    assert "GreaterThan(avg_count,300.0)" in final_plan(filtered_df)
    assert "EqualTo(family,Content)" in final_plan(
        catalog()["cells_scan_family"](spark, sample_dir)
    )
    averages_df = inputs.create_warehouse_with_averages(spark, sample_dir).read(
        inputs.AVERAGES_TABLE
    )
    assert "EqualTo(word,x)" in final_plan(averages_df.where(col("word") == "x"))


def test_search_filters_to_query_terms_before_aggregating(spark, sample_dir):
    plan = final_plan(catalog()["boolean_search"](spark, sample_dir))
    aggregate_match = re.search(r"HashAggregate\(keys=\[word.*partial_count", plan)
    assert "LeftSemi" in plan[aggregate_match.end() :]

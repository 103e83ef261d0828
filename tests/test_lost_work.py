"""Fault tolerance tests: results are unchanged by task retries or loss of cached data."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.support.comparing import assert_same_rows
from tests.support.frames import (
    AVERAGES_SCHEMA,
    LINES_SCHEMA,
    read_folder_text,
    create_df,
)
from wordloom.jobs.build import build_index
from wordloom.plans.reuse import materialize
from wordloom.sources.text_folder import write_files


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that each task's first attempt fails after emitting all of its rows."""

    def emit_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    return df.mapInArrow(emit_then_fail, df.schema)


def test_build_index_does_not_double_count_on_task_retry(spark, warehouse, tmp_path):
    lines = fail_first_task_attempt(
        create_df(spark, [("a.x.y", "w w"), ("b.x.y", "w"), ("bad", "w")], LINES_SCHEMA)
    )
    assert build_index(warehouse, lines, str(tmp_path / "index"), "t") == (1, 1)
    assert read_folder_text(tmp_path / "index") == "w\ta:2; b:1; \n"
    assert_same_rows(warehouse.read("t"), [("w", 1.5)])


def test_failed_write_attempt_leaves_no_duplicate_rows(spark, warehouse):
    rows = [(f"w{n:02}", 1.0) for n in range(40)]
    table = warehouse.keyed_table("t")
    assert table.replace(
        fail_first_task_attempt(create_df(spark, rows, AVERAGES_SCHEMA)), presorted=True
    ) == len(rows)
    assert_same_rows(table.read(), rows)


def test_write_files_is_idempotent_on_task_retry(spark, tmp_path):
    files = create_df(
        spark,
        [("a", b"first"), ("b", b"second")],
        "file_name string, file_bytes binary",
    )
    write_files(fail_first_task_attempt(files), str(tmp_path))
    visible_files = {file.name: file.read_bytes() for file in tmp_path.glob("[!.]*")}
    assert visible_files == {"a": b"first", "b": b"second"}


def test_materialized_df_survives_source_change_and_cache_clear(spark, tmp_path):
    source = tmp_path / "source.txt"
    source.write_text("original\n")
    materialized_df = materialize(spark.read.text(str(source)).distinct())
    source.write_text("changed since\n")
    spark.catalog.clearCache()
    assert_same_rows(materialized_df, [("original",)])

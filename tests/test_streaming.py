"""Tests that streaming jobs keep their tables up to date and that micro-batch replay is idempotent."""

from __future__ import annotations

import os
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.comparing import assert_same_rows
from tests.support.frames import AVERAGES_SCHEMA, create_arrow_table, create_df
from tests.support.tables import at
from wordloom import commands
from wordloom.errors import OutputExistsError
from wordloom.naming import make_unique_name
from wordloom.plans.reuse import cached
from wordloom.sources.datasets import SCHEMAS
from wordloom.sources.warehouse import Warehouse
from wordloom.streaming import corpus, folder, running, tables
from wordloom.streaming.folder import index_new_files


def delete_last_commits(warehouse: Warehouse) -> None:
    """Delete each checkpoint's last commit to simulate a crash just after the sink wrote the batch."""
    commit_dirs = list(Path(warehouse.root).glob("progress/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(commit.name) for commit in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


class CrashReplayFeed:
    """Feeds test rows to a streaming job, simulating a crash after each run to force a replay."""

    def __init__(self, warehouse: Warehouse, table: str, job) -> None:
        self.warehouse = warehouse
        self.schema = SCHEMAS[table]
        self.job = job
        self.inbox = Path(warehouse.path("inbox"))
        self.inbox.mkdir(parents=True)

    def deliver(self, *rows: tuple) -> None:
        pq.write_table(
            create_arrow_table(rows, self.schema), self.inbox / make_unique_name("rows")
        )
        spark = self.warehouse.spark
        stream_df = spark.readStream.schema(self.schema).parquet(str(self.inbox))
        running.run_available_now(spark, self.job(stream_df))
        delete_last_commits(self.warehouse)


def line(file_id: int, line_no: int, text: str, hours: float = 0) -> tuple:
    return file_id, line_no, f"b{file_id}.txt.segment", text, 1, at(hours)


def test_maintain_averages_upserts_only_changed_words(spark, warehouse):
    feed = CrashReplayFeed(
        warehouse, "corpus_lines", lambda s: corpus.maintain_averages(warehouse, s, "t")
    )
    feed.deliver(line(1, 1, "w w still"), (9, 1, "nameless", "w", 1, at(0)))
    assert_same_rows(
        warehouse.read("t"), [("w", 2, 1, 2.0, 0), ("still", 1, 1, 1.0, 0)]
    )
    feed.deliver(line(1, 2, "w"), line(2, 1, "w w"))
    assert_same_rows(
        warehouse.read("t"), [("w", 5, 2, 2.5, 1), ("still", 1, 1, 1.0, 0)]
    )

    last_upsert = max(Path(warehouse.keyed_table("t").folder).glob("upserts/*"))
    assert_same_rows(spark.read.parquet(str(last_upsert)).select("word"), [("w",)])
    assert_same_rows(
        warehouse.quarantined("t_rejected").select("file_name"), [("nameless",)]
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_replay_is_idempotent_when_micro_batch_triggers_bucketing(warehouse):
    feed = CrashReplayFeed(
        warehouse, "corpus_lines", lambda s: corpus.maintain_averages(warehouse, s, "t")
    )
    feed.deliver(line(1, 1, "w w still"))
    feed.deliver(line(1, 2, "w"), line(2, 1, "w w"))
    assert warehouse.keyed_table("t").buckets()
    assert_same_rows(
        warehouse.read("t"), [("w", 5, 2, 2.5, 1), ("still", 1, 1, 1.0, 0)]
    )


@pytest.mark.parametrize(
    "job", [corpus.maintain_averages, corpus.maintain_daily_top_words]
)
def test_streamed_lines_are_tokenized_once_without_python_udfs(
    warehouse, monkeypatch, job
):
    plans = []

    def spy_cached(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return cached(df)

    monkeypatch.setattr(corpus, "cached", spy_cached)
    CrashReplayFeed(
        warehouse, "corpus_lines", lambda s: job(warehouse, s, "t")
    ).deliver(line(1, 1, "w"))
    [plan] = plans
    assert plan.count("Generate explode") == 1 and not re.search(
        "Python|Arrow|Pandas", plan
    )
    assert not list(Path(warehouse.root).glob("progress/*/state/*"))


@pytest.mark.parametrize(("resent_lines", "tf"), [(True, 2), (False, 4)])
def test_resent_lines_are_deduplicated_across_restarts_when_enabled(
    warehouse, resent_lines, tf
):
    feed = CrashReplayFeed(
        warehouse,
        "corpus_lines",
        lambda s: corpus.maintain_index(warehouse, s, "t", resent_lines=resent_lines),
    )
    feed.deliver(line(1, 1, "w", 9000), line(1, 1, "w", 9000))
    feed.deliver(line(1, 1, "w", 9000), line(1, 2, "w", -9000))
    assert_same_rows(warehouse.read("t"), [("w", "b1", tf)])


def test_late_data_updates_already_reported_day(warehouse):
    feed = CrashReplayFeed(
        warehouse,
        "corpus_lines",
        lambda s: corpus.maintain_daily_top_words(warehouse, s, "t", k=1),
    )
    later_day_row = (at(900).date(), 1, "other", 1, 1, 1.0)
    feed.deliver(line(1, 1, "x x x x y y y"), line(3, 1, "other", 900))
    assert_same_rows(
        warehouse.read("t"), [(at(0).date(), 1, "x", 4, 1, 4.0), later_day_row]
    )
    feed.deliver(line(2, 1, "x", 23.9))
    assert_same_rows(
        warehouse.read("t"), [(at(0).date(), 1, "y", 3, 1, 3.0), later_day_row]
    )


def test_late_data_updates_word_register(warehouse):
    feed = CrashReplayFeed(
        warehouse,
        "corpus_lines",
        lambda s: corpus.maintain_word_register(warehouse, s, "t"),
    )
    feed.deliver(line(1, 1, "w", 50))
    feed.deliver(line(3, 1, "w", 2), line(2, 1, "w", 2))
    assert_same_rows(warehouse.read("t"), [("w", at(2), "b2", at(50))])


def test_each_alert_is_raised_once(spark, warehouse):
    searches_df = create_df(spark, [(7, "b a", "not")], SCHEMAS["saved_searches"])
    feed = CrashReplayFeed(
        warehouse,
        "corpus_lines",
        lambda s: corpus.raise_search_alerts(warehouse, s, searches_df, "t"),
    )
    feed.deliver(line(1, 1, "a b"), line(1, 2, "a b not"))
    feed.deliver(line(1, 1, "a b"), line(1, 3, "b x a"), line(1, 4, "a a"))
    assert_same_rows(
        warehouse.read("t"), [(7, 1, 1, "b1.txt.segment"), (7, 1, 3, "b1.txt.segment")]
    )


def test_late_and_retried_puts_do_not_overwrite_newer_values(spark, warehouse):
    warehouse.keyed_table("t").replace(
        create_df(spark, [("w", 1.0), ("kept", 1.0)], AVERAGES_SCHEMA)
    )
    feed = CrashReplayFeed(
        warehouse, "average_puts", lambda s: tables.apply_puts(warehouse, s, "t")
    )
    feed.deliver((1, "w", 2.0, at(1)), (2, "w", 3.0, at(5)), (3, "", 1.0, at(5)))
    feed.deliver((1, "w", 2.0, at(1)), (4, "w", 4.0, at(4)))
    assert_same_rows(
        warehouse.read("t"), [("w", 3.0, 2, at(5)), ("kept", 1.0, None, None)]
    )
    assert_same_rows(
        warehouse.quarantined("t_rejected").select("put_id", "reason"), [(3, "no word")]
    )


def test_load_exports_appends_to_existing_rows_exactly_once(spark, warehouse, tmp_path):
    table_name = make_unique_name("loaded")
    (tmp_path / "export").write_text("old\t400.0\n")
    warehouse.delimited_table(table_name).load(str(tmp_path / "export"))
    feed = CrashReplayFeed(
        warehouse,
        "export_lines",
        lambda s: tables.load_exports(warehouse, s, table_name, "report"),
    )
    feed.deliver((1, "f", "w\t301.0\r"), (2, "f", ""))
    feed.deliver((3, "f", "w\t301.0"), (4, "f", "v\tbad"))
    expected = [("old", 400.0), ("w", 301.0), ("w", 301.0), ("v", None)]
    assert_same_rows(spark.table(table_name), expected)
    assert_same_rows(warehouse.read(table_name), expected)
    assert_same_rows(
        commands.top(warehouse, table_name).select("word", "count"), expected
    )
    assert_same_rows(
        commands.above(warehouse, table_name).select("word"), [("old",), ("w",), ("w",)]
    )
    assert_same_rows(warehouse.read("report"), [("f", 3, 1, 1, 2, 301.0)])


def test_load_exports_rejects_name_used_by_another_table_type(spark, warehouse):
    warehouse.keyed_table("taken").create(AVERAGES_SCHEMA)
    with pytest.raises(OutputExistsError, match="another kind"):
        tables.load_exports(
            warehouse, create_df(spark, [], SCHEMAS["export_lines"]), "taken", "report"
        )


def test_request_is_counted_once_per_sliding_window(spark, warehouse):
    averages_df = create_df(spark, [("w", 1.0)], AVERAGES_SCHEMA)
    feed = CrashReplayFeed(
        warehouse,
        "word_lookups",
        lambda s: tables.monitor_hit_rates(warehouse, s, averages_df, "t"),
    )
    feed.deliver((1, "w", at(6)))
    feed.deliver((1, "w", at(6)), (2, None, at(5.99)))
    expected = [
        (at(-18), 1, 0, 0.0),
        *[(at(h), 2, 1, 0.5) for h in (-12, -6, 0)],
        (at(6), 1, 1, 1.0),
    ]
    assert_same_rows(warehouse.read("t").drop("last_batch"), expected)


class TestWatchedFolder:
    def test_each_file_is_counted_once_regardless_of_name_or_mtime(
        self, spark, warehouse, books_folder
    ):
        def ingest_and_read_counts():
            running.run_available_now(
                spark, index_new_files(warehouse, str(books_folder), "t", 3)
            )
            delete_last_commits(warehouse)
            return warehouse.read("t").where("word = 'sword'").select("book", "tf")

        assert_same_rows(ingest_and_read_counts(), [("solo", 1)])
        for name in ["solo.txt.seg", "[illustrated].txt.seg", "nameless"]:
            (books_folder / name).write_text("sword sword")
        os.utime(books_folder / "solo.txt.seg", (0, 0))
        ingest_and_read_counts()
        assert_same_rows(ingest_and_read_counts(), [("solo", 3), ("[illustrated]", 2)])
        assert_same_rows(
            warehouse.quarantined("t_rejected").select("file_name"), [("nameless",)]
        )

    def test_micro_batch_lists_only_its_own_files(
        self, spark, warehouse, books_folder, monkeypatch
    ):
        files_per_batch = []

        def spy_cached(df):
            files_per_batch.append(df.inputFiles())
            return cached(df)

        monkeypatch.setattr(folder, "cached", spy_cached)
        running.run_available_now(
            spark, index_new_files(warehouse, str(books_folder), "t", 2)
        )
        files = sum(files_per_batch, [])
        assert (
            max(map(len, files_per_batch)) == 2 and len(files) == len(set(files)) >= 3
        )

    def test_in_progress_upload_is_counted_once_after_rename(
        self, spark, warehouse, tmp_path
    ):
        (input_dir := tmp_path / "inbox").mkdir()
        (input_dir / "b.txt.seg._COPYING_").write_text("w w")
        running.run_available_now(
            spark, index_new_files(warehouse, str(input_dir), "t")
        )
        assert_same_rows(warehouse.read("t").select("book", "tf"), [("b.txt", 2)])
        (input_dir / "b.txt.seg._COPYING_").rename(input_dir / "b.txt.seg")
        running.run_available_now(
            spark, index_new_files(warehouse, str(input_dir), "t")
        )
        assert_same_rows(warehouse.read("t").select("book", "tf"), [("b", 2)])

    def test_running_query_picks_up_new_files(self, spark, warehouse, tmp_path):
        input_dir = tmp_path / "inbox"
        original_conf = spark.conf.getAll
        input_dir.mkdir()
        [query] = running.start(
            spark, index_new_files(warehouse, str(input_dir), "t"), "100 milliseconds"
        )
        try:
            (tmp_path / "staged").write_text("w w")
            (tmp_path / "staged").rename(input_dir / "b.txt.segment")
            query.processAllAvailable()
        finally:
            query.stop()
        assert_same_rows(
            warehouse.read("t").select("word", "book", "tf"), [("w", "b", 2)]
        )
        assert spark.conf.getAll == original_conf

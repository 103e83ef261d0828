"""Tests that keyed tables merge large upserts without shuffling the snapshot, and vacuum old versions."""

from __future__ import annotations

import re
import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tests.support.comparing import assert_same_rows
from tests.support.frames import AVERAGES_SCHEMA, LINES_SCHEMA, final_plan, create_df
from wordloom import cli
from wordloom.errors import MissingTableError
from wordloom.jobs.build import build_table
from wordloom.jobs.maintenance import vacuum_table
from wordloom.sources.buckets import BucketSpec
from wordloom.sources.filesystem import Location
from wordloom.sources.warehouse import Warehouse


def averages(spark, start: int, end: int, value: int) -> DataFrame:
    return spark.range(start, end).selectExpr(
        "md5(string(id)) AS word", f"{value}D AS avg_count"
    )


def get_shuffled_folders(df: DataFrame) -> set[str]:
    """Return the folders (``snapshots``, ``upserts``) scanned below an Exchange in the final plan."""
    shuffled_folders, exchange_depths = set(), []
    for line in final_plan(df).splitlines():
        depth = len(re.match(r"[ :+-]*", line)[0])
        exchange_depths = [d for d in exchange_depths if d < depth] + [depth] * (
            " Exchange " in line
        )
        if "FileScan" in line and exchange_depths:
            shuffled_folders.add(re.search("/(snapshots|upserts)/", line)[1])
    return shuffled_folders


def get_parquet_file_sizes(folder: str) -> dict[Path, int]:
    return {file: file.stat().st_size for file in Path(folder).rglob("*.parquet")}


class TestBuckets:
    @pytest.fixture(autouse=True)
    def small_broadcasts(self, configure):
        limits = {
            "autoBroadcastJoinThreshold": "20k",
            "maxMetadataStringLength": "1000",
        }
        configure({f"spark.sql.{name}": limit for name, limit in limits.items()})

    def test_read_never_shuffles_snapshot_regardless_of_upsert_size(
        self, spark, tmp_path
    ):
        warehouse = Warehouse(spark, str(tmp_path / "it's 100% new"))
        table = warehouse.keyed_table("t")
        tables_before = spark.catalog.listTables()
        table.replace(averages(spark, 0, 20_000, 1))
        table.upsert(averages(spark, 0, 10, 2))
        assert table.buckets() is None and not get_shuffled_folders(table.read())

        table.upsert(averages(spark, 5_000, 25_000, 3))
        buckets = table.buckets()
        snapshot_files = set(table.read().inputFiles())
        assert len(snapshot_files) == buckets.count > 1
        table.upsert(averages(spark, 10_000, 30_000, 4))
        deletes_df = averages(spark, 29_000, 31_000, 0)
        table.upsert(deletes_df, delete_if=deletes_df.avg_count == 0)
        assert snapshot_files < set(table.read().inputFiles())
        assert get_shuffled_folders(warehouse.read("t")) == {"upserts"}
        assert get_shuffled_folders(buckets.deal(table.read())) == {"upserts"}

        expected = [(1.0, 4990), (2.0, 10), (3.0, 5000), (4.0, 19_000)]
        assert_same_rows(
            warehouse.sql("SELECT avg_count, count(*) FROM t GROUP BY 1"), expected
        )
        spark.catalog.dropTempView("t")
        assert table.compact() == 29_000 and table.buckets() == buckets
        assert len(table.read().inputFiles()) == buckets.count
        assert_same_rows(table.read().groupBy("avg_count").count(), expected)
        assert {t.name for t in spark.catalog.listTables()} <= {
            t.name for t in tables_before
        }

    def test_key_lookup_prunes_to_one_bucket(self, spark, warehouse):
        table = warehouse.keyed_table("t")
        assert (
            table.replace(
                create_df(spark, [("a", 1.0), ("b", 2.0)], AVERAGES_SCHEMA),
                n_buckets=16,
            )
            == 2
        )
        lookup_df = warehouse.read("t").filter("word = 'b'").groupBy("word").sum()
        assert "SelectedBucketsCount: 1 out of 16" in final_plan(lookup_df)
        assert_same_rows(lookup_df, [("b", 2.0)])

    def test_bucket_count_grows_with_table_size(self, spark, warehouse):
        table = warehouse.keyed_table("t")
        table.replace(averages(spark, 0, 0, 1), n_buckets=1)
        table.upsert(averages(spark, 0, 30_000, 1))
        assert table.buckets().count >= 4 and table.read().count() == 30_000

    def test_composite_key_spreads_skewed_word_across_buckets(self, spark, warehouse):
        table = warehouse.keyed_table("t", ("word", "book"))
        table.replace(
            spark.range(4000).selectExpr("'the' AS word", "id AS book"), n_buckets=4
        )
        assert table.buckets() == BucketSpec(["word", "book"], 4)
        sizes = get_parquet_file_sizes(table.folder).values()
        assert len(sizes) == 4 and max(sizes) < 1.2 * min(sizes)

    def test_failed_write_leaves_table_unchanged(self, spark, warehouse):
        table = warehouse.keyed_table("t")
        table.replace(create_df(spark, [("a", 1.0)], AVERAGES_SCHEMA), n_buckets=2)
        with pytest.raises(PySparkException):
            table.replace(
                table.read().selectExpr("word", "double(word) avg_count"), n_buckets=3
            )
        assert table.buckets().count == 2
        assert_same_rows(table.read(), [("a", 1.0)])


class TestCleaning:
    @pytest.fixture
    def table(self, spark, warehouse):
        """Return a table with two superseded versions, a failed write and an upsert since its last rebuild."""
        table = warehouse.keyed_table("t")
        table.replace(create_df(spark, [("old", 1.0)], AVERAGES_SCHEMA))
        table.upsert(create_df(spark, [("older put", 1.0)], AVERAGES_SCHEMA))
        with pytest.raises(PySparkException):
            table.replace(table.read().selectExpr("double(word) AS word"))
        table.replace(create_df(spark, [("a", 1.0), ("b", 1.0)], AVERAGES_SCHEMA))
        table.upsert(create_df(spark, [("b", 2.0)], AVERAGES_SCHEMA))
        return table

    def test_vacuum_keeps_only_current_version_and_ignores_other_tables(
        self, spark, warehouse, table
    ):
        other_table = warehouse.keyed_table("t2")
        for _ in range(2):
            other_table.replace(create_df(spark, [("a", 1.0)], AVERAGES_SCHEMA))
        n_bytes = sum(table.superseded().values())
        assert vacuum_table(warehouse, "t") == (3, n_bytes, [])
        assert set(map(Path.as_uri, get_parquet_file_sizes(table.folder))) == set(
            table.read().inputFiles()
        )
        assert (
            vacuum_table(warehouse, "t") == (0, 0, [])
            and len(other_table.superseded()) == 1
        )
        assert_same_rows(table.read(), [("a", 1.0), ("b", 2.0)])

    def test_interrupted_vacuum_can_be_retried(self, warehouse, table, monkeypatch):
        original_remove = Location.remove_own_subfolder

        def remove_then_fail(location: Location, name: str) -> int:
            original_remove(location, name)
            raise ConnectionError("made-up loss of the store")

        with monkeypatch.context() as patched, pytest.raises(ConnectionError):
            patched.setattr(Location, "remove_own_subfolder", remove_then_fail)
            vacuum_table(warehouse, "t")
        assert_same_rows(table.read(), [("a", 1.0), ("b", 2.0)])
        assert vacuum_table(warehouse, "t").n_folders == 2 and not table.superseded()

    def test_vacuum_keeps_storage_size_constant_across_rebuilds(self, spark, warehouse):
        lines_df = create_df(spark, [("a.x.y", "w w v"), ("b.x.y", "w")], LINES_SCHEMA)
        sizes = set()
        for _ in range(3):
            build_table(warehouse, lines_df, "t")
            vacuum_table(warehouse, "t")
            sizes.add(
                sum(get_parquet_file_sizes(warehouse.keyed_table("t").folder).values())
            )
        assert len(sizes) == 1

    def test_folders_from_other_runs_are_reported_but_not_deleted(
        self, spark, table, capsys
    ):
        root = Path(table.folder).parents[1]
        warehouse_copy = Warehouse(
            spark, str(shutil.copytree(root, root.with_name("copied")))
        )
        sizes_before = get_parquet_file_sizes(warehouse_copy.root)
        result = vacuum_table(warehouse_copy, "t")
        assert (
            result.n_folders == 0
            and get_parquet_file_sizes(warehouse_copy.root) == sizes_before
        )
        assert (
            cli.main(
                ["--warehouse", warehouse_copy.root, "replaced", "--table", "t"], spark
            )
            == 0
        )
        stdout = capsys.readouterr().out
        assert len(result.left_by_other_runs) >= 2
        assert all(folder in stdout for folder in result.left_by_other_runs)
        with pytest.raises(ValueError, match="not made by this run"):
            Location(spark, warehouse_copy.root).remove_own_subfolder("keyed")

    def test_vacuum_raises_for_missing_table(self, warehouse):
        with pytest.raises(MissingTableError):
            vacuum_table(warehouse, "absent")

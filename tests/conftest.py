"""Shared test fixtures. ``TEST_DATA_DIR`` must point to the root directory of the sample datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from wordloom.session import create_local_session
from wordloom.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Allow one retry per task, since tasks are retried on a cluster.
        "spark.master": "local[8,2]",
        # Catch results that depend on the time zone and plans that need a Cartesian product.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.sql.crossJoin.enabled": "false",
    }
    session = create_local_session(8, "6g", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to sample tables large enough to exercise every query."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides the session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure: Callable[[dict], None]) -> None:
    """Disable partition coalescing and auto-broadcast so small inputs get large-scale plans."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def books_folder(tmp_path: Path) -> Path:
    """Write four synthetic books whose index is small enough to compute by hand."""
    books_dir = tmp_path / "books"
    books_dir.mkdir()
    text_by_filename = {
        "甲01.山河.txt.segment": "江湖 剑 江湖\n剑 江湖 客\n",
        "乙02.风雨.txt.segment": "江湖\t客  客\r\n\r\n雨\r\n",
        "solo.txt.segment": '剑 Sword sword sword, "q 江湖 江湖 江湖',
        "empty.txt.segment": "",
    }
    for filename, text in text_by_filename.items():
        (books_dir / filename).write_bytes(text.encode())
    return books_dir

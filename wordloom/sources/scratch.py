"""Scratch folders for intermediate tables, on storage shared by all executors."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from wordloom.errors import SharedFolderError
from wordloom.naming import make_unique_name
from wordloom.sources.filesystem import Location

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names.

    Outside a :func:`scratch_scope` it lies under ``wordloom-<application id>`` and is never
    removed, because a lazy DataFrame may still need it.
    """
    root = (
        _current_scope.get()
        or f"{_get_checkpoint_dir(spark)}/wordloom-{spark.sparkContext.applicationId}"
    )
    return f"{root}/{make_unique_name(label)}"


def rotating_scratch_paths(spark: SparkSession, n_kept: int = 1) -> Iterator[str]:
    """Yield unique paths for an iterative job that needs only its last ``n_kept`` tables."""
    return Location(spark, new_scratch_path(spark, "passes")).rolling_subfolders(n_kept)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Put the enclosed block's scratch data in a temporary folder that is deleted on exit.

    Consume or save the resulting DataFrames before leaving the scope.
    """
    with Location(spark, _get_checkpoint_dir(spark)).temporary_subfolder(
        "wordloom"
    ) as folder:
        token = _current_scope.set(folder)
        try:
            yield
        finally:
            _current_scope.reset(token)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise SharedFolderError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wordloom-"))
    return sc.getCheckpointDir()

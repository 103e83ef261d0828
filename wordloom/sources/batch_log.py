"""Numbered Parquet batches that become visible to readers only once committed."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from functools import cached_property
from itertools import groupby
from posixpath import basename, dirname
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from wordloom.errors import MissingTableError
from wordloom.sources.filesystem import Location

_COMMIT_MARKER = "_FINISHED"

Result = TypeVar("Result")


class BatchLog:
    """A folder of immutable batches that tolerates job failure at any point.

    Each attempt writes to its own subfolder and then adds a commit marker. Readers see only
    committed subfolders, one per batch number, so partial output is ignored and retries are
    idempotent. Files are never renamed or modified, which suits object stores.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.folder = folder

    def finished(self, batch_number: int | None = None) -> dict[int, str]:
        """Map each batch number, or only the given one, to its latest committed subfolder."""
        return self._marked(["*" if batch_number is None else f"{batch_number}_*"])

    def latest(self) -> dict[int, str]:
        """Like :meth:`finished`, for the highest committed batch. Earlier ones are not opened."""
        for _, attempts in groupby(
            sorted(self._attempts(), key=_parse_batch_number, reverse=True),
            _parse_batch_number,
        ):
            if committed := self._marked(attempts):
                return committed
        return {}

    def finished_after(self, batch_number: int) -> dict[int, str]:
        """Like :meth:`finished`, for batches after ``batch_number``. Others are not opened."""
        return self._marked(
            name
            for name in self._attempts()
            if _parse_batch_number(name) > batch_number
        )

    def write(self, batch_number: int, rows: DataFrame) -> None:
        """Write ``rows`` as batch ``batch_number`` and commit it."""
        self.attempt(batch_number, rows.write.parquet)

    def attempt(self, batch_number: int, write_fn: Callable[[str], Result]) -> Result:
        """Call ``write_fn`` on a new subfolder and, on success, commit it as ``batch_number``."""
        folder = f"{self.folder}/{self._location.new_subfolder(f'{batch_number}_{time.time_ns()}')}"
        result = write_fn(folder)
        Location(self._spark, f"{folder}/{_COMMIT_MARKER}").make_empty_file()
        return result

    def read(self, subfolders: Iterable[str] | None = None) -> DataFrame:
        """Read the given committed ``subfolders`` (all by default), merging their schemas."""
        folders = list(self.finished().values() if subfolders is None else subfolders)
        if not folders:
            raise MissingTableError(f"{self.folder} holds no finished batch")
        # The first task always writes a file, and one file per batch is enough to infer the schema.
        sample_paths = [f"{folder}/part-00000-*" for folder in folders]
        schema = self._spark.read.parquet(*sample_paths, mergeSchema=True).schema
        return self._spark.read.schema(schema).parquet(*folders)

    def unneeded(
        self, max_batch_number: int, retained: Iterable[str]
    ) -> dict[str, int]:
        """Return the size in bytes of each obsolete attempt, keyed by path.

        An attempt up to ``max_batch_number``, committed or not, is obsolete unless in ``retained``.
        """
        names = _find_obsolete_attempts(self._attempts(), max_batch_number, retained)
        folders = [f"{self._location}/{name}" for name in names]
        return dict(zip(folders, self._location.sizes_of(names)))

    def free(self, max_batch_number: int, retained: Iterable[str]) -> list[int]:
        """Delete the :meth:`unneeded` attempts created by this run and return their byte sizes."""
        names = _find_obsolete_attempts(
            self._location.own_subfolders(), max_batch_number, retained
        )
        return [self._location.remove_own_subfolder(name) for name in names]

    @cached_property
    def _location(self) -> Location:
        return Location(self._spark, self.folder)

    def _attempts(self) -> list[str]:
        """Return the names of all attempt subfolders, committed or not, using a single listing."""
        return [basename(path) for path in self._location.glob("{-,}[0-9]*_*")]

    def _marked(self, attempts: Iterable[str]) -> dict[int, str]:
        markers = ",".join(f"{name}/{_COMMIT_MARKER}" for name in attempts)
        folders = map(dirname, self._location.glob(f"{{{markers}}}")) if markers else []
        return {
            _parse_batch_number(basename(folder)): folder for folder in sorted(folders)
        }


def _parse_batch_number(attempt: str) -> int:
    return int(attempt.partition("_")[0])


def _find_obsolete_attempts(
    attempts: Iterable[str], max_batch_number: int, retained: Iterable[str]
) -> list[str]:
    candidates = set(attempts) - set(map(basename, retained))
    return sorted(
        (name for name in candidates if _parse_batch_number(name) <= max_batch_number),
        key=_parse_batch_number,
    )

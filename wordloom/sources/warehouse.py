"""The warehouse folder, where jobs store their tables, progress and quarantined rows."""

from __future__ import annotations

import re
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from wordloom.errors import MissingTableError, OutputExistsError
from wordloom.sources.batch_log import BatchLog
from wordloom.sources.counting import write_and_count
from wordloom.sources.delimited_table import DelimitedTable
from wordloom.sources.filesystem import Location
from wordloom.sources.keyed_table import KeyedTable
from wordloom.sources.scratch import new_scratch_path

_TABLE_NAME_PATTERN = r"[A-Za-z][A-Za-z0-9_]*"
_TABLE_KINDS_GLOB = "{keyed,batches,delimited}"


def quarantine_table_name(table_name: str) -> str:
    """Return the quarantine table name for a job that loads ``table_name`` incrementally."""
    return f"{table_name}_rejected"


@dataclass(frozen=True)
class Warehouse:
    """Resolves tables by name under ``root``, so jobs can share them without a metastore.

    Names are unique across table types; requesting an existing table as another type is an error.
    """

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, *names: str) -> str:
        """Build a path inside the warehouse. Names may contain letters, digits and underscores."""
        for name in names:
            if not re.fullmatch(_TABLE_NAME_PATTERN, name):
                raise ValueError(f"{name!r} is not a valid name")
        return "/".join([self.root.rstrip("/"), *names])

    def keyed_table(self, name: str, key: Sequence[str] = ("word",)) -> KeyedTable:
        """Return the table ``name`` with one row per ``key``. It need not exist yet."""
        return KeyedTable(self.spark, self._table_folder("keyed", name), key)

    def delimited_table(self, name: str) -> DelimitedTable:
        """Return the tab-delimited SQL table ``name``, creating an empty one if it is missing."""
        return DelimitedTable(
            self.spark, name, self._table_folder("delimited", name)
        ).create()

    def batch_log(self, name: str) -> BatchLog:
        """Return the table ``name``, stored as a log of numbered batches. It need not exist yet."""
        return BatchLog(self.spark, self._table_folder("batches", name))

    def read(self, name: str) -> DataFrame:
        """Read the warehouse table ``name`` of any type, falling back to the Spark catalog."""
        table_factories = {
            "keyed": self.keyed_table,
            "batches": self.batch_log,
            "delimited": self.delimited_table,
        }
        if kinds := self._kinds_of(name):
            return table_factories[kinds.pop()](name).read()
        if self.spark.catalog.tableExists(name):
            return self.spark.table(name)
        raise MissingTableError(
            f"there is no table {name} in {self.root} or in the catalog"
        )

    def sql(self, statement: str) -> DataFrame:
        """Run a Spark SQL statement that can reference warehouse tables by name."""
        identifiers = set(re.findall(_TABLE_NAME_PATTERN, statement))
        for folder in Location(self.spark, self.root).glob(f"{_TABLE_KINDS_GLOB}/*"):
            kind, name = folder.split("/")[-2:]
            if name in identifiers and kind == "delimited":
                self.delimited_table(name)
            elif name in identifiers:
                self.read(name).createOrReplaceTempView(name)
        return self.spark.sql(statement)

    def quarantine(
        self, name: str, rejected: DataFrame, batch_number: int | None = None
    ) -> int:
        """Append ``rejected`` rows to the quarantine table ``name`` and return the row count.

        Writes are idempotent per ``batch_number``, so a retried batch adds no duplicates.
        """
        batch_id = time.time_ns() if batch_number is None else batch_number
        timestamped_df = rejected.withColumn("quarantined_at", current_timestamp())
        return write_and_count(
            timestamped_df, lambda df: self._quarantine(name).write(batch_id, df)
        )

    def quarantined(self, name: str) -> DataFrame:
        """Read the rows quarantined under ``name`` by all runs, each with its ``reason``."""
        return self._quarantine(name).read()

    def _quarantine(self, name: str) -> BatchLog:
        return BatchLog(self.spark, self.path("quarantine", name))

    def _kinds_of(self, name: str) -> set[str]:
        if not re.fullmatch(_TABLE_NAME_PATTERN, name):
            return set()
        folders = Location(self.spark, self.root).glob(f"{_TABLE_KINDS_GLOB}/{name}")
        return {folder.split("/")[-2] for folder in folders}

    def _table_folder(self, kind: str, name: str) -> str:
        if other_kinds := self._kinds_of(name) - {kind}:
            raise OutputExistsError(
                f"{name} is already a table of another kind: {other_kinds.pop()}"
            )
        return self.path(kind, name)

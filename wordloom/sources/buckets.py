"""Bucketed Parquet folders that can be joined on their bucket key without a shuffle.

Spark reads bucketing metadata only from a catalog. Here each folder stores its own in a small
sidecar file and is registered as an external table only while a read or write is planned, so jobs
can share the data without a common metastore.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wordloom.naming import make_unique_name
from wordloom.sources.filesystem import Location

_LAYOUT_FILE = "_BUCKETS"
_MIN_BUCKET_BYTES = 64 << 10
# Each bucket is sorted by a single task, and its rows can expand to 30x their Parquet size.
_MAX_BUCKET_BYTES = 8 << 20


class BucketSpec(NamedTuple):
    """A layout of ``count`` bucket files, hash-partitioned and sorted by ``key``."""

    key: list[str]
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into one partition per bucket."""
        return df.repartition(self.count, *self.key)

    def write(self, partitioned_df: DataFrame, folder: str, **options: str) -> None:
        """Write the output of :meth:`deal` to a new ``folder``. Empty buckets produce no file."""
        writer = partitioned_df.write.bucketBy(self.count, *self.key).sortBy(*self.key)
        location = Location(partitioned_df.sparkSession, folder)
        with _temp_table_name(partitioned_df.sparkSession) as table_name:
            writer.saveAsTable(table_name, "parquet", path=str(location), **options)
        layout = self._asdict() | {
            "columns": partitioned_df.schema.toNullable().toDDL()
        }
        location.child(_LAYOUT_FILE).write_text(json.dumps(layout))


def read_bucket_spec(spark: SparkSession, folder: str) -> BucketSpec | None:
    """Return the bucket spec of ``folder``, or ``None`` if it is not bucketed."""
    layout = _read_layout(spark, folder)
    return layout and BucketSpec(layout["key"], layout["count"])


def read_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``folder`` as a bucketed table, so a key lookup is pruned to a single bucket."""
    layout = _read_layout(spark, folder)
    key_columns = ", ".join(f"`{column}`" for column in layout["key"])
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({layout['columns']}) USING parquet CLUSTERED BY ({key_columns})"
            f" SORTED BY ({key_columns}) INTO {layout['count']} BUCKETS LOCATION :folder",
            {"folder": folder},
        )
        return spark.table(table_name)


def choose_bucket_count(spark: SparkSession, n_bytes: int) -> int:
    """Choose enough buckets for each to fit in a task and, unless they'd be tiny, use all cores."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_bytes // _MIN_BUCKET_BYTES
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(max(math.ceil(n_bytes / _MAX_BUCKET_BYTES), parallelism, 1), max_buckets)


def _read_layout(spark: SparkSession, folder: str) -> dict | None:
    layout_file = Location(spark, f"{folder}/{_LAYOUT_FILE}")
    return json.loads(layout_file.read_text()) if layout_file.exists() else None


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. External tables keep their files."""
    table_name = make_unique_name("wordloom_buckets")
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

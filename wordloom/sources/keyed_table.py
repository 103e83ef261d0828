"""Named Parquet tables with one row per key, supporting overwrites and upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from functools import partial, reduce
from posixpath import basename, dirname
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, count_distinct, lit
from pyspark.sql.types import StructType

from wordloom.errors import MissingTableError, RejectedInputError
from wordloom.plans.partitions import (
    PARQUET_OPTIONS,
    get_input_bytes,
    limit_task_size,
    write_parquet,
)
from wordloom.sources.batch_log import BatchLog
from wordloom.sources.buckets import (
    BucketSpec,
    read_bucket_spec,
    choose_bucket_count,
    read_bucketed,
)
from wordloom.sources.counting import write_and_count
from wordloom.sources.filesystem import Location

_VERSION = "_version"
_DELETED = "_deleted"
# Marker file that flags an upsert as insert-only, meaning all of its keys were new.
_NEW_KEYS = "_NEW_KEYS"

# Compact once the upserts reach this fraction of the snapshot's size, or this count.
_COMPACTION_RATIO = 0.25
_MAX_UPSERTS = 1024
# Rebucket a table once its size calls for this many times its current bucket count.
_MAX_BUCKET_GROWTH = 4


class VacuumResult(NamedTuple):
    """The number and total size of deleted folders, plus the obsolete folders left in place."""

    n_folders: int
    n_bytes: int
    left_by_other_runs: list[str]


class KeyedTable:
    """A merge-on-read table: a snapshot sorted by key, plus the rows upserted since.

    Every write adds an immutable version. A failed write therefore leaves the table unchanged, and
    a job can read the table while it writes the next version. Concurrent writers are not supported.

    Every ``compact_every`` upserts, they are compacted into a new snapshot if they are large
    relative to the current one. This keeps small updates from repeatedly rewriting a large table.

    Reads never shuffle the snapshot. Spark broadcasts upserts that fit the session's broadcast
    threshold. The first upsert to exceed it triggers a one-time rewrite into hash buckets, and
    later upserts use the same bucketing. Inserts replace no rows, so they do not count toward the
    threshold.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = ("word",),
        compact_every: int = 16,
    ) -> None:
        self._spark = spark
        self.folder = folder
        self.key = list(key)
        self._fold_every = compact_every
        self._snapshots = BatchLog(spark, f"{folder}/snapshots")
        self._upserts = BatchLog(spark, f"{folder}/upserts")

    def exists(self) -> bool:
        """Return whether any write to the table has been committed."""
        return bool(self._snapshots.latest())

    def version(self) -> int:
        """Return the current version, which increases with every write and is 0 initially."""
        return max(self._current_versions(), default=0)

    def create(self, schema: str) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            fields = StructType.fromDDL(schema)
            columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in fields
            ]
            self._snapshots.write(1, self._spark.range(0).select(*columns))

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        version_paths = list(self._current_versions().values())
        if not version_paths:
            raise MissingTableError(f"there is no table at {self.folder}")
        snapshot, buckets = self._read_snapshot(version_paths[0])
        if len(version_paths) == 1:
            return snapshot
        insert_paths = self._inserts_among(version_paths[1:])
        upsert_paths = [
            folder for folder in version_paths[1:] if folder not in insert_paths
        ]
        dfs = [snapshot, *([self._upserts.read(insert_paths)] if insert_paths else [])]
        if upsert_paths:
            upserts = self._upserts.read(upsert_paths)
            key = upserts.schema[_VERSION].metadata["key"]
            if buckets and buckets.key == key:
                upserts = buckets.deal(upserts)
            dfs[0] = snapshot.join(upserts, key, "left_anti").select(*snapshot.columns)
            if insert_paths:
                dfs[1] = _drop_superseded_inserts(dfs[1], upserts, key)
            if len(upsert_paths) > 1:
                is_latest = col(_VERSION) == F.max(_VERSION).over(
                    Window.partitionBy(*key)
                )
                upserts = (
                    upserts.withColumn("_newest", is_latest)
                    .filter("_newest")
                    .drop("_newest")
                )
            dfs.append(upserts.filter(~col(_DELETED)))
        merged_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), dfs
        )
        return merged_df.drop(_VERSION, _DELETED)

    def buckets(self) -> BucketSpec | None:
        """Return the current snapshot's bucket spec, or None if it is not bucketed."""
        folders = list(self._snapshots.latest().values())
        return read_bucket_spec(self._spark, folders[0]) if folders else None

    def replace(
        self,
        rows: DataFrame,
        *,
        presorted: bool = False,
        n_buckets: int = 0,
        after: Future | None = None,
    ) -> int:
        """Overwrite the table with ``rows``, creating it if needed, and return the row count.

        Files hold sorted key ranges, so a filter on the key skips nearly all of them. Set
        ``presorted`` to avoid the shuffle if the rows are already range-partitioned and sorted.
        Set ``n_buckets`` up front for a table that will receive large upserts. The new version is
        written immediately, but is committed only once the ``after`` future has succeeded.
        """
        if n_buckets:
            buckets = BucketSpec(self.key, n_buckets)
            partitioned_df, write_fn = buckets.deal(rows), partial(
                _write_bucketed, buckets
            )
        else:
            partitioned_df = rows if presorted else rows.orderBy(*self.key)
            write_fn = partial(write_parquet, mix_files=not presorted)

        def write_snapshot(folder: str) -> int:
            n_rows = write_and_count(
                partitioned_df, lambda snapshot: write_fn(snapshot, folder)
            )
            if after:
                after.result()
            return n_rows

        return self._snapshots.attempt(self.version() + 1, write_snapshot)

    def upsert(
        self,
        rows: DataFrame,
        *,
        delete_if: Column | None = None,
        distinct: bool = False,
    ) -> int:
        """Upsert ``rows`` by key and return the number of rows written.

        A null or duplicate key rejects the write and leaves the table unchanged. Apart from
        occasional compaction, the cost scales with ``rows`` rather than with the table. Retrying
        the last upsert is idempotent. A row that matches ``delete_if`` deletes its key instead. Set
        ``distinct`` if the keys are unique by construction, to skip the duplicate check's shuffle.
        """
        return self._add_version(
            rows, delete_if, partial(_write_and_validate_keys, distinct=distinct)
        )

    def insert(self, rows: DataFrame) -> int:
        """Like :meth:`upsert`, for keys that the caller guarantees are unique and not yet stored.

        Inserted rows are simply unioned in on read, so large inserts do not force a rewrite.
        """
        return self._add_version(rows, None, _write_new)

    def _add_version(
        self, rows: DataFrame, delete_if: Column | None, write_fn: Callable
    ) -> int:
        is_deleted = lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        versions = self._current_versions()
        if not versions:
            return self._snapshots.attempt(
                1, partial(write_fn, rows.filter(~is_deleted), self.key)
            )
        snapshot, _ = self._read_snapshot(versions[min(versions)])
        if not set(self.key) <= set(snapshot.columns):
            raise ValueError(f"the table at {self.folder} has no key {self.key}")
        version = max(versions) + 1
        version_col = (
            lit(version).cast("bigint").alias(_VERSION, metadata={"key": self.key})
        )
        versioned_df = rows.select("*", version_col, is_deleted.alias(_DELETED))
        n_rows = self._upserts.attempt(
            version, partial(write_fn, versioned_df, self.key)
        )
        if self._is_worth_folding():
            self.compact()
        return n_rows

    def compact(self, n_buckets: int = 0) -> int:
        """Compact the upserts into a new snapshot and return its row count.

        Without ``n_buckets``, the layout is chosen from the size of the table and its upserts. If
        the bucketing is unchanged, each bucket is merged without shuffling the snapshot.
        """
        return self.replace(
            self.read(), n_buckets=n_buckets or self._n_buckets_due(self._sizes())
        )

    def superseded(self) -> dict[str, int]:
        """Return the size in bytes of each obsolete folder: old versions and failed writes."""
        live_versions = self._current_versions()
        retention_args = (max(live_versions, default=0), live_versions.values())
        return self._snapshots.unneeded(*retention_args) | self._upserts.unneeded(
            *retention_args
        )

    def free_superseded(self) -> VacuumResult:
        """Delete the :meth:`superseded` folders written by this run, and report the others.

        The current version's files are never touched, so an interrupted vacuum is safe to retry.
        DataFrames read from a deleted version become invalid. Folders written by other runs are
        never deleted, because this run cannot know whether they still have readers.
        """
        live_versions = self._current_versions()
        retention_args = (max(live_versions, default=0), live_versions.values())
        freed_sizes = self._upserts.free(*retention_args) + self._snapshots.free(
            *retention_args
        )
        return VacuumResult(len(freed_sizes), sum(freed_sizes), list(self.superseded()))

    def _read_snapshot(self, folder: str) -> tuple[DataFrame, BucketSpec | None]:
        if buckets := read_bucket_spec(self._spark, folder):
            return read_bucketed(self._spark, folder), buckets
        return self._snapshots.read([folder]), None

    def _inserts_among(self, upsert_paths: list[str]) -> list[str]:
        markers = ",".join(f"{basename(folder)}/{_NEW_KEYS}" for folder in upsert_paths)
        location = Location(self._spark, self._upserts.folder)
        marker_paths = location.glob(f"{{{markers}}}") if upsert_paths else []
        insert_names = {basename(dirname(marker)) for marker in marker_paths}
        return [folder for folder in upsert_paths if basename(folder) in insert_names]

    def _is_worth_folding(self) -> bool:
        sizes, buckets = self._sizes(), self.buckets()
        target_buckets = self._n_buckets_due(sizes)
        if target_buckets and buckets != BucketSpec(self.key, target_buckets):
            return True
        is_large = (
            sum(sizes[1:]) >= _COMPACTION_RATIO * sizes[0] or len(sizes) > _MAX_UPSERTS
        )
        return is_large and (len(sizes) - 1) % self._fold_every == 0

    def _n_buckets_due(self, sizes: list[int]) -> int:
        """Return the target bucket count, or 0 if unbucketed and the upserts can be broadcast.

        A bucketed table keeps its current count until it outgrows it.
        """
        n_ideal = choose_bucket_count(self._spark, sum(sizes))
        if buckets := self.buckets():
            return (
                n_ideal
                if n_ideal >= _MAX_BUCKET_GROWTH * buckets.count
                else buckets.count
            )
        upsert_paths = list(self._current_versions().values())[1:]
        insert_paths = self._inserts_among(upsert_paths)
        upsert_bytes = sum(
            size
            for folder, size in zip(upsert_paths, sizes[1:])
            if folder not in insert_paths
        )
        return n_ideal if upsert_bytes > _get_broadcast_threshold(self._spark) else 0

    def _sizes(self) -> list[int]:
        """Return the size in bytes of the snapshot, followed by that of each later upsert."""
        return Location(self._spark, self.folder).sizes_of(
            self._current_versions().values()
        )

    def _current_versions(self) -> dict[int, str]:
        """Map version to folder for the latest snapshot and each later upsert, in order."""
        snapshot = self._snapshots.latest()
        if not snapshot:
            return {}
        return snapshot | dict(
            sorted(self._upserts.finished_after(max(snapshot)).items())
        )


def estimate_bucket_count(rows: DataFrame) -> int:
    """Return a bucket count for the stored ``rows``, or 0 if an upsert that size is broadcast."""
    spark = rows.sparkSession
    n_bytes = get_input_bytes(rows)
    return (
        choose_bucket_count(spark, n_bytes)
        if n_bytes > _get_broadcast_threshold(spark)
        else 0
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return max(
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold(), 0
    )


def _drop_superseded_inserts(
    inserts: DataFrame, upserts: DataFrame, key: list[str]
) -> DataFrame:
    keys_match = [col(f"old.`{name}`") == col(f"new.`{name}`") for name in key]
    is_newer = col(f"new.{_VERSION}") > col(f"old.{_VERSION}")
    return inserts.alias("old").join(
        upserts.alias("new"), [*keys_match, is_newer], "left_anti"
    )


def _write_and_validate_keys(
    rows: DataFrame, key: list[str], folder: str, *, distinct: bool
) -> int:
    """Write ``rows``, then validate keys in the output so the rows are computed only once."""
    write_parquet(rows, folder)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    # Both counts exclude keys that contain a null.
    key_count = (
        call_function("count", *map(col, key)) if distinct else count_distinct(*key)
    )
    with limit_task_size(written_df):
        n_rows, n_keys = written_df.select(count("*"), key_count).first()
    if n_keys < n_rows:
        raise RejectedInputError(f"{n_rows - n_keys} rows have a null or repeated key")
    return n_rows


def _write_new(rows: DataFrame, key: list[str], folder: str) -> int:
    n_rows = _write_and_validate_keys(rows, key, folder, distinct=True)
    Location(rows.sparkSession, f"{folder}/{_NEW_KEYS}").make_empty_file()
    return n_rows


def _write_bucketed(buckets: BucketSpec, dealt: DataFrame, folder: str) -> None:
    with limit_task_size(dealt):
        buckets.write(dealt, folder, **PARQUET_OPTIONS)

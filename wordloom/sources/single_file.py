"""Concatenate a job's part files into a single file, with no task handling more than one part."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import SparkSession

from wordloom.naming import make_unique_name
from wordloom.sources.file_parts import plan_parts
from wordloom.sources.filesystem import Location
from wordloom.sources.uploads import Upload, begin_upload

FileSizes = Mapping[str, int]
FileMerger = Callable[[Location, FileSizes], None]


@contextmanager
def joining_into(spark: SparkSession, target: Location) -> Iterator[FileMerger]:
    """Yield a function that concatenates a folder's files (a name-to-size map) into ``target``.

    HDFS links the files' blocks. Other stores use a multipart upload, in which each task uploads
    one part and the driver only commits. A store that supports neither is rejected on entry,
    before any work is done. An existing file stays in place until the new one is complete.
    """
    if target.can_link():
        yield partial(_link_parts, target)
        return
    upload = begin_upload(target)
    try:
        yield partial(_upload_parts, spark, upload, target)
    except BaseException:
        upload.abort()
        raise


def _link_parts(target: Location, folder: Location, sizes: FileSizes) -> None:
    merged_file = folder.child(make_unique_name("whole"))
    merged_file.make_by_linking(
        [folder.child(name) for name, size in sizes.items() if size]
    )
    merged_file.publish_as(target)


def _upload_parts(
    spark: SparkSession,
    upload: Upload,
    target: Location,
    folder: Location,
    sizes: FileSizes,
) -> None:
    folder_uri, sc = folder.uri(), spark.sparkContext
    sizes_by_uri = {f"{folder_uri}/{name}": size for name, size in sizes.items()}
    parts = plan_parts(sizes_by_uri, upload.limits, sc.defaultParallelism)

    def upload_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            receipts = [upload.send(parts[index]) for index in batch["id"].to_pylist()]
            yield pa.record_batch({"id": batch["id"], "receipt": receipts})

    part_ids = spark.range(len(parts), numPartitions=len(parts))
    uploaded_parts = part_ids.mapInArrow(
        upload_partition, "id long, receipt string"
    ).collect()
    upload.commit(target, [receipt for _, receipt in sorted(uploaded_parts)])

"""Aggregate rows into MLlib vectors."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    collect_list,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

# Type tag for a sparse vector in MLlib's serialized format.
_SPARSE_VECTOR_TYPE = 0


def collect_sparse_vector(index: Column, value: Column, size: int) -> Column:
    """Aggregate each row's ``index`` and ``value`` into a sparse vector of length ``size``.

    Rows with a null index are skipped. Spark cannot cast a struct to a vector but can parse one
    from JSON, which is lossless and keeps the work in the JVM.
    """
    entry = struct(index.cast("int").alias("index"), value.alias("value"))
    entries = sort_array(collect_list(when(index.isNotNull(), entry)))
    vector_struct = struct(
        lit(_SPARSE_VECTOR_TYPE).alias("type"),
        lit(size).alias("size"),
        entries["index"].alias("indices"),
        entries["value"].alias("values"),
    )
    vector_json = to_json(struct(vector_struct.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]

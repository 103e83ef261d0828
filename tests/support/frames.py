"""Helpers for creating small DataFrames and inspecting query plans and output files."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}

LINES_SCHEMA = "file_name string, text string"
COUNTS_SCHEMA = "word string, book string, tf bigint"
AVERAGES_SCHEMA = "word string, avg_count double"


def create_arrow_table(rows: Iterable[tuple], schema_ddl: str) -> pa.Table:
    """Create an Arrow table from ``rows`` and a DDL schema such as ``"word string, tf bigint"``."""
    fields = [column.split() for column in schema_ddl.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from ``rows`` via Arrow, so that no Python worker is needed."""
    return spark.createDataFrame(create_arrow_table(rows, schema_ddl))


def final_plan(result: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rsplit("+- == Initial Plan ==", 1)[0]
    )


def list_part_files(folder: Path) -> list[Path]:
    """Return the part files in ``folder``, sorted by name."""
    return sorted(folder.glob("part-*"))


def read_folder_text(folder: Path) -> str:
    """Return the concatenated contents of the part files, without newline translation."""
    return b"".join(file.read_bytes() for file in list_part_files(folder)).decode()

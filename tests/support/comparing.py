"""Helpers for comparing Spark results with DuckDB results or expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wordloom.sources.datasets import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run ``statement`` in DuckDB with the input tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(statement))


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples, preserving their order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, collect_rows(expected))


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing doubles to ten significant digits."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert is_match, f"found {actual_row!r:.300} in place of {expected_row!r:.300}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows in place of {len(expected_rows)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-14)
    return found == wanted


def _sort_key(row: tuple) -> list[str]:
    """Return a sort key with doubles rounded, so floating-point error does not reorder rows."""
    return [
        (
            f"{value:.6g}"
            if isinstance(value, float)
            else repr(value.timestamp() if isinstance(value, datetime) else value)
        )
        for value in row
    ]

"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

:mod:`wordloom.sources.datasets` lists the tables expected in the data directory. Queries that write
output use a new scratch warehouse and return the data read back from it.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wordloom.queries import (
    analysis,
    estimates,
    exporting,
    indexing,
    maintenance,
    searching,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (indexing, exporting, maintenance, searching, analysis, estimates, streams)


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }

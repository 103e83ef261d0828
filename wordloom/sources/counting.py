"""Count the rows written by an action without a second scan."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    """Write ``df`` with ``write_fn``, which must run a single action, and return the row count."""
    observation = Observation()
    write_fn(df.observe(observation, count("*").alias("n")))
    return observation.get["n"]

"""Many-to-one joins between detail rows and per-key summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    lit,
    octet_length,
    struct,
    to_json,
)

from wordloom.naming import make_unused_column_name
from wordloom.plans.reuse import materialize, materialize_with_metric

_MAX_BROADCAST_BYTES = 32 << 20
_MAX_COMMON_WORD_BYTES = 64


def attach(
    rows: DataFrame, summary: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a per-key ``summary`` to ``rows``, whose join key may be heavily skewed.

    Spark broadcasts the summary only if it is below the session's broadcast threshold. Otherwise
    adaptive query execution splits skewed partitions, unless the join shares its partitioning with
    an upstream aggregate or a downstream window. Adding a hash of the key to the join key matches
    the same rows while giving the join its own partitioning.
    """
    key_cols = [on] if isinstance(on, str) else on
    if rows.select(*key_cols).dtypes != summary.select(*key_cols).dtypes:
        raise TypeError(f"the key {key_cols} must have the same type on both sides")
    hash_col = make_unused_column_name("_hash", [*rows.columns, *summary.columns])
    left, right = (
        side.withColumn(hash_col, F.hash(*key_cols)) for side in (rows, summary)
    )
    return left.join(right, [*key_cols, hash_col], how).drop(hash_col)


def join_size_aware(
    rows: DataFrame, summary: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join like :func:`attach`, for ``rows`` that are expensive to shuffle, such as full texts.

    The summary is materialized and measured first. If it is at most 32 MB, it is broadcast to avoid
    shuffling ``rows``; otherwise a shuffle join is used.
    """
    row_bytes = octet_length(to_json(struct("*")))
    summary, n_bytes = materialize_with_metric(summary, F.sum(row_bytes))
    if n_bytes <= _MAX_BROADCAST_BYTES:
        return rows.join(broadcast(summary), on, how)
    return attach(rows, summary, on, how)


def join_skewed_words(
    rows: DataFrame,
    summary: DataFrame,
    on: str,
    frequency_col: str,
    max_common: int = 1 << 17,
) -> DataFrame:
    """Join like :func:`attach`, for a narrow ``summary`` with one row per word in column ``on``.

    A full vocabulary is too large to broadcast, but a few hot keys account for most rows. The top
    ``max_common`` words by ``frequency_col`` are broadcast, and only the rows for the remaining
    words are shuffled. ``rows`` is scanned twice.
    """
    word_bytes = greatest(octet_length(on), lit(_MAX_COMMON_WORD_BYTES))
    summary, n_bytes = materialize_with_metric(summary, F.sum(word_bytes))
    if n_bytes <= max_common * _MAX_COMMON_WORD_BYTES:
        return rows.join(broadcast(summary), on, "left")
    short_words = summary.filter(word_bytes == _MAX_COMMON_WORD_BYTES)
    common_words = broadcast(
        materialize(short_words.orderBy(desc(frequency_col), on).limit(max_common))
    )
    rare_rows = attach(rows.join(common_words, on, "left_anti"), summary, on)
    return rows.join(common_words, on).unionByName(rare_rows)


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, max_isin_values: int = 1000
) -> DataFrame:
    """Return the ``rows`` whose key appears in ``keys``, which must contain only the key columns.

    Up to ``max_isin_values`` distinct keys are pushed down as an ``isin`` filter, which lets a scan
    skip most of a table sorted by that key. Larger key sets and composite keys need a semi-join.
    """
    key_cols = keys.columns
    distinct_keys = keys.distinct()
    collected_keys = distinct_keys.limit(max_isin_values + 1).collect()
    if len(collected_keys) <= max_isin_values:
        for name in key_cols:
            rows = rows.filter(col(name).isin([key[name] for key in collected_keys]))
        if len(key_cols) == 1:
            return rows
    return attach(rows, distinct_keys, key_cols, "left_semi")


def materialize_filtered(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Materialize :func:`filter_by_keys` so Spark knows its size and can broadcast it if small."""
    return materialize(filter_by_keys(rows, materialize(keys.distinct())))


def global_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return ``aggregate`` over all ``rows`` as a scalar subquery usable in any DataFrame."""
    return rows.select(aggregate).scalar()

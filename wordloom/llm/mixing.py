"""Mix sources to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target divided by its size. Each of its documents is emitted
``floor(rate)`` times, plus once more if a seeded hash is below the rate's fractional part. Sizes
are aggregated map-side and the rates are joined onto the documents, so a dominant source does not
cause skew. Sources are never collected to the driver, since there may be one per website.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    struct,
    when,
    zeroifnull,
)

from wordloom.llm.columns import column, hash_uniform, word_count
from wordloom.naming import make_unique_name
from wordloom.plans.joins import join_size_aware
from wordloom.plans.ranking import add_row_numbers, running_totals
from wordloom.plans.reuse import materialize

# Adds a ``weight`` column to a DataFrame of ``(source, source_size)``.
Weighting = Callable[[DataFrame], DataFrame]


def make_named_weighting(
    weights: Mapping[str, float], default: float = 0.0
) -> Weighting:
    """Return a weighting by source name, using ``default`` for unlisted and null sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = map_from_arrays(
            lit(list(weights)), lit(list(map(float, weights.values())))
        )
        return sources.withColumn(
            "weight", coalesce(weight_map[col("source")], lit(default))
        )

    return add_weights


def make_cyclic_weighting(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = add_row_numbers(sources, "rank", [asc_nulls_last("source")])
        weight_index = (col("rank") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", get(lit(list(map(float, weights))), weight_index)
        )

    return add_weights


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    *,
    size: str | None = None,
    budget_share: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged as many times as :func:`plan_mix` specifies."""
    plan_col = make_unique_name("plan")
    planned = plan_mix(
        docs,
        weighting,
        plan_col,
        size=size,
        budget_share=budget_share,
        max_rate=max_rate,
        seed=seed,
    )
    return replicate_rows(planned, plan_col)


def replicate_rows(planned: DataFrame, plan_col: str = "mix") -> DataFrame:
    """Emit each row from :func:`plan_mix` ``copies`` times and drop the ``plan_col`` struct."""
    exploded_copies = explode(array_repeat(lit(0), planned[plan_col].copies))
    return planned.withColumn(plan_col, exploded_copies).drop(plan_col)


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    output_col: str = "mix",
    *,
    size: str | None = None,
    budget_share: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add a sampling plan to ``(doc_id, source, ...)`` as the struct column ``output_col``.

    The struct has the fields ``size``, ``source_size``, ``target`` and ``copies``. The ``size``
    argument names a column of token counts; by default the word count of ``text`` is used. The mix
    targets ``budget_share`` times the total size of all documents, and emits no document more than
    ``ceil(max_rate)`` times.

    Null texts and sizes count as 0, and null is treated as a regular source. A source with zero
    size or weight gets no copies. Rows with the same id (including null) and size get the same
    random draw. All rows and columns are preserved, except that an existing ``output_col`` is
    overwritten. Texts are never truncated, and empty input returns no rows.
    """
    size_col, key_col, quota_col = (
        make_unique_name(label) for label in ("size", "key", "quota")
    )
    doc_size = (
        word_count("text") if size is None else zeroifnull(column(size)).cast("long")
    )
    sized_docs = docs.withColumn(size_col, doc_size)
    sources = materialize(
        sized_docs.groupBy("source").agg(F.sum(size_col).alias("source_size"))
    )
    targets = compute_source_targets(weighting(sources), budget_share, max_rate)

    # Wrap the join key in a struct to make the join null-safe.
    source_key = struct("source").alias(key_col)
    quotas = targets.select(
        source_key, struct("source_size", "target", "rate").alias(quota_col)
    )
    joined = join_size_aware(
        sized_docs.withColumn(key_col, source_key), quotas, key_col
    )
    rate = joined[quota_col].rate
    has_extra_copy = hash_uniform(
        col("doc_id"), col(size_col), seed=seed
    ) < rate - floor(rate)
    plan = struct(
        col(size_col).alias("size"),
        joined[quota_col].source_size.alias("source_size"),
        joined[quota_col].target.alias("target"),
        (floor(rate) + has_extra_copy.cast("int")).cast("int").alias("copies"),
    )
    return joined.withColumn(output_col, plan).drop(size_col, key_col, quota_col)


def compute_source_targets(
    sources: DataFrame, budget_share: float, max_rate: float
) -> DataFrame:
    """Add ``target`` and ``rate`` to ``(source, source_size, weight)``.

    The budget is allocated by weight using water-filling: each target is capped at ``max_rate``
    times its source's size, and the excess is redistributed by weight until none exceeds its cap.
    Sources reach their caps in order of size per weight, so running totals in that order give the
    final allocation per unit of weight without iterating. It is the maximum obtained by treating
    any prefix of the sources as capped.
    """
    if budget_share < 0 or max_rate < 0:
        raise ValueError("budget_share and max_rate must not be negative")
    size = col("source_size")
    weight = greatest("weight", lit(0.0))
    total_size, total_weight = (
        sources.select(F.sum(size), F.sum(weight)).fillna(0).first()
    )
    cumulative = running_totals(
        sources.filter(weight > 0),
        {"sizes": size, "weights": weight},
        [size / weight, "source"],
    )
    remaining_budget = budget_share * total_size - max_rate * (col("sizes") - size)
    remaining_weight = greatest(total_weight - (col("weights") - weight), weight)
    [budget_per_weight] = (
        cumulative.select(F.max(remaining_budget / remaining_weight))
        .fillna(0.0)
        .first()
    )
    rate = when(
        size > 0, least(weight * budget_per_weight / size, lit(float(max_rate)))
    ).otherwise(0.0)
    return sources.withColumns(
        {
            "target": least(weight * budget_per_weight, size * float(max_rate)),
            "rate": rate,
        }
    )

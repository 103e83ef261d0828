"""Latent semantic indexing: a truncated SVD of the books' L2-normalized TF-IDF vectors."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    element_at,
    lit,
    posexplode,
)

from wordloom.models.features import FeatureSpace
from wordloom.plans.factorization import truncated_svd
from wordloom.plans.reuse import materialize


class LatentSpace(NamedTuple):
    """Fitted LSI model, with dimensions numbered from 1 by descending singular value.

    ``words`` is ``(word, dimension, weight)``; ``books`` is
    ``(book, dimension, singular_value, coordinate)``.
    """

    words: DataFrame
    books: DataFrame


def fit_latent_space(
    counts: DataFrame, space: FeatureSpace, dimensions: int = 8
) -> LatentSpace:
    """Reduce each book to ``dimensions`` coordinates, or to the matrix rank if that is lower."""
    entries = space.unit_entries(counts)
    factors = truncated_svd(
        materialize(entries.toDF("row", "column", "weight")), dimensions
    )
    singular_values = factors.singular_values.tolist()

    words = _unpivot_factor(
        space.features.select("word"), factors.columns, len(singular_values)
    )
    books = _unpivot_factor(space.books, factors.rows, len(singular_values))
    singular_value = element_at(
        lit(singular_values).cast("array<double>"), col("dimension")
    )
    coordinate = (singular_value * col("weight")).alias("coordinate")
    return LatentSpace(
        words,
        books.select(
            "book", "dimension", singular_value.alias("singular_value"), coordinate
        ),
    )


def _unpivot_factor(keys: DataFrame, factor: DataFrame, n_dimensions: int) -> DataFrame:
    """Unpivot ``factor`` to ``(<key>, dimension, weight)``, using zeros for missing keys."""
    [key_col] = keys.columns
    vector = coalesce("vector", array_repeat(lit(0.0), n_dimensions))
    joined = keys.join(factor.toDF(key_col, "vector"), key_col, "left")
    weights = joined.select(key_col, posexplode(vector).alias("axis", "weight"))
    return weights.select(key_col, (col("axis") + 1).alias("dimension"), "weight")

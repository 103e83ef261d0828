"""K-means clustering of books on L2-normalized TF-IDF vectors.

Standard k-means iterations refine an approximate initial assignment. They run on DataFrames, so
centroids and distances are exact at any scale.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count_if,
    get,
    greatest,
    lit,
    when,
    zeroifnull,
)

from wordloom.models.features import FeatureSpace
from wordloom.models.seeding import initialize_clusters
from wordloom.plans.joins import attach
from wordloom.plans.reuse import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)
from wordloom.sources.scratch import rotating_scratch_paths

# Reassign a book only if the improvement exceeds floating-point error.
_MIN_IMPROVEMENT = 1e-10


class BookClusters(NamedTuple):
    """Fitted k-means model, with assignments in ``books`` as ``(book, cluster, distance)``.

    ``means`` holds the centroids as ``(word, means)``, with one array element per cluster.
    ``distance`` is the squared Euclidean distance from a book to its cluster's centroid.
    """

    features: DataFrame
    means: DataFrame
    books: DataFrame


def cluster_books(
    counts: DataFrame, space: FeatureSpace, k: int = 8, tolerance: float = 0.01
) -> BookClusters:
    """Fit ``k`` clusters, leaving at most a ``tolerance`` fraction of books nearer another centroid."""
    entries, n_entries = materialize_with_count(space.unit_entries(counts))
    assignments = initialize_clusters(space.books, entries, n_entries, k)

    current_distance = get("distances", "cluster")
    min_distance = array_min("distances")
    is_misassigned = min_distance < current_distance - _MIN_IMPROVEMENT
    nearest_cluster = (array_position("distances", min_distance) - 1).cast("int")
    next_cluster = (
        when(is_misassigned, nearest_cluster).otherwise(col("cluster")).alias("cluster")
    )
    scratch_paths = rotating_scratch_paths(counts.sparkSession, n_kept=2)
    # Each iteration reduces the total distance, so the loop terminates.
    while True:
        centroids = materialize(
            _compute_centroids(entries, assignments, k), next(scratch_paths)
        )
        distances = _with_distances(assignments, entries, centroids, k)
        distances, n_misassigned = materialize_with_metric(
            distances, count_if(is_misassigned), next(scratch_paths)
        )
        if n_misassigned <= tolerance * space.n_books:
            books = distances.select(
                "book", "cluster", current_distance.alias("distance")
            )
            return BookClusters(space.features, centroids, books)
        assignments = distances.select("book", next_cluster)


def _compute_centroids(entries: DataFrame, assignments: DataFrame, k: int) -> DataFrame:
    """Return the centroids as ``(word, means)``. An empty cluster's centroid is the origin."""
    cluster_sizes = dict(assignments.groupBy("cluster").count().collect())
    means = [
        F.sum(when(col("cluster") == cluster, col("value")).otherwise(0))
        / cluster_sizes.get(cluster, 1)
        for cluster in range(k)
    ]
    assigned_entries = attach(entries, assignments, "book")
    return assigned_entries.groupBy("word").agg(array(*means).alias("means"))


def _with_distances(
    assignments: DataFrame, entries: DataFrame, centroids: DataFrame, k: int
) -> DataFrame:
    """Add ``distances`` to all centroids, as ``|m|^2 + x.(x - 2m)`` over a book's nonzero features."""
    value, mean = col("value"), col("means")
    squared_norms = centroids.select(
        [zeroifnull(F.sum(mean[n] * mean[n])) for n in range(k)]
    ).first()
    offsets = array(*[F.sum(value * (value - 2 * mean[n])) for n in range(k)]).alias(
        "shifts"
    )
    book_offsets = attach(entries, centroids, "word").groupBy("book").agg(offsets)
    distances = [
        greatest(squared_norms[n] + zeroifnull(col("shifts")[n]), lit(0.0))
        for n in range(k)
    ]
    all_books = assignments.join(book_offsets, "book", "left")
    return all_books.select("book", "cluster", array(*distances).alias("distances"))

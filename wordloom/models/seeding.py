"""Approximate initial cluster assignments for the k-means and topic models.

With random initialization, k-means often splits one true cluster and merges two others. To avoid
this, MLlib fits several times more clusters than requested and the closest ones are merged. It runs
on a random projection of the book vectors (signed feature hashing), which preserves angles to about
0.01 for any vocabulary size (Weinberger et al., "Feature Hashing for Large Scale Multitask
Learning", 2009), so the centroids have the same small dimension for every corpus.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, pmod, signum, xxhash64

from wordloom.functions.vectors import collect_sparse_vector
from wordloom.plans.partitions import repartition_for_iteration
from wordloom.plans.reuse import cached, materialize

_PROJECTION_DIMENSIONS = 1 << 13

# Number of candidate clusters to fit per requested cluster.
_OVERSAMPLING_FACTOR = 4


def initialize_clusters(
    books: DataFrame, entries: DataFrame, n_entries: int, k: int
) -> DataFrame:
    """Return ``(book, cluster)`` for all ``books`` from about ``n_entries`` ``(book, word, value)`` rows."""
    if not n_entries:
        return books.withColumn("cluster", lit(0))
    # The block solver fails if there are fewer distinct vectors than clusters.
    kmeans = KMeans(
        k=_OVERSAMPLING_FACTOR * k,
        featuresCol="vector",
        solver="row",
        maxIter=10,
        seed=0,
    )
    with cached(_project_books(books, entries, n_entries)) as vectors:
        model = kmeans.fit(vectors)
        merged_labels = _merge_by_ward_linkage(
            np.array(model.clusterCenters()), model.summary.clusterSizes, k
        )
        cluster = get(lit(merged_labels), "prediction").alias("cluster")
        return materialize(model.transform(vectors).select("book", cluster))


def _project_books(books: DataFrame, entries: DataFrame, n_entries: int) -> DataFrame:
    word_hash = xxhash64("word")
    hashed_entries = entries.select(
        "book",
        pmod(word_hash, lit(_PROJECTION_DIMENSIONS)).alias("axis"),
        (signum(word_hash) * col("value")).alias("value"),
    )
    sums = hashed_entries.groupBy("book", "axis").agg(F.sum("value").alias("value"))
    all_books = repartition_for_iteration(
        sums.unionByName(books, allowMissingColumns=True), n_entries, "book"
    )
    vector = collect_sparse_vector(col("axis"), col("value"), _PROJECTION_DIMENSIONS)
    return all_books.groupBy("book").agg(vector.alias("vector"))


def _merge_by_ward_linkage(
    centroids: np.ndarray, sizes: list[int], k: int
) -> list[int]:
    """Merge clusters by Ward linkage until ``k`` remain, and return each centroid's new label."""
    gram_matrix = centroids @ centroids.T
    weights = np.maximum(sizes[: len(centroids)], 1e-9)
    labels = np.arange(len(centroids))

    def merge_cost(pair: tuple[int, int]) -> float:
        left, right = (weights * (labels == label) for label in pair)
        diff = left / left.sum() - right / right.sum()
        return diff @ gram_matrix @ diff / (1 / left.sum() + 1 / right.sum())

    for _ in range(len(centroids) - k):
        target, source = min(combinations(np.unique(labels), 2), key=merge_cost)
        labels[labels == source] = target
    return np.unique(labels, return_inverse=True)[1].tolist()

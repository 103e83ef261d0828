"""Graph algorithms: PageRank over word bigrams, and connected components of related books."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wordloom.operators.counts import compute_book_frequencies
from wordloom.operators.phrases import count_word_pairs
from wordloom.plans.components import connected_components
from wordloom.plans.joins import attach, join_skewed_words
from wordloom.plans.partitions import repartition_for_iteration
from wordloom.plans.reuse import (
    cached,
    materialize_with_count,
    materialize_with_metric,
    shared,
)
from wordloom.sources.scratch import rotating_scratch_paths


def link_ranks(
    lines: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_piece: int = 4096,
) -> DataFrame:
    """Compute PageRank over the weighted bigram graph and return ``(word, score)``.

    Edges are grouped and partitioned once, so each iteration shuffles only the scores. Rank mass
    from dangling nodes is redistributed uniformly, so it is covered by the difference between 1 and
    the mass received over edges. Scores are materialized after each iteration to truncate lineage.
    """
    pairs, n_pairs = materialize_with_count(count_word_pairs(lines))
    has_next_word = col("next_word").isNotNull()
    degrees = pairs.groupBy("word").agg(
        F.sum(when(has_next_word, col("n_pairs"))).alias("n_out"),
        ceil(count("*") / links_per_piece).alias("n_pieces"),
    )
    degrees_with_ids = degrees.withColumn("node", monotonically_increasing_id())
    nodes, n_words = materialize_with_count(degrees_with_ids)

    def compute_score(total_received: float) -> Column:
        return (col("received") + (1 - total_received) / max(n_words, 1)).alias("score")

    state, total_received = (
        nodes.select("node", "n_pieces", lit(0.0).alias("received")),
        0.0,
    )
    with cached(
        _build_adjacency_chunks(pairs.filter(has_next_word), n_pairs, nodes)
    ) as adjacency:
        for scratch_path in islice(
            rotating_scratch_paths(lines.sparkSession), iterations
        ):
            next_state = _propagate_scores(
                state.select("*", compute_score(total_received)), adjacency, damping
            )
            state, total_received = materialize_with_metric(
                next_state, F.sum("received"), scratch_path
            )
    return nodes.join(state, "node").select("word", compute_score(total_received))


def _build_adjacency_chunks(
    pairs: DataFrame, n_pairs: int, nodes: DataFrame
) -> DataFrame:
    """Return ``(node, piece, links)`` adjacency lists, split into chunks for high-degree nodes."""
    targets = nodes.select("word", "node", "n_out").toDF(
        "next_word", "target", "n_onward"
    )
    pairs_with_source = join_skewed_words(pairs, nodes, "word", "n_out")
    edges = join_skewed_words(
        pairs_with_source, targets, "next_word", "n_onward"
    ).select(
        "node",
        pmod(xxhash64("target"), "n_pieces").alias("piece"),
        "target",
        (col("n_pairs") / col("n_out")).alias("share"),
    )
    chunks = repartition_for_iteration(edges, n_pairs, "node", "piece").groupBy(
        "node", "piece"
    )
    adjacency_list = collect_list(struct("target", "share")).alias("links")
    return chunks.agg(adjacency_list).sortWithinPartitions("node", "piece")


def _propagate_scores(
    scores: DataFrame, adjacency: DataFrame, damping: float
) -> DataFrame:
    """Return ``(node, n_pieces, received)``, each node's damped incoming score in one iteration."""
    chunk_id = explode(sequence(lit(0), col("n_pieces") - 1)).alias("piece")
    scored_chunks = adjacency.join(
        scores.select("node", "score", chunk_id), ["node", "piece"], "left"
    )
    contributions = scored_chunks.select("score", inline("links")).select(
        col("target").alias("node"), (col("score") * col("share")).alias("amount")
    )
    all_nodes = scores.select("node", lit(0.0).alias("amount"), "n_pieces")
    return (
        contributions.unionByName(all_nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("n_pieces").alias("n_pieces"),
            (damping * F.sum("amount")).alias("received"),
        )
    )


def find_book_families(
    counts: DataFrame, max_books: int = 5, min_tf: int = 10
) -> DataFrame:
    """Group books into connected components by shared rare words, such as proper names.

    Returns ``(book, family, family_size)``. A word is rare if at most ``max_books`` books contain
    it, and it links the books that use it at least ``min_tf`` times. An edge from each of those
    books to the first by name is enough to connect them all. Each family is labeled with its first
    book. ``counts`` is scanned more than once.
    """
    rare_words = compute_book_frequencies(counts).filter(
        col("n_books").between(2, max_books)
    )
    rare_counts = attach(
        counts.filter(col("tf") >= min_tf), rare_words, "word", "left_semi"
    )
    edges = rare_counts.select(
        "book", F.min("book").over(Window.partitionBy("word")).alias("first_book")
    )
    components = connected_components(edges).withColumnRenamed("node", "book")

    books = counts.select("book").distinct()
    members = shared(
        books.join(components, "book", "left").select(
            "book", coalesce("root", "book").alias("family")
        )
    )
    family_sizes = members.groupBy("family").agg(count("*").alias("family_size"))
    return attach(members, family_sizes, "family").select(
        "book", "family", "family_size"
    )

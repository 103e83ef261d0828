"""Authorship attribution using multinomial naive Bayes with add-one smoothing.

The model is stored in DataFrames, so neither the authors nor the features must fit on one machine.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    ln,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from wordloom.models.features import MIN_DOC_FREQUENCY_DIVISOR, select_feature_words
from wordloom.operators.authors import has_author, with_author
from wordloom.operators.counts import merge_counts
from wordloom.plans.joins import attach, global_aggregate
from wordloom.plans.lists import chunk_index
from wordloom.plans.ranking import order_by_score, add_row_numbers, top_k_per_group
from wordloom.plans.reuse import materialize, materialize_with_count

# Sentinel terms that cannot collide with real words. They hold an author's log prior and per-token
# normalization term, which reduces a book's score to a single dot product.
_PRIOR_TERM = " prior"
_LENGTH_TERM = " length"
_TILE_KEY = ["lot", "panel"]


class AuthorModel(NamedTuple):
    """Naive Bayes model where ``log P(word | author) = log_numerator - log_denominator``.

    ``features`` is ``(word, n_books)`` and ``authors`` is
    ``(author, log_prior, log_denominator, number)``. ``usage`` is ``(word, author, log_numerator)``
    and omits features that an author never uses, since their ``log_numerator`` is 0.
    """

    features: DataFrame
    authors: DataFrame
    usage: DataFrame


def train_author_model(
    counts: DataFrame, min_doc_freq_divisor: int = MIN_DOC_FREQUENCY_DIVISOR
) -> AuthorModel:
    """Select features from all books, then fit the model on the books with a known author."""
    books, n_books = materialize_with_count(
        with_author(counts.select("book").distinct())
    )
    features, n_features = materialize_with_count(
        select_feature_words(counts, n_books, min_doc_freq_divisor)
    )
    labeled_counts = with_author(counts.join(features, "word", "left_semi")).filter(
        has_author()
    )
    usage = materialize(merge_counts(labeled_counts, by=["author"]))

    book_counts = books.filter(has_author()).groupBy("author").count()
    token_counts = usage.groupBy("author").agg(F.sum("tf").alias("size"))
    authors = book_counts.join(token_counts, "author", "left").select(
        "author",
        ln(col("count") / global_aggregate(book_counts, F.sum("count"))).alias(
            "log_prior"
        ),
        ln(zeroifnull("size") + max(n_features, 1)).alias("log_denominator"),
    )
    return AuthorModel(
        features,
        add_row_numbers(authors, "number", ["author"]),
        usage.select("word", "author", ln(col("tf") + 1).alias("log_numerator")),
    )


def attribute_books(
    model: AuthorModel,
    counts: DataFrame,
    panel_size: int = 256,
    books_per_bucket: int = 1024,
) -> DataFrame:
    """Predict ``(book, author, score)`` for each book, with nulls if the model has no authors.

    Authors are split into blocks of ``panel_size`` (``panel`` is the block ID and ``seat`` the index
    within it). Books are hashed into buckets (``lot``) of about ``books_per_bucket``. Each task
    scores one bucket against one block, which avoids joining each count to many authors' weights.
    """
    block_cols = {
        "panel": chunk_index("number", panel_size),
        "seat": col("number") % panel_size,
    }
    author_index, n_authors = materialize_with_count(
        model.authors.withColumns(block_cols)
    )
    books, n_books = materialize_with_count(counts.select("book").distinct())
    n_blocks = math.ceil(n_authors / panel_size)
    n_buckets = math.ceil(n_books / books_per_bucket) or 1

    bucket = pmod(xxhash64("book"), lit(n_buckets)).alias("lot")
    terms = _build_book_terms(model, counts, books).select(
        "*", bucket, _explode_range(n_blocks).alias("panel")
    )
    weights = _build_term_weights(model, author_index).withColumn(
        "lot", _explode_range(n_buckets)
    )
    schema = terms.select(
        "book", "panel", lit(0).alias("seat"), lit(0.0).alias("score")
    ).schema
    tiles = terms.groupBy(*_TILE_KEY).cogroup(weights.groupBy(*_TILE_KEY))
    scores = tiles.applyInArrow(_score_tile, schema.toNullable()).join(
        author_index, ["panel", "seat"]
    )

    predictions = top_k_per_group(scores, ["book"], order_by_score("author"), 1)
    return books.join(predictions, "book", "left").select("book", "author", "score")


def _explode_range(n: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(max(n - 1, 0))))


def _score_tile(terms: pa.Table, weights: pa.Table) -> pa.Table:
    """Score every book in one bucket against every author in one block."""
    words = weights["word"].combine_chunks().dictionary_encode()
    author_idx = weights["seat"].to_numpy()
    n_authors = author_idx.max(initial=-1) + 1
    weight_matrix = np.zeros((len(words.dictionary), n_authors))
    weight_matrix[words.indices.to_numpy(), author_idx] = weights["weight"].to_numpy()

    terms = terms.append_column(
        "row", pc.index_in(terms["word"], words.dictionary)
    ).drop_null()
    aggregations = [("row", "list"), ("tf", "list")]
    books = terms.group_by(["book", "panel"], use_threads=False).aggregate(aggregations)
    scores = np.empty((len(books), n_authors))
    for book_idx, (rows, tf) in enumerate(zip(books["row_list"], books["tf_list"])):
        scores[book_idx] = tf.values.to_numpy() @ weight_matrix[rows.values.to_numpy()]
    repeated_books = books.select(["book", "panel"]).take(
        np.arange(len(books)).repeat(n_authors)
    )
    pairs = repeated_books.append_column(
        "seat", [np.tile(np.arange(n_authors, dtype=np.int32), len(books))]
    )
    return pairs.append_column("score", [scores.ravel()])


def _build_term_weights(model: AuthorModel, author_index: DataFrame) -> DataFrame:
    weights = (
        model.usage.select("word", "author", col("log_numerator").alias("weight"))
        .union(model.authors.select(lit(_PRIOR_TERM), "author", "log_prior"))
        .union(
            model.authors.select(lit(_LENGTH_TERM), "author", -col("log_denominator"))
        )
    )
    return attach(weights, author_index, "author").select(
        "word", "panel", "seat", "weight"
    )


def _build_book_terms(
    model: AuthorModel, counts: DataFrame, books: DataFrame
) -> DataFrame:
    feature_counts = counts.join(model.features, "word", "left_semi").select(
        "book", "word", "tf"
    )
    lengths = feature_counts.groupBy("book").agg(lit(_LENGTH_TERM), F.sum("tf"))
    return feature_counts.union(lengths).union(
        books.select("book", lit(_PRIOR_TERM), lit(1))
    )

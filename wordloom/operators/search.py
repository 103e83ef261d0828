"""Batch evaluation of saved searches with the schema ``(search_id, terms, without_terms)``.

Searches are joined to the corpus on the word. Spark uses a broadcast join when the searches are
small and a shuffle join otherwise; no plan here depends on the join strategy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    avg,
    bool_and,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    ln,
    posexplode,
    reverse,
    sequence,
    size,
    split,
    struct,
    when,
)

from wordloom.functions.text import extract_passage, words
from wordloom.operators.corpus import (
    LINE_KEY,
    tokenize,
    tokenize_with_context,
    tokenize_with_next_word,
)
from wordloom.operators.counts import compute_book_frequencies
from wordloom.plans.joins import attach, global_aggregate, filter_by_keys
from wordloom.plans.lists import CHUNK_SIZE
from wordloom.plans.ranking import order_by_score, top_k_per_group
from wordloom.plans.reuse import shared

DEFAULT_DISTANCE = 10


def extract_search_terms(searches: DataFrame) -> DataFrame:
    """Return ``(search_id, n_wanted, word)`` for each of a search's ``n_wanted`` distinct terms."""
    distinct_terms = array_distinct(words("terms"))
    n_terms = size(distinct_terms).alias("n_wanted")
    return searches.select("search_id", n_terms, explode(distinct_terms).alias("word"))


def find_boolean_matches(
    counts: DataFrame, searches: DataFrame, document_cols: Sequence[str] = ("book",)
) -> DataFrame:
    """Find the documents that contain every required term and no excluded term.

    Returns ``(search_id, *document_cols, hits)``. ``counts`` must hold ``tf`` per word and
    document, where a document can be a book or a single line.
    """
    required = array_distinct(words("terms"))
    excluded = array_distinct(words("without_terms"))
    terms = searches.filter(size(required) > 0).select(
        "search_id",
        size(required).alias("n_wanted"),
        posexplode(concat(required, excluded)).alias("place", "word"),
    )
    # Spark pushes this semi-join below the aggregation, so only search terms are counted.
    term_counts = counts.join(terms.select("word"), "word", "left_semi")
    candidates = (
        attach(term_counts, terms, "word", "inner")
        .groupBy("search_id", *document_cols, "n_wanted")
        .agg(
            (count("*") == col("n_wanted")).alias("enough_words"),
            bool_and(col("place") < col("n_wanted")).alias("all_wanted"),
            F.sum("tf").alias("hits"),
        )
    )
    return candidates.filter("enough_words AND all_wanted").select(
        "search_id", *document_cols, "hits"
    )


def rank_by_bm25(
    counts: DataFrame,
    searches: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return ``(search_id, rank, book, score)`` for each search's top ``k`` books by BM25."""
    counts = shared(counts)
    terms = extract_search_terms(searches)
    book_lengths = shared(counts.groupBy("book").agg(F.sum("tf").alias("length")))
    term_counts = attach(counts, terms, "word", "left_semi")

    n_books, tf = col("n_books"), col("tf")
    idf = ln(
        1
        + (global_aggregate(book_lengths, count("*")) - n_books + 0.5) / (n_books + 0.5)
    )
    length_norm = k1 * (
        1 - b + b * col("length") / global_aggregate(book_lengths, avg("length"))
    )
    word_idfs = compute_book_frequencies(term_counts).select(
        "word", idf.alias("rarity")
    )
    length_norms = book_lengths.select("book", length_norm.alias("damping"))

    term_score = col("rarity") * tf * (k1 + 1) / (tf + col("damping"))
    scores = (
        attach(
            attach(term_counts, length_norms, "book"),
            terms.join(word_idfs, "word"),
            "word",
        )
        .groupBy("search_id", "book")
        .agg(F.sum(term_score).alias("score"))
    )
    top_books = top_k_per_group(scores, ["search_id"], order_by_score("book"), k)
    return top_books.select("search_id", "rank", "book", "score")


def find_phrase_matches(book_lines: DataFrame, searches: DataFrame) -> DataFrame:
    """Return ``(search_id, book, n_hits, n_rows)`` for exact phrase matches within a line.

    Each phrase is split into bigrams, or a unigram if it has only one word. Bigrams are far more
    selective than words, so few occurrences survive the join. Occurrences are grouped by the phrase
    start position they imply, and a position matches if all of the phrase's n-grams are present.
    Duplicate lines are each counted.
    """
    bigram = concat("word", lit(" "), "next_word")
    phrases = searches.select(
        "search_id", col("terms").alias("text"), size(words("terms")).alias("n_words")
    )
    phrase_ngrams = tokenize_with_next_word(phrases, ["search_id", "n_words"]).select(
        "search_id",
        greatest(col("n_words") - 1, lit(1)).alias("n_links"),
        col("pos").alias("offset"),
        when(col("n_words") == 1, col("word")).otherwise(bigram).alias("link"),
    )
    tokens = filter_by_keys(
        tokenize_with_next_word(book_lines, ["book", *LINE_KEY]), tokenize(phrases, [])
    )
    occurrences = tokens.withColumn("link", explode(array("word", bigram)))

    phrase_start = (col("pos") - col("offset")).alias("start")
    candidates = (
        occurrences.join(phrase_ngrams, "link")
        .groupBy("search_id", "book", *LINE_KEY, "n_links", phrase_start)
        .agg(
            count("*").alias("n_votes"), count_if(col("offset") == 0).alias("n_copies")
        )
    )
    matched_lines = (
        candidates.filter(col("n_votes") == col("n_links") * col("n_copies"))
        .groupBy("search_id", "book", *LINE_KEY)
        .agg(F.sum("n_copies").alias("n_hits"), F.max("n_copies").alias("n_rows"))
    )
    return matched_lines.groupBy("search_id", "book").agg(
        F.sum("n_hits").alias("n_hits"), F.sum("n_rows").alias("n_rows")
    )


def build_concordance(
    lines: DataFrame, searches: DataFrame, width: int = 5
) -> DataFrame:
    """Return each match of a one-word search with up to ``width`` words of context on each side."""
    keywords = tokenize(searches.filter(size(words("terms")) == 1), [], "terms")
    pos = col("pos")
    n_before = least(pos, lit(width))
    occurrences = tokenize_with_context(lines, LINE_KEY).select(
        *LINE_KEY,
        "pos",
        "word",
        extract_passage("line", pos - n_before, n_before).alias("left_context"),
        extract_passage("line", pos + 1, width).alias("right_context"),
    )
    return filter_by_keys(occurrences, keywords).select(*occurrences.columns).distinct()


def find_proximity_matches(
    index: DataFrame,
    searches: DataFrame,
    distance: int = DEFAULT_DISTANCE,
    piece_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return ``(search_id, file_id, start_pos, end_pos)`` using only the positional ``index``.

    A match is a minimal span that contains all terms of a search, with its first and last positions
    at most ``distance`` apart. Files are searched in chunks of ``piece_size`` positions that
    overlap by ``distance``, so a frequent word in a long file is spread across tasks.
    """
    if distance < 0:
        raise ValueError("distance must not be negative")
    terms = extract_search_terms(searches).filter(col("n_wanted") <= distance + 1)
    positions = explode(split("positions", ",").cast("array<bigint>")).alias("pos")
    occurrences = filter_by_keys(index, terms.select("word")).select(
        "word", "file_id", positions
    )
    pos = col("pos")
    chunk_size = max(piece_size, distance)
    chunk_ids = explode(
        sequence(floor(pos / chunk_size), floor((pos + distance) / chunk_size))
    )
    lookback_window = Window.partitionBy("search_id", "file_id", "piece").orderBy("pos")
    lookback_window = lookback_window.rangeBetween(-distance, Window.currentRow)
    candidate_ends = (
        attach(occurrences, terms, "word", "inner")
        .withColumn("piece", chunk_ids)
        .withColumn(
            "behind", reverse(collect_list(struct("word", "pos")).over(lookback_window))
        )
        .filter(col("piece") == floor(pos / chunk_size))
    )
    # Scanning backwards from its end, a match starts where the last unseen term first appears.
    seen_terms = array_distinct("behind.word")
    n_span_tokens = array_position("behind.word", element_at(seen_terms, -1)).cast(
        "int"
    )
    has_shorter_match = array_contains(
        F.slice("behind.word", 2, n_span_tokens - 1), col("word")
    )
    return candidate_ends.filter(
        (size(seen_terms) == col("n_wanted")) & ~has_shorter_match
    ).select(
        "search_id",
        "file_id",
        element_at("behind.pos", n_span_tokens).alias("start_pos"),
        pos.alias("end_pos"),
    )

"""Operator tests that use small chunk sizes to exercise large-corpus code paths on small inputs."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, spark_partition_id

from tests.support import brute_force
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.frames import AVERAGES_SCHEMA, COUNTS_SCHEMA, LINES_SCHEMA, create_df
from wordloom.operators import books, graphs, lookups, reports, sketches
from wordloom.operators.authors import find_signature_words
from wordloom.operators.corpus import with_book
from wordloom.operators.counts import count_words, merge_counts
from wordloom.operators.positions import build_positional_index
from wordloom.operators.postings import build_posting_lists
from wordloom.operators.search import find_proximity_matches
from wordloom.operators.similarity import similar_books

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(scope="module")
def texts() -> list[tuple[str, str]]:
    """Generate 40 books in 8 series, plus a duplicate, with a third of the lines in one book."""
    rng = random.Random(0)
    common_words = [f"w{n}" for n in range(300)]
    weights = [1 / (n + 1) for n in range(300)]
    lines = []
    for n in range(900):
        book = 0 if n % 3 == 0 else rng.randrange(40)
        names = [f"name{book % 8}_{rng.randrange(4)}", f"hero{book}"][
            : rng.randrange(3)
        ]
        tokens = rng.choices(common_words, weights, k=rng.randrange(12)) + names
        lines.append((f"b{book}.txt.segment", " ".join(tokens)))
    return lines + [
        ("reprint.txt.segment", text) for name, text in lines if name[:3] == "b5."
    ]


@pytest.fixture(scope="module")
def index(texts) -> dict[str, Counter]:
    return brute_force.build_inverted_index(texts)


@pytest.fixture(scope="module")
def counts(spark, index):
    return create_df(
        spark,
        [(word, *entry) for word in index for entry in index[word].items()],
        COUNTS_SCHEMA,
    )


def test_merged_partial_counts_match_full_counts(spark, texts, counts):
    splits = [texts[:1], texts[1:500], texts[500:], []]
    merged = merge_counts(
        *[
            count_words(with_book(create_df(spark, split, LINES_SCHEMA)))
            for split in splits
        ]
    )
    assert_same_rows(merged, collect_rows(counts))


@pytest.mark.parametrize("piece_size", [1, 3, 1000])
def test_posting_lists_are_independent_of_chunk_size(counts, index, piece_size):
    expected = [
        (word, brute_force.postings_text(tf), tf.total(), len(tf), tf.total() / len(tf))
        for word, tf in index.items()
    ]
    assert_same_rows(build_posting_lists(counts, piece_size), expected)


def test_positions_are_contiguous_across_chunks(spark, texts):
    rows = [(len(name), n, text) for n, (name, text) in enumerate(texts)]
    positions, lengths = defaultdict(list), Counter()
    for file_id, _, text in rows:
        for word in text.split():
            positions[word, file_id].append(str(lengths[file_id]))
            lengths[file_id] += 1
    lines = create_df(
        spark, rows[::-1] + rows[:50], "file_id bigint, line_no bigint, text string"
    )
    expected = [
        (*key, len(offsets), ",".join(offsets)) for key, offsets in positions.items()
    ]
    assert collect_rows(build_positional_index(lines, piece_size=50)) == sorted(
        expected
    )


@pytest.mark.parametrize("threshold", [0.05, 0.2, 0.5])
def test_similar_books_matches_brute_force_cosine_similarity(counts, index, threshold):
    names = sorted({book for postings in index.values() for book in postings})
    vectors = np.array(
        [
            [tf[book] * math.log(len(names) / len(tf)) for tf in index.values()]
            for book in names
        ]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = [
        (a, b, float(u @ v)) for (a, u), (b, v) in combinations(zip(names, vectors), 2)
    ]
    expected = [pair for pair in cosines if pair[2] >= threshold]
    assert expected
    assert_same_rows(similar_books(counts, threshold, books_per_tile=4), expected)


def test_zipf_fit_is_independent_of_chunk_size(counts):
    assert_same_rows(
        books.fit_zipf(counts, piece_size=4), collect_rows(books.fit_zipf(counts))
    )


def test_pagerank_matches_brute_force_when_hub_nodes_are_split(spark, texts):
    expected = brute_force.compute_pagerank([text.split() for _, text in texts], 4)
    ranks = graphs.link_ranks(
        create_df(spark, texts, LINES_SCHEMA), iterations=4, links_per_piece=5
    )
    assert_same_rows(ranks, expected.items())


def test_top_words_ranks_across_all_partitions(spark):
    averages = spark.range(1000, numPartitions=4).selectExpr(
        "'w' || id AS word", "double(id) AS avg_count"
    )
    assert collect_rows(reports.top_words(averages, 3)) == [
        (1, "w999", 999.0),
        (2, "w998", 998.0),
        (3, "w997", 997.0),
    ]


def test_signature_words_do_not_lose_precision_on_large_counts(spark):
    n = 10**17
    rows = [("x", "a1", n + 1), ("y", "a1", n), ("x", "b1", n), ("y", "b1", n)]
    signatures = find_signature_words(create_df(spark, rows, COUNTS_SCHEMA))
    assert_same_rows(signatures.select("author", "word"), [("a", "x"), ("b", "y")])


def test_suggestions_match_brute_force_edit_distance_search(spark):
    alphabet = "ab\U00020b9f"
    query_words = [
        "".join(word) for n in range(1, 5) for word in product(alphabet, repeat=n)
    ]
    vocab = {
        word: float(n % 4)
        for n, word in enumerate(random.Random(0).sample(query_words, 40))
    }
    expected = []
    for word in set(query_words) - vocab.keys():
        edit_ops = product(range(len(word) + 1), ["", *alphabet], [0, 1])
        edits = {word[:n] + letter + word[n + skip :] for n, letter, skip in edit_ops}
        top_matches = sorted(
            edits & vocab.keys(), key=lambda match: (-vocab[match], match)
        )[:3]
        expected += [
            (word, rank, match, vocab[match])
            for rank, match in enumerate(top_matches, start=1)
        ]
    requests = create_df(spark, [(word,) for word in query_words], "word string")
    assert_same_rows(
        lookups.suggest_words(
            requests, create_df(spark, vocab.items(), AVERAGES_SCHEMA)
        ),
        expected,
    )


def test_completion_and_suggestion_handle_long_unsegmented_word(spark):
    word = "".join(random.Random(0).choices("江湖剑客", k=30_000))
    prefix = word[:20_000]
    mistyped = word[:12_345] + "雨" + word[12_346:]
    requests = create_df(spark, [(prefix,), (mistyped,)], "word string")
    averages = create_df(spark, [(word, 1.0)], AVERAGES_SCHEMA)
    assert collect_rows(lookups.complete_prefixes(requests, averages)) == [
        (prefix, 1, word, 1.0, 1)
    ]
    assert collect_rows(lookups.suggest_words(requests, averages)) == [
        (mistyped, 1, word, 1.0)
    ]


def test_heavy_hitters_are_found_with_far_fewer_counters_than_words(
    spark, texts, index, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    total_tokens = sum(tf.total() for tf in index.values())
    result = collect_rows(
        sketches.find_frequent_words(
            create_df(spark, texts, LINES_SCHEMA).coalesce(3),
            min_share=0.04,
            max_error=0.02,
        )
    )
    frequent_words = {
        word for word, tf in index.items() if tf.total() >= 0.04 * total_tokens
    }
    assert frequent_words and frequent_words <= {word for word, _, _ in result}
    for word, estimate, n_tokens in result:
        assert (
            n_tokens == total_tokens
            and 0 < index[word].total() - estimate <= 0.02 * total_tokens
        )


def test_books_per_word_estimate_is_accurate_at_high_cardinality(spark):
    lines = spark.range(200_000).select(
        (col("id") % 50_000).cast("string").alias("book"), lit("w").alias("text")
    )
    [(_, total, n_books, _)] = collect_rows(sketches.estimate_averages(lines))
    assert total == 200_000 and n_books == pytest.approx(50_000, rel=0.03)


def test_sketches_estimate_vocabulary_size_for_batch_range(spark):
    lines = spark.range(120_000).selectExpr(
        "int(id / 30000) AS batch_no", "string(id % 70000) AS text"
    )
    sketches_df = sketches.vocabulary_sketches(lines)
    assert sketches.estimate_vocabulary_between(sketches_df, 1, 3) == pytest.approx(
        70_000, rel=0.03
    )
    assert sketches.estimate_vocabulary_between(sketches_df, 8, 9) == 0
    assert sketches_df.select(F.max(length("sketch"))).first()[0] < 17_000


def test_sort_by_word_uses_byte_order_across_partitions(spark):
    words = sorted(
        f"{prefix}{n}" for n in range(100) for prefix in "Ww\uffee\U00020b9f"
    )
    unsorted_df = create_df(
        spark, zip(random.Random(0).sample(words, len(words))), "word string"
    )
    result = collect_rows(
        reports.sort_by_word(unsorted_df).select("word", spark_partition_id())
    )
    assert [word for word, _ in result] == words and len(
        {partition_id for _, partition_id in result}
    ) > 1


@pytest.mark.parametrize("distance", [0, 4])
def test_proximity_matches_are_minimal_spans_across_chunks(spark, distance):
    tokens = random.Random(0).choices("abcde", k=200)
    rows = [(1, n, " ".join(tokens[n : n + 3])) for n in range(0, len(tokens), 3)]
    index = build_positional_index(
        create_df(spark, rows, "file_id bigint, line_no bigint, text string")
    )
    searches = dict(enumerate(["a", "a b", "c b a a", "a z", ""]))

    def contains_terms(terms: str, start: int, end: int) -> bool:
        return set(terms.split()) <= set(tokens[start : end + 1])

    expected = [
        (search_id, 1, start, end)
        for (search_id, terms), end in product(searches.items(), range(len(tokens)))
        for start in range(max(end - distance, 0), end + 1)
        if contains_terms(terms, start, end)
        and not (
            contains_terms(terms, start + 1, end)
            or contains_terms(terms, start, end - 1)
        )
    ]
    searches_df = create_df(spark, searches.items(), "search_id bigint, terms string")
    assert_same_rows(
        find_proximity_matches(index, searches_df, distance, piece_size=7), expected
    )

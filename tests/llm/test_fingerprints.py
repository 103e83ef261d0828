"""Test that Order MinHash matches a reference implementation and is sensitive to content and order."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import lit

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    replace_random_words,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support.comparing import collect_rows
from tests.support.frames import final_plan, create_df
from wordloom.llm.fingerprints import (
    fingerprint_to_hex,
    fingerprint_similarity,
    with_fingerprint,
)


def compute_chained_hash(*parts: bytes) -> int:
    """Compute Spark's multi-value ``xxhash64``, clearing the low 31 bits reserved for a position."""
    state = 42
    for part in parts:
        state = xxhash.xxh64_intdigest(part, state)
    return state >> 31 << 31


def compute_expected_tuples(
    text: str, k: int, tuple_size: int, n_tuples: int
) -> list[list[int]]:
    words = [word.encode() for word in text.split()]
    kmer_counts = Counter()
    hashes = []
    for end in range(len(words) + k - 1):
        kmer = compute_chained_hash(
            bytes(4), *words[max(end - k + 1, 0) : end + 1][::-1]
        )
        hashes.append(
            compute_chained_hash(
                kmer.to_bytes(8, "little"), kmer_counts[kmer].to_bytes(4, "little")
            )
        )
        kmer_counts[kmer] += 1
    offsets = [(i << 64) // n_tuples + (1 << 63) for i in range(n_tuples)]
    min_hashes = [
        sorted(hashes, key=lambda h: (h - offset) % (1 << 64))[:tuple_size]
        for offset in offsets
    ]
    return [sorted(selected, key=hashes.index) for selected in min_hashes]


def compute_similarities(spark, pairs: list[tuple[str, str]], **options) -> list[float]:
    df = create_df(spark, pairs, "a string, b string")
    for column in df.columns:
        df = with_fingerprint(df, column, column, **options)
    return [
        value for (value,) in collect_rows(df.select(fingerprint_similarity("a", "b")))
    ]


@pytest.mark.parametrize(("k", "size"), [(1, 3), (5, 2)])
def test_similarity_matches_reference_implementation(spark, k, size):
    rng = random.Random(0)
    texts = [
        generate_random_text(rng, n_words, vocab_size)
        for n_words in (4, 30, 400)
        for vocab_size in (2, 50)
    ]
    pairs = [
        (text, replace_random_words(rng, text, n_edits))
        for text in texts
        for n_edits in (0, 1, 3)
    ]
    expected = [
        sum(
            x == y
            for x, y in zip(
                *[compute_expected_tuples(text, k, size, 64) for text in pair]
            )
        )
        / 64
        for pair in pairs
    ]
    assert compute_similarities(spark, pairs, k=k, tuple_size=size) == expected


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    rng = random.Random(1)
    paragraphs = [generate_random_text(rng, 200) for _ in range(10)]
    text = " ".join(paragraphs)
    cjk_text = "".join(chr(0x4E00 + i) for i in range(2000))
    others = [
        replace_random_words(rng, text, 10),
        replace_random_words(rng, text, 100),
        generate_random_text(rng, 2000),
    ]
    pairs = [
        (text, other)
        for other in [*others, " ".join(paragraphs[::-1]), f"{text} {text}"]
    ]
    few_edits, many_edits, unrelated, reordered, doubled, one_char_removed = (
        compute_similarities(spark, [*pairs, (cjk_text, cjk_text[1:])], n_tuples=256)
    )
    assert 1 > few_edits > 0.8 and 0.5 > many_edits > 0.25 and unrelated == 0
    assert reordered < 0.2 and 0.15 < doubled < 0.35 and one_char_removed > 0.95


def test_handles_edge_case_rows_without_python_udf_or_shuffle(spark):
    texts = [None, "", " \n", "a b", " a\tb ", "a b", "b a", "la " * 200_000]
    docs = with_conflicting_columns(
        create_df(spark, [(None, text) for text in texts], DOCS_SCHEMA)
    )
    result_df = with_fingerprint(docs.withColumn("fingerprint", lit("stale")))
    fingerprints = [
        value
        for (value,) in collect_rows(
            result_df.select(fingerprint_to_hex("fingerprint"))
        )
    ]
    assert [fingerprints.index(value) for value in fingerprints] == [
        0,
        0,
        0,
        3,
        3,
        3,
        6,
        7,
    ]
    assert all(re.fullmatch("[0-9a-f]{512}", value) for value in fingerprints)
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "fingerprint",
    ]
    assert not re.search(
        "Python|Arrow|Exchange", final_plan(result_df.filter("length(text) < 9"))
    )
    assert with_fingerprint(create_df(spark, [], DOCS_SCHEMA)).isEmpty()

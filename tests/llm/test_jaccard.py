"""Tests that the Jaccard similarity join yields the same clusters as an all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import pyarrow as pa
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    replace_random_words,
    generate_random_text,
    run_sql,
    compute_component_ids,
    with_conflicting_columns,
)
from tests.support.comparing import assert_same_rows, assert_same_table, collect_rows
from tests.support.frames import create_df
from wordloom.llm import jaccard, queries
from wordloom.llm.contraction import find_components
from wordloom.llm.jaccard import drop_near_duplicates, cluster_similar_documents
from wordloom.llm.shingles import ShingleScheme
from wordloom.llm.statements import SIMILAR_DOCUMENTS_SQL
from wordloom.llm.words import find_words, make_normalization_table, hash_words


def get_shingles(text: str | None, n: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def find_similar_pairs(
    texts: list[str], n_words: int, threshold: str
) -> set[tuple[int, int]]:
    shingle_sets = [get_shingles(text, n_words) for text in texts]
    min_similarity = Fraction(threshold)
    return {
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if not left.isdisjoint(right)
        and len(left & right) >= min_similarity * len(left | right)
    }


def generate_borderline_texts(rng: random.Random) -> list[str]:
    """Generate chains and clusters of near-duplicates around the thresholds and band boundaries."""
    texts = []
    for n_words in (1, 2, 5, 9, 12, 18, 30, 34, 62, 70, 125, 135, 250, 270, 600):
        for _ in range(3):
            text = generate_random_text(rng, n_words)
            for _ in range(4):
                extended = f"{text} {generate_random_text(rng, max(1, n_words // rng.randrange(4, 11)))}"
                texts += [text, extended]
                text = replace_random_words(
                    rng, text, rng.randrange(1, n_words // 40 + 2)
                )
    template = generate_random_text(rng, 150)
    boilerplate = generate_random_text(rng, 100)
    texts += [
        replace_random_words(rng, template, rng.choice([1, 1, 2, 3, 4]))
        for _ in range(150)
    ]
    texts += [
        f"{boilerplate} {generate_random_text(rng, rng.randrange(3, 30))}"
        for _ in range(60)
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(("n_words", "threshold"), [(3, "0.9"), (5, "0.8")])
def test_clusters_match_brute_force_with_small_blocks(spark, n_words, threshold):
    texts = generate_borderline_texts(random.Random(n_words))
    component_ids = compute_component_ids(
        range(len(texts)), find_similar_pairs(texts, n_words, threshold)
    )
    expected = [
        (n, len(get_shingles(text, n_words)), component_ids[n])
        for n, text in enumerate(texts)
    ]
    docs = create_df(spark, enumerate(texts), DOCS_SCHEMA)
    actual = cluster_similar_documents(
        docs, n_words=n_words, threshold=float(threshold), block_bytes=6000
    )
    assert_same_rows(actual, expected)


def generate_template_clusters(rng: random.Random) -> list[str]:
    """Generate variants of similar templates by replacing short spans with fillers or deleting them."""
    base_text = generate_random_text(rng, 80)
    texts = []
    for template in (
        base_text,
        replace_random_words(rng, base_text, 3),
        f"{base_text} {generate_random_text(rng, 12)}",
    ):
        for _ in range(250):
            words = template.split()
            for _ in range(rng.randrange(1, 4)):
                start = rng.randrange(len(words))
                filler = rng.choice(["x", "y", generate_random_text(rng, 1)])
                words[start : start + rng.choice([1, 1, 4])] = [filler][
                    : rng.randrange(4)
                ]
            texts.append(" ".join(words))
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("n_words", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "0.95")]
)
def test_template_clusters_match_brute_force_after_candidate_filtering(
    spark, n_words, threshold
):
    texts = generate_template_clusters(random.Random(n_words))
    component_ids = compute_component_ids(
        range(len(texts)), find_similar_pairs(texts, n_words, threshold)
    )
    assert 20 < len(set(component_ids.values())) < len(texts) - 100
    docs = create_df(spark, enumerate(texts), DOCS_SCHEMA)
    actual = cluster_similar_documents(
        docs, n_words=n_words, threshold=float(threshold), block_bytes=9000
    )
    assert_same_rows(actual.select("doc_id", "component_id"), component_ids.items())


@pytest.mark.parametrize(("n_words", "threshold"), [(3, "0.9"), (5, "0.8")])
def test_verification_cost_scales_linearly_for_unconnected_candidates(
    spark, monkeypatch, n_words, threshold
):
    rng = random.Random(1)
    original_verify = jaccard._verify
    input_counts = []

    def verify_spy(input_df, *args):
        input_counts.append(input_df.count())
        return original_verify(input_df, *args)

    def measure_cost(n_variants: int) -> tuple[int, int]:
        input_counts.clear()
        variants = [
            (n, n, replace_random_words(rng, template, 2)) for n in range(n_variants)
        ]
        candidates = create_df(spark, variants, f"member bigint, {DOCS_SCHEMA}")
        scheme = ShingleScheme(n_words, Fraction(threshold))
        result = jaccard._compare_candidates(
            candidates, scheme, 1 << 20, every_pair=False
        ).toArrow()
        assert len(result) <= 2 * len(result["doc_id"].unique())
        return sum(input_counts), sum(input_counts) + len(result)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    template = generate_random_text(rng, 60)
    (baseline_texts, baseline_rows), (n_texts, n_rows) = measure_cost(
        2000
    ), measure_cost(8000)
    assert n_texts <= 5 * baseline_texts and n_rows <= min(5 * baseline_rows, 8000)


@pytest.mark.parametrize("links_per_task", [40, 1000])
def test_connected_components_are_independent_of_edge_partitioning(
    spark, links_per_task
):
    rng = random.Random(0)
    edges = [(rng.randrange(-150, 150), rng.randrange(-150, 150)) for _ in range(160)]
    edges_df = create_df(spark, [*edges, (None, 1), (2, 2)], "one bigint, other bigint")
    expected = compute_component_ids(range(-150, 150), edges).items()
    assert_same_rows(
        find_components(edges_df, links_per_task), [x for x in expected if x[0] != x[1]]
    )


def test_count_links_counts_each_edge_once(spark):
    texts = generate_borderline_texts(random.Random(0))
    texts += [None, "", *texts[:40], *[text.upper() for text in texts[:20]]]
    degrees = Counter(
        node for edge in find_similar_pairs(texts, 5, "0.8") for node in edge
    )
    docs = create_df(spark, [*enumerate(texts), (None, texts[0])], DOCS_SCHEMA)
    actual = cluster_similar_documents(docs, count_links=True, block_bytes=20_000)
    expected = [(n, degrees[n]) for n in [*range(len(texts)), None]]
    assert_same_rows(actual.select("doc_id", "n_links"), expected)


@pytest.mark.parametrize(("n_words", "threshold"), [(3, "0.9"), (1, "0.5")])
def test_allocated_probes_cover_all_similar_pairs(spark, n_words, threshold):
    texts = generate_borderline_texts(random.Random(0))
    candidates = create_df(spark, enumerate(texts), "member bigint, text string")
    entries = jaccard._build_shared_index_entries(
        candidates, ShingleScheme(n_words, Fraction(threshold))
    )
    probes = jaccard._allocate_probes(entries).withColumnRenamed("member", "reader")
    matches = probes.join(entries, ["key", "is_deletion"]).select(
        "reader", "member", "is_deletion"
    )
    matches = collect_rows(matches.distinct())
    assert find_similar_pairs(texts, n_words, threshold) <= {
        (min(a, b), max(a, b)) for a, b, _ in matches
    }
    assert {is_deletion for _, _, is_deletion in matches} == {True, False}


def test_sample_data_matches_reference_sql(spark, sample_dir):
    actual = queries.similar_documents(spark, sample_dir).toArrow()
    assert_same_table(actual, run_sql(SIMILAR_DOCUMENTS_SQL, sample_dir))


def test_clusters_edge_case_rows(spark):
    long_text = " ".join(map(str, range(150_000)))
    cases = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \n", 0, 3),
        (4, "Two\x0bWords", 1, 4),
        (5, "two words ", 1, 4),
        (5, "two words ", 1, 4),
        (None, "two words", 1, None),
        (6, "É", 1, 6),
        (7, "é", 1, 7),
        (8, "a b c d e f g h i j k", 9, -9),
        (-9, "a b c d e f g h i j k l", 10, -9),
        (10, long_text, 149_998, 6),
        (11, f"{long_text} more", 149_999, 6),
        (11, "É", 1, 6),
    ]
    docs = with_conflicting_columns(
        create_df(spark, [case[:2] for case in cases], DOCS_SCHEMA)
    )
    actual = cluster_similar_documents(docs, n_words=3, threshold=0.9)
    assert_same_rows(
        actual,
        [(doc_id, size, component_id) for doc_id, _, size, component_id in cases],
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    kept_rows = [
        (1, "a b"),
        (3, "c"),
        (4, None),
        (5, None),
        (None, "a b"),
        (None, "a b"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, [*kept_rows, (2, "A B"), (1, "a b"), (3, "d")], DOCS_SCHEMA)
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_same_rows(result, [(*row, *CONFLICTING_COLUMN_NAMES) for row in kept_rows])


def test_word_hashes_do_not_collide_across_word_lengths():
    words = [
        "x" * a + char + "x" * b for a, char, b in product(range(20), "y\0", range(20))
    ]
    hashes = hash_words(
        find_words(
            pa.array([" ".join(words), None, words[-1]]), make_normalization_table("")
        )
    )
    assert len(set(hashes)) == len(words) and hashes[-1] == hashes[-2]

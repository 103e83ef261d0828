"""Brute-force Python checks for queries whose expected results cannot be expressed in SQL.

Each ``check_<query>`` validates the query result against the input tables in ``data_dir``.
"""

from __future__ import annotations

import math
import random
import re
import struct
from collections import Counter, defaultdict
from collections.abc import Iterable
from decimal import Decimal

import numpy as np
import pyarrow as pa

from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.tables import read_rows


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\r\f]+", text or "")


def parse_book_name(file_name: str) -> str | None:
    parts = file_name.rstrip(".").split(".")
    return ".".join(parts[:-2]) if len(parts) >= 3 else None


def format_double(number: float) -> str:
    if not math.isfinite(number):
        return {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}[repr(number)]
    if number == 0 or 1e-3 <= abs(number) < 1e7:
        return repr(number)
    digits, exponent = f"{Decimal(repr(number)).normalize():E}".split("E")
    return f"{digits}{'' if '.' in digits else '.0'}E{int(exponent)}"


def build_inverted_index(texts: Iterable[tuple[str, str | None]]) -> dict[str, Counter]:
    """Map each word in the ``(file_name, text)`` pairs to its term frequency per book."""
    index = defaultdict(Counter)
    for file_name, text in texts:
        if (book := parse_book_name(file_name)) is not None:
            for word in split_words(text):
                index[word][book] += 1
    return dict(index)


def postings_text(postings: Counter) -> str:
    return "".join(f"{book}:{postings[book]}; " for book in sorted(postings))


def build_corpus_index(data_dir: str) -> dict[str, Counter]:
    return build_inverted_index(
        (row["file_name"], row["text"]) for row in read_rows(data_dir, "corpus_lines")
    )


def read_corpus_words(data_dir: str) -> list[list[str]]:
    return [split_words(row["text"]) for row in read_rows(data_dir, "corpus_lines")]


def read_folder_lines(data_dir: str) -> list[tuple[str, str]]:
    return [
        (file["file_name"], line.decode("utf-8", "replace"))
        for file in read_rows(data_dir, "raw_files")
        if file["file_name"][0] not in "_."
        for line in file["file_bytes"].removeprefix(b"\xef\xbb\xbf").splitlines()
    ]


def read_exportable_cells(
    data_dir: str, qualifier_filter: str | None = None
) -> list[tuple[str, str, float]]:
    """Return ``(word, qualifier, number)`` for each exportable cell, sorted by key."""
    latest_values = {
        (cell["row_key"], cell["qualifier"]): cell["cell_value"]
        for cell in sorted(
            read_rows(data_dir, "store_cells"), key=lambda cell: cell["written_at"]
        )
        if cell["family"] == "Content" and qualifier_filter in (None, cell["qualifier"])
    }
    return [
        (key.decode("utf-8", "replace"), qualifier, struct.unpack(">d", value)[0])
        for (key, qualifier), value in sorted(latest_values.items())
        if len(value) == 8 and not re.search(rb"[\t\n\r]", key)
    ]


def compute_unit_vectors(data_dir: str) -> tuple[list[str], np.ndarray]:
    """Return the sorted book names and their L2-normalized TF-IDF vectors.

    Only words that occur in at least 10% of the books are used as features.
    """
    index = build_corpus_index(data_dir)
    books = sorted({book for postings in index.values() for book in postings})
    features = [
        postings for postings in index.values() if 10 * len(postings) >= len(books)
    ]
    weights = np.array(
        [
            [
                postings[book] * math.log(len(books) / len(postings))
                for postings in features
            ]
            for book in books
        ]
    ).reshape(len(books), len(features))
    norms = np.linalg.norm(weights, axis=1, keepdims=True)
    return books, weights / np.where(norms > 0, norms, 1)


def check_scan_text_folder(result: pa.Table, data_dir: str) -> None:
    assert_same_rows(result, read_folder_lines(data_dir))


def check_index_text_folder(result: pa.Table, data_dir: str) -> None:
    index = build_inverted_index(read_folder_lines(data_dir))
    expected = [
        (word, postings_text(tf), tf.total() / len(tf)) for word, tf in index.items()
    ]
    assert_same_rows(result, expected)


def check_stream_text_folder(result: pa.Table, data_dir: str) -> None:
    index = build_inverted_index(read_folder_lines(data_dir))
    assert_same_rows(
        result, [(word, postings_text(postings)) for word, postings in index.items()]
    )


def check_write_sharded_index(result: pa.Table, data_dir: str) -> None:
    index = build_corpus_index(data_dir)
    expected = [(word, postings_text(postings)) for word, postings in index.items()]
    assert_same_rows(result.select(["word", "postings_text"]), expected)
    line_numbers = defaultdict(list)
    for _, _, shard, line_no in sorted(collect_rows(result)):
        line_numbers[shard].append(line_no)
    assert set(line_numbers) <= set(range(8))
    for numbers in line_numbers.values():
        assert numbers == list(range(1, len(numbers) + 1))
        assert len(index) < 1000 or len(numbers) <= len(index) / 4


def check_cells_scan_family(result: pa.Table, data_dir: str) -> None:
    assert_same_rows(result, read_exportable_cells(data_dir))


def check_cells_scan_column(result: pa.Table, data_dir: str) -> None:
    cells = read_exportable_cells(data_dir, "average num")
    assert_same_rows(result, [(word, number) for word, _, number in cells])


def check_export_tsv(result: pa.Table, data_dir: str) -> None:
    averages = [
        row for row in read_rows(data_dir, "stored_averages") if "\t" not in row["word"]
    ]
    assert_same_rows(
        result, [(row["word"], format_double(row["avg_count"])) for row in averages]
    )


def check_export_table_to_text(result: pa.Table, data_dir: str) -> None:
    cells = read_exportable_cells(data_dir)
    assert_same_rows(
        result, [(word, format_double(number)) for word, _, number in cells]
    )


def check_export_column_single_file(result: pa.Table, data_dir: str) -> None:
    cells = enumerate(read_exportable_cells(data_dir, "average num"), start=1)
    assert_same_rows(
        result, [(n, word, format_double(number)) for n, (word, _, number) in cells]
    )


def check_rank_words_by_links(result: pa.Table, data_dir: str) -> None:
    assert_same_rows(result, compute_pagerank(read_corpus_words(data_dir), 20).items())


def compute_pagerank(lines: list[list[str]], iterations: int) -> dict[str, float]:
    nodes = {
        word: n for n, word in enumerate({word for line in lines for word in line})
    }
    if not nodes:
        return {}
    edges = [(nodes[a], nodes[b]) for line in lines for a, b in zip(line, line[1:])]
    sources, targets = np.array(edges, dtype=int).reshape(-1, 2).T
    out_degree = np.bincount(sources, minlength=len(nodes))
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        contributions = np.bincount(
            targets, scores[sources] / out_degree[sources], len(nodes)
        )
        scores = 0.15 / len(nodes) + 0.85 * (
            contributions + scores[out_degree == 0].sum() / len(nodes)
        )
    return dict(zip(nodes, scores.tolist()))


def check_approx_word_averages(result: pa.Table, data_dir: str) -> None:
    index = build_corpus_index(data_dir)
    totals = [(word, postings.total()) for word, postings in index.items()]
    assert_same_rows(result.select(["word", "total"]), totals)
    for word, total, n_books, average in collect_rows(result):
        assert 1 <= n_books <= total and average == total / n_books
        assert abs(n_books - len(index[word])) <= max(0.1 * len(index[word]), 2)


def check_approx_vocabulary_sizes(result: pa.Table, data_dir: str) -> None:
    vocabularies = defaultdict(set)
    for row in read_rows(data_dir, "corpus_lines"):
        vocabularies[row["batch_no"]].update(split_words(row["text"]))
    assert sorted(result["batch_no"].to_pylist()) == sorted(vocabularies)
    for last_batch, *estimates in collect_rows(result):
        for first_batch, estimate in zip(
            [last_batch, last_batch - 3, -math.inf], estimates, strict=True
        ):
            window = [
                words
                for batch, words in vocabularies.items()
                if first_batch <= batch <= last_batch
            ]
            exact_size = len(set().union(*window))
            assert abs(estimate - exact_size) <= (
                max(0.05 * exact_size, 2) if exact_size else 0
            )


def check_approx_frequent_words(result: pa.Table, data_dir: str) -> None:
    totals = Counter(word for line in read_corpus_words(data_dir) for word in line)
    corpus_size = totals.total()
    reported_words = result["word"].to_pylist()
    assert len(set(reported_words)) == len(reported_words)
    assert {
        word for word, total in totals.items() if total >= 0.001 * corpus_size
    } <= set(reported_words)
    for word, estimate, n_tokens in collect_rows(result):
        assert n_tokens == corpus_size and totals[word] >= 0.0005 * corpus_size
        assert abs(estimate - totals[word]) <= 0.0005 * corpus_size


def check_approx_average_quantiles(result: pa.Table, data_dir: str) -> None:
    values = np.array(
        [row["avg_count"] for row in read_rows(data_dir, "stored_averages")]
    )
    rows = sorted(collect_rows(result))
    assert [row[0] for row in rows] == [250, 500, 750, 900, 950, 990, 999]
    assert {row[2] for row in rows} == {len(values)}
    if not len(values):
        assert {row[1] for row in rows} == {None}
        return
    assert [row[1] for row in rows] == sorted(row[1] for row in rows)
    for permille, estimate, n in rows:
        assert estimate in values
        assert (values < estimate).sum() <= (permille / 1000 + 0.0005) * n + 1
        assert (values <= estimate).sum() >= (permille / 1000 - 0.0005) * n - 1


def check_approx_book_candidates(result: pa.Table, data_dir: str) -> None:
    index = build_corpus_index(data_dir)
    books = {book for postings in index.values() for book in postings}
    searches = {
        row["search_id"]: split_words(row["terms"])
        for row in read_rows(data_dir, "saved_searches")
    }
    all_pairs = {
        (search, book) for search, terms in searches.items() if terms for book in books
    }
    true_matches = {
        (search, book)
        for search, book in all_pairs
        if all(book in index.get(word, ()) for word in searches[search])
    }
    candidates = set(collect_rows(result))
    assert len(candidates) == len(result) and true_matches <= candidates <= all_pairs
    assert len(candidates - true_matches) <= max(
        0.02 * len(all_pairs - true_matches), 10
    )


def check_cluster_books(result: pa.Table, data_dir: str) -> None:
    books, vectors = compute_unit_vectors(data_dir)
    result = result.sort_by("book")
    assert result["book"].to_pylist() == books
    if not books:
        return
    labels, assignments = np.unique(result["cluster"].to_numpy(), return_inverse=True)
    assert set(labels) <= set(range(8))
    centroids = [vectors[assignments == n].mean(axis=0) for n in range(len(labels))]
    distances = np.stack(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )
    assigned_distances = distances[np.arange(len(books)), assignments]
    np.testing.assert_allclose(
        result["distance"].to_numpy(), assigned_distances, atol=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95


def check_latent_semantic_index(result: pa.Table, data_dir: str) -> None:
    books, vectors = compute_unit_vectors(data_dir)
    singular_values = (
        np.linalg.svd(vectors, compute_uv=False)[:8] if vectors.size else np.empty(0)
    )
    singular_values = singular_values[singular_values > 1e-9]
    result = result.sort_by([("book", "ascending"), ("dimension", "ascending")])
    expected_keys = [
        (book, n + 1) for book in books for n in range(len(singular_values))
    ]
    assert collect_rows(result.select(["book", "dimension"])) == expected_keys
    if not expected_keys:
        return
    np.testing.assert_allclose(
        result["singular_value"], np.tile(singular_values, len(books)), rtol=1e-3
    )
    left_vectors = (
        result["coordinate"].to_numpy().reshape(len(books), -1) / singular_values
    )
    np.testing.assert_allclose(
        left_vectors.T @ left_vectors, np.eye(len(singular_values)), atol=0.01
    )
    residuals = vectors @ (vectors.T @ left_vectors) / singular_values**2 - left_vectors
    assert np.linalg.norm(residuals, axis=0).max() < 0.01


def check_book_topics(result: pa.Table, data_dir: str) -> None:
    """Check the result shape and topic quality.

    Most books must have a dominant topic and use its top words more often than the corpus average.
    """
    index = build_corpus_index(data_dir)
    book_lengths = Counter()
    for postings in index.values():
        book_lengths.update(postings)
    assert_same_rows(
        result.select(["book", "topic"]),
        [(b, n) for b in book_lengths for n in range(8)],
    )
    share_totals, dominant_topics = Counter(), {}
    for book, _, share, top_words in collect_rows(result.sort_by("share")):
        assert share >= 0 and len(index.keys() & split_words(top_words)) == min(
            10, len(index)
        )
        share_totals[book] += share
        dominant_topics[book] = share, split_words(top_words)
    np.testing.assert_allclose(list(share_totals.values()), 1)

    def fits_dominant_topic(book: str) -> bool:
        share, words = dominant_topics[book]
        book_freq = sum(index[word][book] for word in words) / book_lengths[book]
        return (
            share > 0.25
            and book_freq
            > sum(index[word].total() for word in words) / book_lengths.total()
        )

    assert sum(map(fits_dominant_topic, book_lengths)) >= 0.75 * len(book_lengths)


def check_split_unsegmented_text(result: pa.Table, data_dir: str) -> None:
    rows = read_rows(data_dir, "corpus_lines")
    lines = {(row["file_id"], row["line_no"]): split_words(row["text"]) for row in rows}
    lexicon = Counter(
        word for line in lines.values() for word in line if len(word) <= 12
    )
    total = lexicon.total()
    long_tokens = {
        (*key, pos): word
        for key, line in lines.items()
        for pos, word in enumerate(line)
        if len(word) > 12
    }

    def log_prob(segment: str) -> float:
        is_valid = len(segment) == 1 or segment in lexicon
        return math.log((lexicon[segment] + 1) / (total + 1)) if is_valid else -math.inf

    assert_same_rows(result.select(["file_id", "line_no", "pos"]), long_tokens)
    for *key, split_text, score in collect_rows(result):
        token, best_scores = long_tokens[tuple(key)], [0.0]
        for end in range(1, len(token) + 1):
            starts = range(max(end - 12, 0), end)
            best_scores.append(
                max(best_scores[start] + log_prob(token[start:end]) for start in starts)
            )
        assert split_text.replace(" ", "") == token
        np.testing.assert_allclose(
            [score, sum(map(log_prob, split_text.split(" ")))], best_scores[-1]
        )


def check_related_words(result: pa.Table, data_dir: str) -> None:
    """Check the result shape and that nearest neighbours share more context than random pairs."""
    contexts = defaultdict(set)
    for line in read_corpus_words(data_dir):
        for pos, word in enumerate(line):
            contexts[word].update(line[max(pos - 2, 0) : pos], line[pos + 1 : pos + 3])
    vocabulary = {word for word, context in contexts.items() if context}
    rankings = defaultdict(list)
    for word, rank, related_word, similarity in sorted(collect_rows(result)):
        assert (
            related_word != word
            and related_word in vocabulary
            and -1 <= similarity <= 1
        )
        rankings[word].append((rank, similarity))
    assert rankings.keys() == (vocabulary if len(vocabulary) > 1 else set())
    for entries in rankings.values():
        ranks, similarities = zip(*entries)
        assert list(ranks) == list(range(1, min(5, len(vocabulary) - 1) + 1))
        assert list(similarities) == sorted(similarities, reverse=True)

    def jaccard_similarity(word: str, other: str) -> float:
        return len(contexts[word] & contexts[other]) / len(
            contexts[word] | contexts[other]
        )

    if len(vocabulary) > 1000:
        words, nearest = zip(
            *[(row[0], row[2]) for row in collect_rows(result) if row[1] == 1]
        )
        shuffled = random.Random(0).sample(nearest, len(words))
        random_baseline = np.mean(list(map(jaccard_similarity, words, shuffled)))
        assert (
            np.mean(list(map(jaccard_similarity, words, nearest))) > 2 * random_baseline
        )
        assert len(set(result["related_word"].to_pylist())) > 0.8 * len(words)

"""Scalability tests: shuffle and write volume grow at most linearly, and task size is bounded.

All books and words are synthetic test data.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.frames import COUNTS_SCHEMA, LINES_SCHEMA, final_plan, create_df
from tests.support.tables import at
from tests.test_streaming import CrashReplayFeed, delete_last_commits, line
from wordloom.errors import RejectedInputError
from wordloom.jobs import build, intake, maintenance, refresh, typed_indexes
from wordloom.models import attribution
from wordloom.operators import graphs, phrases, positions, postings, search, similarity
from wordloom.plans import dot_products, joins, partitions
from wordloom.session import temporary_setting
from wordloom.sources import index_files
from wordloom.sources.datasets import SCHEMAS
from wordloom.streaming import corpus, folder, running, sinks

pytestmark = pytest.mark.usefixtures("like_a_cluster")

NUMBERED_LINES_SCHEMA = "file_id bigint, line_no bigint, text string"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def record_calls(monkeypatch, target, name: str, capture=lambda *args: args) -> list:
    """Spy on ``target.<name>`` and return a list that collects ``capture(*args)`` for each call."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(capture(*args))
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


def count_snapshots(warehouse, table_name: str) -> int:
    return len(list(Path(warehouse.keyed_table(table_name).folder).glob("snapshots/*")))


def get_max_partition_mb(spark) -> float:
    """Return the current maximum size of a file scan partition, in MiB."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() / 2**20


@pytest.mark.parametrize("max_common", [2, 100])
def test_skew_join_matches_common_and_rare_words(spark, max_common):
    words = [*"aaaabbbccd", *["long" * 30] * 5]
    words_df = create_df(
        spark, [(word,) for word in [*words, "unknown", None]], "word string"
    )
    summary = create_df(spark, Counter(words).items(), "word string, n bigint")
    expected = [(word, words.count(word) or None) for word in [*words, "unknown", None]]
    assert_same_rows(
        joins.join_skewed_words(words_df, summary, "word", "n", max_common), expected
    )


@pytest.mark.parametrize("windows_per_task", [100, 100_000])
def test_frequent_phrases_shuffle_windows_once_for_all_lengths(spark, windows_per_task):
    rng = random.Random(0)
    occurrences = defaultdict(list)
    words = ["a", "剑", "c\u00a0d", "e"]
    texts = [rng.choices(words, [12, 3, 2, 1], k=n % 12) for n in range(200)]
    for n, text in enumerate(texts):
        for start, end in combinations(range(len(text) + 1), 2):
            if 2 <= end - start <= 6:
                occurrences[" ".join(text[start:end]), end - start].append(n % 9)
    rows = [
        ("b0", None),
        *[(f"b{n % 9}", " \t".join(text)) for n, text in enumerate(texts)],
    ]
    lines = create_df(spark, rows, "book string, text string")
    result = phrases.find_frequent_phrases(lines, windows_per_task=windows_per_task)
    counts = [(*key, len(books), len(set(books))) for key, books in occurrences.items()]
    assert_same_rows(result, [(*row, row[2] / row[3]) for row in counts if row[3] >= 5])
    assert len(re.findall(r"\bExchange", final_plan(result))) == 2


def test_vectors_in_small_clique_are_not_replicated_across_tiles(spark, monkeypatch):
    groups = [[f"{group}{n}" for n in range(8)] for group in "abcd"]
    pairs = [pair for group in groups for pair in combinations(group, 2)]
    entries = [(name, "k", 2.0) for group in groups for name in group]
    row_counts = record_calls(
        monkeypatch, dot_products, "_multiply", lambda _, df: df.count()
    )
    products = dot_products.dot_products(
        create_df(spark, pairs, "a string, b string"),
        create_df(spark, entries, "vector string, key string, value double"),
    )
    assert_same_rows(products, [(*pair, 4.0) for pair in pairs])
    assert row_counts == [len(entries)]


def test_vectors_in_short_chain_are_not_replicated_across_tiles(spark, monkeypatch):
    chains = [[f"{chain}{n}" for n in range(5)] for chain in "abcd"]
    pairs = [pair for chain in chains for pair in pairwise(chain)]
    entries = [(name, "k", 2.0) for chain in chains for name in chain]
    row_counts = record_calls(
        monkeypatch, dot_products, "_multiply", lambda _, df: df.count()
    )
    products = dot_products.dot_products(
        create_df(spark, pairs, "a string, b string"),
        create_df(spark, entries, "vector string, key string, value double"),
    )
    assert_same_rows(products, [(*pair, 4.0) for pair in pairs])
    assert row_counts == [len(entries)]


def test_vectors_are_shuffled_once_for_aggregation_and_once_for_tiling(spark):
    products = dot_products.dot_products(
        create_df(spark, [("u", "v")], "a string, b string"),
        create_df(
            spark,
            [("u", 1, 2.0), ("v", 1, 3.0)],
            "vector string, key bigint, value double",
        ),
    )
    plan = final_plan(products)
    assert "collect_list" in plan
    assert not re.search(r"Exchange hashpartitioning\(part#\d+L?, _hash", plan)
    assert (
        len(
            re.findall(r"Exchange hashpartitioning\(tile_a#\d+L, tile_b#\d+L, \d", plan)
        )
        == 2
    )
    assert collect_rows(products) == [("u", "v", 6.0)]


def test_similar_books_joins_only_id_encoded_heads_to_tails(spark, monkeypatch):
    names = [(f"name{n // 2}", f"b{n}", 50) for n in range(6)]
    fillers = [(f"filler{k}", f"b{n}", 1) for n in range(5) for k in range(20)]
    join_inputs = record_calls(monkeypatch, similarity, "attach", lambda df, *_: df)
    pairs = similarity.similar_books(create_df(spark, names + fillers, COUNTS_SCHEMA))
    assert_same_rows(
        pairs.drop("similarity"), [("b0", "b1"), ("b2", "b3"), ("b4", "b5")]
    )
    assert [(df.count(), "word" in df.columns) for df in join_inputs] == [
        (len(names), False)
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_unused_high_frequency_words_are_pruned_before_join(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    names = [(f"name{n // 2}", f"b{n}", 2) for n in range(6)]
    fillers = [(f"filler{k}", f"b{n}", 1) for n in range(5) for k in range(20)]
    row_counts = record_calls(
        monkeypatch, similarity, "attach", lambda df, *_: df.count()
    )
    pairs = similarity.similar_books(create_df(spark, names + fillers, COUNTS_SCHEMA))
    cosine = 2 * np.log(3) / np.hypot(2 * np.log(3), 20**0.5 * np.log(6 / 5))
    assert_same_rows(
        pairs, [("b0", "b1", 1.0), ("b2", "b3", 1.0), ("b4", "b5", float(cosine))]
    )
    assert row_counts == [len(names)]


@pytest.mark.parametrize("max_widespread", [1, 40, 10_000])
def test_similar_books_is_independent_of_high_frequency_word_limit(
    spark, monkeypatch, max_widespread
):
    monkeypatch.setattr(similarity, "_MAX_WIDESPREAD_WORDS", max_widespread)
    rng = np.random.default_rng(0)
    tf = rng.zipf(1.8, (40, 60)) * (rng.random((40, 60)) < np.linspace(0.1, 0.8, 60))
    rows = [
        (f"w{word}", f"b{book:02}", int(tf[book, word]))
        for book, word in np.argwhere(tf)
    ]
    vectors = tf * np.log(40 / np.maximum((tf > 0).sum(axis=0), 1))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = np.triu(vectors @ vectors.T, 1)
    expected = [
        (f"b{a:02}", f"b{b:02}", cosines[a, b]) for a, b in np.argwhere(cosines >= 0.2)
    ]
    rows += [
        (None, "b00", 9),
        (None, "b01", 9),
        ("stray", None, 9),
        ("uncounted", "b02", None),
    ]
    assert_same_rows(
        similarity.similar_books(create_df(spark, rows, COUNTS_SCHEMA)), expected
    )


def test_similar_books_parallelism_scales_with_weight_count(spark, monkeypatch):
    conf_key = "spark.sql.files.minPartitionNum"
    monkeypatch.setattr(similarity, "_WEIGHTS_PER_TASK", 2)
    n_files = record_calls(
        monkeypatch, similarity, "_tails", lambda df: len(df.inputFiles())
    )
    n_tasks = record_calls(
        monkeypatch, similarity, "materialize", lambda _: spark.conf.get(conf_key)
    )
    rows = [(f"name{n // 2}", f"b{n}", 1) for n in range(40)]
    assert similarity.similar_books(create_df(spark, rows, COUNTS_SCHEMA)).count() == 20
    assert n_files[0] >= 20 and n_tasks[-1] == "20" and spark.conf.get(conf_key) is None


def test_similar_books_handles_nulls_duplicates_and_empty_input(spark):
    rows = [("w", "a", 1), ("w", "a", 1), ("w", "b", 3), ("w", None, 1), (None, "b", 9)]
    rows += [("v", "b", None), *[(f"own{n}", f"c{n}", 1) for n in range(8)]]
    assert_same_rows(
        similarity.similar_books(create_df(spark, rows, COUNTS_SCHEMA)),
        [("a", "b", 0.5**0.5)],
    )
    assert similarity.similar_books(create_df(spark, [], COUNTS_SCHEMA)).isEmpty()


def test_large_refresh_does_not_rewrite_stored_counts(spark, warehouse):
    lines = create_df(spark, [("a.x.y", "w gone"), ("b.x.y", "w")], LINES_SCHEMA)
    refresh.store_file_counts(warehouse, lines, "counts", "t")
    changes = create_df(
        spark, [(1, "a.x.y", "write", "w w", at(1))], SCHEMAS["file_changes"]
    )
    refresh.refresh_files(warehouse, changes, "counts", "t")
    assert_same_rows(warehouse.read("t"), [("w", 3, 2, 1.5)])
    assert count_snapshots(warehouse, "counts") == 1


def test_inserted_rows_can_be_updated_deleted_and_reinserted(spark, warehouse):
    def make_df(**values):
        return create_df(spark, values.items(), "word string, n bigint")

    table = warehouse.keyed_table("t")
    table.replace(make_df(a=1), n_buckets=2)
    table.insert(make_df(b=1, c=1, d=1))
    table.upsert(make_df(a=0, b=2, c=0), delete_if=col("n") == 0)
    table.insert(make_df(a=3, c=3))
    assert_same_rows(table.read(), [("a", 3), ("b", 2), ("c", 3), ("d", 1)])
    with pytest.raises(RejectedInputError):
        table.insert(create_df(spark, [(None, 1)], "word string, n bigint"))


def test_positional_index_shuffles_text_once(spark, monkeypatch):
    input_columns = record_calls(
        monkeypatch, positions, "running_totals", lambda df, *_: df.columns
    )
    plans = record_calls(monkeypatch, positions, "materialize", final_plan)
    lines = create_df(
        spark,
        [(1, 1, "x a"), (1, 2, "b"), (1, 2, "b"), (1, 9, "a")],
        NUMBERED_LINES_SCHEMA,
    )
    index = positions.build_positional_index(lines, piece_size=64)
    searches = create_df(spark, [(7, "a b", None)], SCHEMAS["saved_searches"])
    assert_same_rows(
        search.find_proximity_matches(index, searches), [(7, 1, 1, 2), (7, 1, 2, 3)]
    )
    assert "text" not in input_columns[0] and plans[0].count("REPARTITION_BY_COL") == 1
    assert not re.search(r"Exchange hashpartitioning\(.* (text|word)#", plans[0])


def test_positional_index_computes_one_running_total_per_line_range(spark, monkeypatch):
    row_counts = record_calls(
        monkeypatch, positions, "running_totals", lambda df, *_: df.count()
    )
    rows = [(1, None, "w"), (1, -5000, "v w"), (1, 10**15, "w"), (1, 5000, None)]
    lines = create_df(
        spark, rows + [(1, n, "w") for n in range(10)], NUMBERED_LINES_SCHEMA
    )
    expected = [("v", 1, 1, "1"), ("w", 1, 13, ",".join(map(str, [0, *range(2, 14)])))]
    assert collect_rows(positions.build_positional_index(lines)) == expected
    assert row_counts == [5]


def test_streaming_counts_use_no_state_store_and_are_idempotent_on_replay(warehouse):
    feed = CrashReplayFeed(
        warehouse, "corpus_lines", lambda s: corpus.maintain_index(warehouse, s, "t")
    )
    feed.deliver(line(1, 1, "w"))
    feed.deliver(line(1, 2, "w v"))
    feed.deliver(line(2, 1, "w"))
    assert_same_rows(
        warehouse.read("t"), [("w", "b1", 2), ("v", "b1", 1), ("w", "b2", 1)]
    )
    assert not list(Path(warehouse.root).glob("progress/*/state/*"))


def test_streaming_read_limits_partition_size(spark, warehouse):
    sizes = []

    def record_size(batch_df, _):
        sizes.append(get_max_partition_mb(batch_df.sparkSession))

    feed = CrashReplayFeed(
        warehouse,
        "corpus_lines",
        lambda s: [sinks.batch_sink(warehouse, s, "t", record_size)],
    )
    feed.deliver(line(1, 1, "w"))
    assert sizes == [12] and spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None


def test_pagerank_shuffles_edges_between_common_words_once(spark, monkeypatch):
    plans = record_calls(monkeypatch, graphs, "cached", final_plan)
    ranks = graphs.link_ranks(
        create_df(spark, [("a.x.y", "v w v")], LINES_SCHEMA), iterations=1
    )
    assert_same_rows(ranks, [("v", 0.5), ("w", 0.5)])
    assert plans[0].count("Exchange hashpartitioning") == 1


def test_books_per_word_table_is_appended_without_rewrite(warehouse):
    feed = CrashReplayFeed(
        warehouse, "corpus_lines", lambda s: corpus.maintain_averages(warehouse, s, "t")
    )
    feed.deliver(line(1, 1, "w"))
    feed.deliver(line(1, 2, "w v"))
    assert_same_rows(warehouse.read("t_books"), [("b1", "w", 0), ("b1", "v", 1)])
    assert count_snapshots(warehouse, "t_books") == 1


def test_table_write_parallelism_scales_with_input_size(spark, warehouse, tmp_path):
    random_df = spark.range(5_000_000, numPartitions=1).select(
        xxhash64("id").alias("word")
    )
    partitions.write_parquet(random_df, str(tmp_path / "noise"))
    partition_sizes = (
        spark.read.parquet(str(tmp_path / "noise"))
        .groupBy(spark_partition_id())
        .count()
    )
    with temporary_setting(spark, "spark.sql.files.minPartitionNum", "1"):
        warehouse.keyed_table("t").replace(partition_sizes.toDF("word", "n_rows"))
    assert max(n_rows for _, n_rows in collect_rows(warehouse.read("t"))) < 2_500_000


def test_limit_task_size_respects_explicit_session_config(spark, configure):
    configure({MAX_PARTITION_BYTES_KEY: "64m"})
    with partitions.limit_task_size(spark.range(1)):
        assert get_max_partition_mb(spark) == 64


def test_postings_are_numbered_across_batches_and_ranges_in_one_shuffle(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    sizes = {"a": 1, "b": 300, "c": 7, "d": 14, "e": 2}
    expected = [
        (word, n, f"{n:03}", n + 1) for word, size in sizes.items() for n in range(size)
    ]
    counts = create_df(
        spark, [(word, book, tf) for word, _, book, tf in expected[::-1]], COUNTS_SCHEMA
    )
    numbered = postings.number_postings(counts)
    assert_same_rows(numbered, expected)
    assert "REPARTITION" not in final_plan(numbered)


def test_numbered_postings_are_scanned_once_and_not_reshuffled(spark):
    counts = create_df(spark, [("w", f"{n:03}", 1) for n in range(100)], COUNTS_SCHEMA)
    plan = final_plan(postings.number_postings(counts))
    assert plan.count("FileScan") == 1 and not re.search(r"\bExchange", plan)


@pytest.mark.parametrize("word", ["CAST(X'77FF' AS STRING)", "''"])
def test_invalid_utf8_and_empty_words_are_numbered_across_range_partitions(spark, word):
    # The invalid UTF-8 is intentional test data.
    counts = spark.range(100).selectExpr(
        f"IF(id < 90, {word}, 'z') word", "id book", "1 tf"
    )
    numbered = postings.number_postings(counts).select("book", "pos")
    assert_same_rows(numbered, [(n, n % 90) for n in range(100)])


def test_document_index_handles_null_ids_duplicate_ids_and_empty_text(spark, warehouse):
    def index_documents(rows):
        documents = create_df(spark, rows, "doc_id bigint, text string")
        typed_indexes.store_document_index(warehouse, documents, "t")
        return warehouse.read("t")

    blank_rows = [(90, None), (91, ""), (92, " \t")]
    rows = [
        (None, "w v"),
        (None, "w"),
        (0, "w"),
        *blank_rows,
        *[(n, "w") for n in range(50)],
    ]
    expected = [("v", 0, None, 1), ("w", 0, None, 2), ("w", 1, 0, 2)]
    assert_same_rows(
        index_documents(rows), expected + [("w", n + 1, n, 1) for n in range(1, 50)]
    )
    assert index_documents(blank_rows).isEmpty() and index_documents([]).isEmpty()


def test_sorting_posting_blocks_needs_no_extra_shuffle(spark):
    counts = create_df(spark, [("w", book, 1) for book in "cab"], COUNTS_SCHEMA)
    blocks = postings.build_posting_blocks(counts, 2).orderBy("word", "block_no")
    assert [row[-1] for row in collect_rows(blocks)] == ["a:1; b:1; ", "c:1; "]
    assert (
        len(
            re.findall(
                r"Exchange \w+\(word.*(block_no|_groupingexp)", final_plan(blocks)
            )
        )
        == 1
    )


def test_books_are_scored_in_batches_without_object_hash_aggregate(spark):
    rows = [(f"w{author}", f"{author}{n}", n + 1) for author in "abc" for n in range(3)]
    counts = create_df(spark, rows, COUNTS_SCHEMA)
    predictions = attribution.attribute_books(
        attribution.train_author_model(counts), counts, 2, 4
    )
    expected = [
        (book, book[0], float(np.log(1 / 3) + tf * np.log(7 / 9)))
        for _, book, tf in rows
    ]
    assert_same_rows(predictions, expected)
    assert "ObjectHashAggregate" not in final_plan(predictions)


def test_books_per_day_table_is_appended_without_rewrite(warehouse):
    feed = CrashReplayFeed(
        warehouse,
        "corpus_lines",
        lambda s: corpus.maintain_daily_top_words(warehouse, s, "t"),
    )
    feed.deliver(line(1, 1, "w"), line(1, 2, "w", 900))
    assert (
        warehouse.read("t_all_books").count() == 2
        and count_snapshots(warehouse, "t_all_books") == 1
    )


def test_shard_lines_are_numbered_without_repartitioning(spark, configure, tmp_path):
    rows = [(f"w{n:03}", "a:1; ") for n in range(200)]
    index = create_df(spark, rows, "word string, postings_text string")
    index_files.write_shards(index, str(tmp_path / "shards"), 2)
    configure({MAX_PARTITION_BYTES_KEY: "64"})
    lines = index_files.read_shards(spark, str(tmp_path / "shards"))
    line_counts = Counter()
    for _, _, shard, line_no in sorted(collect_rows(lines)):
        line_counts[shard] += 1
        assert line_no == line_counts[shard]
    assert line_counts.total() == len(rows) and "REPARTITION" not in final_plan(lines)


def test_new_books_in_watched_folder_do_not_rewrite_index(spark, warehouse, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    for book in "ab":
        (input_dir / f"{book}.txt.seg").write_text("w")
        running.run_available_now(
            spark, folder.index_new_files(warehouse, str(input_dir), "t")
        )
        delete_last_commits(warehouse)
    assert_same_rows(warehouse.read("t"), [("w", "a", 1, 0, 0), ("w", "b", 1, 0, 1)])
    assert count_snapshots(warehouse, "t") == 1


def test_count_corpus_limits_partition_size(spark, warehouse, monkeypatch):
    sizes = record_calls(
        monkeypatch, DataFrameWriter, "parquet", lambda *_: get_max_partition_mb(spark)
    )
    intake.count_corpus(
        warehouse, create_df(spark, [("a.x.y", "w")], LINES_SCHEMA), strict=True
    )
    assert sizes == [12]


def test_chunked_index_write_limits_partition_size(spark, tmp_path, monkeypatch):
    chunks = create_df(
        spark, [("w", 0, "a:1; ")], "word string, piece bigint, postings_text string"
    )
    sizes = record_calls(
        monkeypatch, type(chunks), "collect", lambda *_: get_max_partition_mb(spark)
    )
    index_files.write_index(chunks, str(tmp_path / "index"))
    assert sizes == [12]


def test_build_index_limits_partition_size(spark, warehouse, tmp_path, monkeypatch):
    sizes = record_calls(
        monkeypatch, DataFrameWriter, "save", lambda *_: get_max_partition_mb(spark)
    )
    build.build_index(
        warehouse,
        create_df(spark, [("a.x.y", "w")], LINES_SCHEMA),
        str(tmp_path / "out"),
        "t",
    )
    assert sizes == [12] and spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None


def test_extend_index_limits_partition_size(spark, warehouse, tmp_path, monkeypatch):
    def check_size_limit(_, path):
        return "quarantine" in path or get_max_partition_mb(spark) == 12

    size_checks = record_calls(
        monkeypatch, DataFrameWriter, "parquet", check_size_limit
    )
    old_index = create_df(
        spark, [("f", "w\tb:1; ")], "source_file string, raw_line string"
    )
    lines = create_df(spark, [("a.x.y", "w")], LINES_SCHEMA)
    maintenance.extend_index(warehouse, old_index, lines, str(tmp_path / "new"))
    assert_same_rows(
        index_files.read_index(spark, str(tmp_path / "new")), [("w", "a:1; b:1; ")]
    )
    assert len(size_checks) == 4 and all(size_checks)


def test_extend_index_aggregates_postings_only_after_shuffle(
    spark, warehouse, tmp_path, monkeypatch
):
    plans = record_calls(monkeypatch, maintenance, "materialize", final_plan)
    old_index = create_df(
        spark, [("f", "w\tb:1; a:2; ")] * 2, "source_file string, raw_line string"
    )
    lines = create_df(spark, [("a.x.y", "w")], LINES_SCHEMA)
    maintenance.extend_index(warehouse, old_index, lines, str(tmp_path / "new"))
    assert_same_rows(
        index_files.read_index(spark, str(tmp_path / "new")), [("w", "a:5; b:2; ")]
    )
    post_shuffle, pre_shuffle = plans[0].split("Exchange hashpartitioning")
    assert "HashAggregate" in post_shuffle and "Aggregate" not in pre_shuffle

"""Tests that each corpus pipeline stage processes the output of the previous stage."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    replace_random_words,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.frames import create_arrow_table
from wordloom.llm import recipe
from wordloom.llm.tables import SCHEMAS, read_table
from wordloom.plans.reuse import materialize


def write_tables(data_dir, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = {n: generate_random_text(rng, 150) for n in range(300)}
    # Nonsense words serve as placeholders for insults.
    toxic_texts = {
        n: f"{generate_random_text(rng, 100)} snarfle vexwit" for n in range(300, 360)
    }
    near_duplicates = {
        400 + n: replace_random_words(rng, texts[n // 3], n % 3) for n in range(30)
    }
    edge_cases = {
        500: None,
        501: "",
        502: generate_random_text(rng, 20_000),
        None: "no id",
    }
    all_texts = texts | toxic_texts | near_duplicates | edge_cases
    rows = [
        (n, text, None, rng.choice(["a", "b", None]), None)
        for n, text in all_texts.items()
    ]
    labels = [(n, 1, int(n in toxic_texts)) for n in range(0, 360, 2)]
    data_dir = write_tables(tmp_path, documents=rows + rows[:5], labels=labels)

    docs, ids_by_stage = (
        with_conflicting_columns(read_table(spark, data_dir, "documents")),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        input_docs, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes or name == "byte_bpe"
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))
        )

    assert ids_by_stage["toxicity"] == Counter(
        [*texts, *near_duplicates, *edge_cases, *range(5)]
    )
    assert ids_by_stage["near_duplicates"] == Counter([*texts, *edge_cases])
    assert ids_by_stage["source_mix"].keys() < ids_by_stage["near_duplicates"].keys()
    assert 2 <= max(ids_by_stage["source_mix"].values()) <= 3
    decoded = docs.select(
        "doc_id", recipe.load_tokenizer(spark).decode("ids").cast("string")
    )
    assert_same_rows(
        decoded,
        [(n, all_texts[n] or "") for n in ids_by_stage["source_mix"].elements()],
    )


def test_toxicity_filter_trains_on_all_labels(spark, tmp_path):
    rng = random.Random(0)
    held_out = spark.range(300).toDF("doc_id").filter(recipe.is_held_out())
    toxic_ids = {n for (n,) in collect_rows(held_out) if n < 120}
    # Nonsense words serve as placeholders for insults.
    texts = [
        generate_random_text(rng, 100) + " snarfle vexwit" * (n in toxic_ids)
        for n in range(300)
    ]
    rows = [(n, text, None, None, None) for n, text in enumerate(texts)]
    labels = [(n, 1, int(n in toxic_ids)) for n in range(300)]
    data_dir = write_tables(tmp_path, documents=rows, labels=labels)
    filtered = corpus_pipeline.drop_toxic(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    assert_same_rows(
        filtered.select("doc_id"), [(n,) for n in range(300) if n not in toxic_ids]
    )


def test_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(tmp_path, documents=[], labels=[]))
    assert (
        result.columns == ["doc_id", "source", "n_tokens", "ids"] and result.isEmpty()
    )


def test_end_to_end_run_tokenizes_retained_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = [generate_random_text(rng, 50) for _ in range(20)]
    rows = [(n, text, None, "only", None) for n, text in enumerate(texts * 2)]
    result = corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=rows, labels=[])
    )
    decoded = result.select(
        "doc_id", recipe.load_tokenizer(spark).decode("ids").cast("string")
    )
    assert_same_rows(decoded, enumerate(texts))

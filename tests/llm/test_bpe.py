"""Test that chunked BPE encoding matches unchunked encoding and decodes to the original bytes."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from pathlib import Path

import pytest
import tiktoken
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    with_conflicting_columns,
)
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.frames import create_df
from wordloom.llm import bpe, queries, recipe
from wordloom.llm.bpe import SPLIT_PATTERN
from wordloom.llm.tables import read_table
from wordloom.session import BATCH_BYTES_SETTING

# Synthetic fragments whose pre-token boundaries depend on the adjacent text.
FRAGMENTS = [
    *"'s 're 'll ' r e l s the 12 3 ! ?! 江湖 é é \U0001f600 <|endoftext|> \0".split(
        " "
    ),
    *[" ", "  ", "\n", "\n\n", "\r\n", "\t", "\x1c", "\x85", "\xa0", "　"],
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return recipe.load_tokenizer(spark)


@pytest.fixture(scope="module")
def encode_whole():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], recipe.VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: reference.encode_ordinary(text or "")


@pytest.mark.parametrize(
    ("chunk_chars", "overlap"), [(2, 2), (4, 4), (16, 12), (64, 32)]
)
def test_chunked_encoding_matches_unchunked_encoding(
    spark, tokenizer, encode_whole, chunk_chars, overlap
):
    rng = random.Random(chunk_chars)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(120))) for _ in range(300)]
    texts += [
        None,
        "",
        texts[0],
        "x" * 500,
        f"a b c {' ' * 200}d {'y' * 300} e f g h",
        "ab " * 64,
    ]
    rows = [(i % 7 or None, text) for i, text in enumerate(texts)] * 2
    docs = with_conflicting_columns(create_df(spark, rows, DOCS_SCHEMA)).withColumn(
        "ids", lit("stale")
    )
    encoded_df = tokenizer.encode(docs, chunk_chars=chunk_chars, overlap=overlap)
    expected = [
        (*row, *CONFLICTING_COLUMN_NAMES, encode_whole(row[1]), (row[1] or "").encode())
        for row in rows
    ]
    assert_same_rows(
        encoded_df.withColumn("decoded", tokenizer.decode("ids")), expected
    )


def test_long_pre_token_merges_only_the_chunks_it_spans(spark):
    text = "word " * 190 + "=" * 400 + " word" * 5730
    texts_df = create_df(spark, [(b"key", text)], "key binary, text string")
    chunks = [
        row[2]
        for row in sorted(
            collect_rows(
                bpe._align_chunks(bpe._split_into_chunks(texts_df, 1000, 50), 1000, 50)
            )
        )
    ]
    assert "".join(chunks) == text and len(chunks) == 29
    assert len(chunks[0]) <= 2050 and max(map(len, chunks[1:])) <= 1050


def test_encoding_leaves_session_config_unchanged(spark, sample_dir, configure):
    configure({BATCH_BYTES_SETTING: "1m"})
    spark.conf.unset(BATCH_BYTES_SETTING)
    assert not queries.token_round_trip(spark, sample_dir).isEmpty()
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None


def test_sample_digests_match_reference_encoding(spark, sample_dir, encode_whole):
    def compute_digests(text: str) -> tuple[int, str, str]:
        ids = encode_whole(text)
        contents = [",".join(map(str, ids)), text]
        return len(ids), *[
            hashlib.sha256(content.encode()).hexdigest() for content in contents
        ]

    rows = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [(doc_id, *compute_digests(text)) for doc_id, text in rows]
    assert_same_rows(queries.token_round_trip(spark, sample_dir), expected)


def test_very_long_pre_tokens_round_trip(spark, tokenizer, encode_whole):
    texts = [f"a{' ' * 150_000}b\n", f"a{' ' * 1_100_000}b", "z" * 300_000]
    encoded_df = tokenizer.encode(create_df(spark, enumerate(texts), DOCS_SCHEMA))
    actual = sorted(
        collect_rows(encoded_df.select("doc_id", "ids", tokenizer.decode("ids")))
    )
    assert [decoded.decode() for _, _, decoded in actual] == texts
    assert actual[0][1] == encode_whole(texts[0])


def test_empty_input_null_arrays_and_unknown_ids(spark, tokenizer):
    assert tokenizer.encode(create_df(spark, [], DOCS_SCHEMA)).isEmpty()
    single_row_df = spark.range(1)
    assert collect_rows(
        single_row_df.select(tokenizer.decode(lit(None).cast("array<int>")))
    ) == [(b"",)]
    with pytest.raises(PySparkException):
        single_row_df.select(tokenizer.decode(lit([60_000]))).collect()


def test_custom_batch_size_is_preserved_and_does_not_affect_results(
    spark, configure, encode_whole
):
    configure({BATCH_BYTES_SETTING: "64"})
    tokenizer = recipe.load_tokenizer(spark)
    assert spark.conf.get(BATCH_BYTES_SETTING) == "64"
    texts = [" ".join(FRAGMENTS[:n]) for n in range(len(FRAGMENTS))]
    encoded_df = tokenizer.encode(create_df(spark, enumerate(texts), DOCS_SCHEMA))
    actual_df = encoded_df.select(
        "doc_id", "ids", tokenizer.decode("ids").cast("string").alias("text")
    )
    assert_same_rows(
        actual_df, [(i, encode_whole(text), text) for i, text in enumerate(texts)]
    )

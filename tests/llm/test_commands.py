"""Test that every training-data operator runs from the CLI and that commands can be chained."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.support import replace_random_words, generate_random_text
from tests.support.frames import create_arrow_table
from wordloom import cli
from wordloom.llm.commands import PROGRAM
from wordloom.llm.recipe import VOCABULARY_FILE
from wordloom.llm.tables import SCHEMAS
from wordloom.naming import make_unique_name

DOCS_WITH_SOURCE_SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture
def stored(tmp_path):
    """Provide a function that writes rows to a Parquet file and returns its path."""

    def write_parquet(rows, schema: str) -> Path:
        path = tmp_path / make_unique_name("input")
        pq.write_table(create_arrow_table(rows, schema), path)
        return path

    return write_parquet


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a command, asserts success and returns its output directory."""

    def run_command(*args) -> Path:
        output_dir = tmp_path / make_unique_name("output")
        assert (
            cli.main([*map(str, args), "--save-to", str(output_dir)], spark, PROGRAM)
            == 0
        )
        return output_dir

    return run_command


def values(path: Path, column: str, sort_key: str = "doc_id") -> list:
    return pq.read_table(path).sort_by(sort_key)[column].to_pylist()


def test_deduplicate_mix_encode_and_shuffle_commands(run, stored, tmp_path):
    rng = random.Random(0)
    book_text = generate_random_text(rng, 200)
    web_text = generate_random_text(rng, 200)
    rows = [
        (1, book_text, "books"),
        (2, replace_random_words(rng, book_text, 1), "books"),
        (3, web_text, "web"),
    ]
    deduped_dir = run("drop-near-duplicates", stored(rows, DOCS_WITH_SOURCE_SCHEMA))
    assert values(deduped_dir, "doc_id") == [1, 3]
    mixed_dir = run("mix", deduped_dir, '{"books": 1}')
    encoded_dir = run(
        "encode", mixed_dir, Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    shard_counts_dir = run("shuffle", encoded_dir, tmp_path / "shards", "--shards", 2)
    assert values(shard_counts_dir, "n_rows", "shard") == [1, 1]
    assert values(tmp_path / "shards", "doc_id") == [1, 1]
    assert all(len(ids) >= 200 for ids in values(tmp_path / "shards", "ids"))


def test_fingerprint_toxicity_and_license_commands(run, stored, tmp_path):
    # The license text and the insult are synthetic.
    (tmp_path / "terms").mkdir()
    (tmp_path / "terms" / "Own.txt").write_text("Do as you please.")
    texts = ["do as you please"] * 2 + [f"w{i} grobbish fellow" for i in range(20)]
    texts += [f"w{i} kindly fellow" for i in range(200)]
    is_toxic = ["grobbish" in text for text in texts]
    docs_path = stored(
        [(i, text, None) for i, text in enumerate(texts)], DOCS_WITH_SOURCE_SCHEMA
    )
    labels_path = stored(enumerate(map(int, is_toxic)), "doc_id bigint, toxic int")

    original, duplicate, unrelated, *_ = values(
        run("fingerprint", docs_path), "fingerprint"
    )
    assert original == duplicate != unrelated
    assert values(run("score-toxicity", docs_path, labels_path), "is_toxic") == is_toxic
    scan_dir = run("scan-licenses", docs_path, "--license-folder", tmp_path / "terms")
    assert values(scan_dir, "license")[:3] == ["Own", "Own", None]


def test_format_chats_group_embeddings_and_archive_pages_commands(
    run, stored, tmp_path
):
    # The turns and the page are synthetic.
    turns_path = stored(
        [(1, 1, "assistant", "Hello."), (1, 0, "user", "Hi?")], SCHEMAS["conversations"]
    )
    assert values(run("format-chats", turns_path), "formatted", "conv_id") == [
        "<turn>user<text>Hi?</turn><turn>assistant<text>Hello.</turn>"
    ]
    vectors = [(1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0), (3, [0.0, 1.0], 0)]
    groups_dir = run("group-embeddings", stored(vectors, SCHEMAS["embeddings"]))
    assert values(groups_dir, "component_id", "vec_id") == [1, 1, 3]
    pages_path = stored([(1, "https://example.org/", "<p>Hi</p>")], SCHEMAS["pages"])
    assert (
        len(
            values(
                run("archive-pages", pages_path, tmp_path / "archives"), "path", "path"
            )
        )
        == 1
    )


def test_repair_chats_collapse_loops_and_filter_quality_commands(run, stored):
    # The turns and the texts are synthetic.
    turns_path = stored(
        [(1, 0, "user", "Hi?"), (1, 1, "user", "Hello.")], SCHEMAS["conversations"]
    )
    assert values(run("repair-chats", turns_path), "audit", "conv_id") == ["KR"]
    repetitive_docs_path = stored(
        [(1, "so" + " on and" * 20, None)], DOCS_WITH_SOURCE_SCHEMA
    )
    assert values(run("collapse-loops", repetitive_docs_path), "text") == ["so on and"]
    rng = random.Random(0)
    texts = [
        generate_random_text(rng, 40).replace(" ", " " if i % 2 else "$$$ ")
        for i in range(60)
    ]
    docs_path = stored(
        [(i, text, None) for i, text in enumerate(texts)], DOCS_WITH_SOURCE_SCHEMA
    )
    labels_path = stored([(i, i % 2) for i in range(40)], "doc_id bigint, quality int")
    assert values(run("filter-quality", docs_path, labels_path), "doc_id") == list(
        range(1, 60, 2)
    )


@pytest.mark.parametrize("weights", ["books=1", "[1]", "{}"])
def test_invalid_weights_fail_with_error_message(spark, stored, capsys, weights):
    assert (
        cli.main(
            ["mix", str(stored([], DOCS_WITH_SOURCE_SCHEMA)), weights], spark, PROGRAM
        )
        == 1
    )
    assert "failed" in capsys.readouterr().err

"""The commands of ``python -m wordloom.llm``. Their parameters are its arguments and options.

Tables are given as paths of Parquet files or folders. An output folder must be new.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from wordloom.cli import Program
from wordloom.llm import (
    conversation_repair,
    jaccard,
    licenses,
    mixing,
    page_archives,
    recipe,
)
from wordloom.llm.bpe import Tokenizer
from wordloom.llm.chat import format_conversations
from wordloom.llm.embedding_dedup import find_near_duplicate_vectors
from wordloom.llm.fingerprints import fingerprint_to_hex, with_fingerprint
from wordloom.llm.license_catalog import read_licenses, load_standard_licenses
from wordloom.llm.periodic_runs import with_periodic_runs
from wordloom.llm.quality import QualityThresholds, train_quality_model, with_quality
from wordloom.llm.sharding import write_shuffled_shards
from wordloom.llm.toxicity import train_from_labels, with_toxicity
from wordloom.naming import make_unique_name
from wordloom.sources.warehouse import Warehouse


def shuffle(
    warehouse: Warehouse, table: str, folder: str, shards: int = 16, seed: int = 0
) -> DataFrame:
    """Write a table in random order as equal-sized shards and return the row count per shard."""
    written_df = write_shuffled_shards(
        _read_parquet(warehouse, table), folder, shards, seed=seed
    )
    return written_df.groupBy("shard").agg(count("*").alias("n_rows")).orderBy("shard")


def fingerprint(warehouse: Warehouse, documents: str) -> DataFrame:
    """Compute a fingerprint for each document that is sensitive to edits and reordering."""
    fingerprinted_df = with_fingerprint(_read_parquet(warehouse, documents))
    return fingerprinted_df.select(
        "doc_id", fingerprint_to_hex("fingerprint").alias("fingerprint")
    )


def score_toxicity(warehouse: Warehouse, documents: str, labels: str) -> DataFrame:
    """Score each document for toxicity with a model trained on (doc_id, toxic) labels."""
    docs_df = _read_parquet(warehouse, documents)
    scored_df = with_toxicity(
        docs_df, train_from_labels(docs_df, _read_parquet(warehouse, labels))
    )
    return scored_df.select(
        "doc_id", "score", (col("score") >= recipe.TOXICITY_THRESHOLD).alias("is_toxic")
    )


def mix(
    warehouse: Warehouse,
    documents: str,
    weights: str,
    other_weight: float = 0.0,
    budget_share: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample and downsample documents to match source weights, e.g. {"books": 3, "web": 1}."""
    source_weights = json.loads(weights)
    if not isinstance(source_weights, dict) or not source_weights:
        raise ValueError("weights must be a JSON object of sources and numbers")
    docs_df = _read_parquet(warehouse, documents)
    weighting = mixing.make_named_weighting(source_weights, other_weight)
    return mixing.mix_sources(
        docs_df, weighting, budget_share=budget_share, max_rate=max_rate, seed=seed
    )


def drop_near_duplicates(
    warehouse: Warehouse, documents: str, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate documents by the Jaccard similarity of their shingles, keeping one per cluster."""
    docs_df = _read_parquet(warehouse, documents)
    return jaccard.drop_near_duplicates(
        docs_df, n_words=shingle_words, threshold=threshold
    )


def encode(warehouse: Warehouse, documents: str, vocabulary_file: str) -> DataFrame:
    """Replace each text with its token ids, using a file of byte-level BPE ranks."""
    tokenizer = Tokenizer.from_file(warehouse.spark, vocabulary_file)
    return tokenizer.encode(_read_parquet(warehouse, documents)).drop("text")


def scan_licenses(
    warehouse: Warehouse, documents: str, license_folder: str = ""
) -> DataFrame:
    """Scan documents for standard licences, plus any from a folder of <license>.txt files."""
    catalog_df = load_standard_licenses(warehouse.spark)
    if license_folder:
        catalog_df = catalog_df.union(read_licenses(warehouse.spark, license_folder))
    return licenses.scan_licenses(_read_parquet(warehouse, documents), catalog_df)


def format_chats(warehouse: Warehouse, conversations: str) -> DataFrame:
    """Format (conv_id, turn, role, text) for training, with a loss mask over assistant messages."""
    return format_conversations(_read_parquet(warehouse, conversations))


def group_embeddings(
    warehouse: Warehouse, embeddings: str, threshold: float = 0.93
) -> DataFrame:
    """Cluster near-duplicate (vec_id, embedding, label) rows by cosine similarity."""
    return find_near_duplicate_vectors(_read_parquet(warehouse, embeddings), threshold)


def archive_pages(warehouse: Warehouse, pages: str, folder: str) -> DataFrame:
    """Write (page_id, url, html) to WARC files with deduplicated payloads and return a listing."""
    return page_archives.archive_pages(_read_parquet(warehouse, pages), folder)


def repair_chats(warehouse: Warehouse, conversations: str) -> DataFrame:
    """Repair (conv_id, turn, role, text) with minimum-cost edits so that roles alternate."""
    return conversation_repair.repair_conversations(
        _read_parquet(warehouse, conversations)
    )


def collapse_loops(
    warehouse: Warehouse, documents: str, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Collapse each periodic run of words to a single period and report the runs found."""
    docs_df = _read_parquet(warehouse, documents)
    annotated_df = with_periodic_runs(
        docs_df, min_words=min_words, min_repeats=min_repeats
    )
    return annotated_df.withColumn("text", col("collapsed")).drop("collapsed")


def filter_quality(
    warehouse: Warehouse, documents: str, labels: str, min_probability: float = 0.5
) -> DataFrame:
    """Keep documents that pass the quality rules and a model trained on (doc_id, quality) labels."""
    docs_df = _read_parquet(warehouse, documents)
    quality_col = make_unique_name("verdict")
    model = train_quality_model(docs_df, _read_parquet(warehouse, labels))
    scored_df = with_quality(
        docs_df,
        model,
        "text",
        quality_col,
        QualityThresholds(min_probability=min_probability),
    )
    return scored_df.filter(col(quality_col)["kept"]).drop(quality_col)


def _read_parquet(warehouse: Warehouse, path: str) -> DataFrame:
    return warehouse.spark.read.parquet(path)


ALL_COMMANDS = (
    shuffle,
    fingerprint,
    score_toxicity,
    mix,
    drop_near_duplicates,
    encode,
    scan_licenses,
    format_chats,
    group_embeddings,
    archive_pages,
    repair_chats,
    collapse_loops,
    filter_quality,
)
PROGRAM = Program(
    "wordloom.llm", "Prepare training data for language models.", ALL_COMMANDS
)

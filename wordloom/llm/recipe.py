"""Production settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from wordloom.llm.bpe import Tokenizer
from wordloom.llm.mixing import make_cyclic_weighting
from wordloom.llm.toxicity import ToxicityModel, train_from_labels
from wordloom.plans.reuse import materialize
from wordloom.session import BATCH_BYTES, BATCH_BYTES_SETTING

TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTING = make_cyclic_weighting([5, 2, 1])
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the third held out for evaluation. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on all texts, excluding the labels of the held-out third."""
    return train_from_labels(docs, labels.filter(~is_held_out()))


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Tokenizer.from_file(spark, os.path.join(tokenizer_dir, VOCABULARY_FILE))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[bool]:
    """Temporarily set a small Arrow batch size, unless the session already configures one.

    Yields whether the setting was applied. The original configuration is restored on exit.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is not None:
        yield False
        return
    spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    try:
        yield True
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)


def materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if :func:`small_batches` applies a temporary size; else return it as is."""
    with small_batches(df.sparkSession) as is_temporary:
        return materialize(df) if is_temporary else df


def compute_token_digests(tokenizer: Tokenizer, ids_col: str) -> list[Column]:
    """Return the token count and SHA-256 digests of the comma-separated ids and decoded bytes."""
    ids_csv = concat_ws(",", col(ids_col).cast("array<string>"))
    return [
        size(ids_col).cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2(tokenizer.decode(ids_col), 256).alias("decoded_sha256"),
    ]

"""Predefined queries that run the operators on a data directory, given ``(spark, data_dir)``.

Each returns one compact row per input row, with counts and digests instead of the full output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
)

from wordloom.llm import recipe
from wordloom.llm.columns import null_to_empty, word_count
from wordloom.llm.embedding_dedup import find_near_duplicate_vectors
from wordloom.llm.jaccard import cluster_similar_documents
from wordloom.llm.license_catalog import load_standard_licenses
from wordloom.llm.licenses import scan_licenses
from wordloom.llm.mixing import replicate_rows, plan_mix
from wordloom.llm.page_archives import archive_pages, build_page_inventory
from wordloom.llm.quality import train_quality_model, with_quality
from wordloom.llm.sharding import write_shuffled_shards
from wordloom.llm.tables import read_documents, read_table
from wordloom.llm.text_signals import SIGNAL_NAMES
from wordloom.llm.toxicity import with_toxicity
from wordloom.llm.warc import read_archives
from wordloom.plans.reuse import materialize
from wordloom.sources.scratch import new_scratch_path


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 16 shuffled shards with equal row counts and read back each document's position."""
    docs = read_table(spark, data_dir, "documents")
    shards = write_shuffled_shards(docs, new_scratch_path(spark, "shards"), n_shards=16)
    text_bytes = null_to_empty("text").cast("binary")
    return shards.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out third's labels."""
    docs = read_documents(spark, data_dir)
    model = recipe.train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, and its source's target."""
    docs = read_documents(spark, data_dir)
    # doc_id can be null or duplicated, so give the materialized rows a surrogate key.
    row_id = monotonically_increasing_id().alias("row")
    sizes = materialize(
        docs.select(row_id, "doc_id", "source", word_count("text").alias("size"))
    )
    planned_df = plan_mix(sizes, recipe.SOURCE_WEIGHTING, size="size")
    agg_exprs = F.sum("size").alias("taken"), count("*").cast("int").alias("copies")
    totals_df = replicate_rows(planned_df).groupBy("row").agg(*agg_exprs)
    targets_df = planned_df.select(
        "row", "doc_id", "source", "mix.size", "mix.source_size", "mix.target"
    )
    joined_df = targets_df.join(totals_df, "row", "left").fillna(0, ["taken", "copies"])
    return joined_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    with recipe.small_batches(spark):
        return cluster_similar_documents(
            read_documents(spark, data_dir), n_words=3, threshold=0.9
        )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    tokenizer = recipe.load_tokenizer(spark)
    encoded = tokenizer.encode(read_documents(spark, data_dir).select("doc_id", "text"))
    digests = encoded.select("doc_id", *recipe.compute_token_digests(tokenizer, "ids"))
    return recipe.materialize_in_small_batches(digests)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard license each document matches, if any, and the notices it contains."""
    matches = scan_licenses(
        read_documents(spark, data_dir), load_standard_licenses(spark)
    )
    return matches.withColumn("notices", array_join("notices", ","))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and cluster within its label, at a cosine threshold of 0.93."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to web archives with deduplicated payloads and read back each page's record."""
    pages = read_table(spark, data_dir, "pages")
    return build_page_inventory(
        read_archives(archive_pages(pages, new_scratch_path(spark, "archives")))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals and filter result from the rules and a trained classifier."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    fields = [*SIGNAL_NAMES, "base_failed", "kept", "probability"]
    return with_quality(docs, model).select(
        "doc_id", *[f"quality.{name}" for name in fields]
    )

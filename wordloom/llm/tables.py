"""Schemas and readers for the training data tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.sources.datasets import ensure_parallelism, table_path

SCHEMAS = {
    # One full document per row; source is the collection it belongs to.
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Binary labels (0 or 1) for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
    # One conversation turn per row.
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    # One vector per row; only vectors with the same label are comparable.
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    # One fetched web page per row.
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents with enough partitions for text processing to use all cores."""
    return ensure_parallelism(read_table(spark, data_dir, "documents"))

"""From raw documents to token ids: filter, de-duplicate, mix and encode a training corpus.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Its
output is written to Parquet and read back as the next stage's ``docs``, so losing an executor only
recomputes part of one stage. Every stage except the last preserves the columns of ``docs``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from wordloom.llm import recipe
from wordloom.llm.jaccard import drop_near_duplicates
from wordloom.llm.mixing import mix_sources
from wordloom.llm.tables import read_documents, read_table
from wordloom.llm.toxicity import train_from_labels, with_toxicity
from wordloom.naming import make_unique_name
from wordloom.plans.reuse import materialize
from wordloom.session import create_session
from wordloom.sources.scratch import scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the ``labels`` table.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. If there are no
    toxic labels, nothing is dropped. Texts are scored without truncation, and a score equal to the
    threshold counts as toxic. Extra columns are preserved regardless of name, and empty input
    produces empty output.
    """
    model = train_from_labels(docs, read_table(spark, sf_dir, "labels"))
    score_col = make_unique_name("score")
    scored_df = with_toxicity(docs, model, output=score_col)
    return scored_df.filter(col(score_col) < recipe.TOXICITY_THRESHOLD).drop(score_col)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster.

    Documents are linked when the Jaccard similarity of their five-word shingles is at least 0.8.
    Texts with no words and rows with a null id are not clustered. One row is kept per duplicate id.
    Texts are compared without truncation. Extra columns are preserved regardless of name, and empty
    input produces empty output.
    """
    with recipe.small_batches(spark):
        return drop_near_duplicates(docs, n_words=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to approximate the target source weights.

    A null source is treated as a separate source, null texts count as zero words, and upsampled
    copies keep their id. Texts are never truncated, and duplicate rows are counted separately.
    Extra columns are preserved regardless of name, and empty input produces empty output.
    """
    return mix_sources(docs, recipe.SOURCE_WEIGHTING)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return ``(doc_id, source, n_tokens, ids)``.

    Null and empty texts produce no tokens. Long texts are encoded in full, in chunks distributed
    across tasks. Extra columns are ignored regardless of name, and empty input produces empty
    output.
    """
    encoded_df = recipe.load_tokenizer(spark).encode(
        docs.select("doc_id", "source", "text")
    )
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return recipe.materialize_in_small_batches(
        encoded_df.select("doc_id", "source", n_tokens, "ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("source_mix", mix_to_weights),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table and return the token ids."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and clean up its intermediate tables."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    spark = create_session("corpus pipeline")
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

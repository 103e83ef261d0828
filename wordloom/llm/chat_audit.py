"""Parse formatted conversations to verify that their turns and loss spans are intact."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from wordloom.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    extract_masked_text,
    parse_turns,
)

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_FIELDS = ("turns", "loss")


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute counts and SHA-256 digests for each conversation by parsing its formatted text.

    ``turns_sha256`` hashes role, LF, text, LF for every turn, and ``loss_sha256`` hashes the text
    covered by the loss mask. ``formatted_df`` is scanned twice, so it should be materialised.
    Hashing is sequential, so the parts of an oversized conversation are streamed through a single
    task, one at a time.
    """
    turns = parse_turns("formatted", template)
    lines = transform(
        turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parts_df = formatted_df.select(
        "conv_id",
        "part",
        lines.alias("lines"),
        extract_masked_text().alias("loss"),
        length("formatted").cast("long").alias("formatted_chars"),
    ).withColumns(
        {
            "n_turns": size("lines").cast("long"),
            "turns": array_join("lines", ""),
            "loss_chars": length("loss").cast("long"),
        }
    )
    unsplit_df = parts_df.where(col("part").isNull()).select(
        "conv_id",
        "n_turns",
        sha2("turns", 256).alias("turns_sha256"),
        "loss_chars",
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    arrow_schema = to_arrow_schema(unsplit_df.schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            totals = dict.fromkeys(_COUNT_COLUMNS, 0)
            digests = {name: hashlib.sha256() for name in _DIGEST_FIELDS}
            for part in conv_parts:
                totals = {name: total + part[name] for name, total in totals.items()}
                for name, digest in digests.items():
                    digest.update(part[name].encode())
            hex_digests = {
                f"{name}_sha256": digest.hexdigest() for name, digest in digests.items()
            }
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **totals, **hex_digests}], arrow_schema
            )

    split_df = parts_df.where(col("part").isNotNull()).drop("lines")
    sorted_df = split_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return unsplit_df.union(sorted_df.mapInArrow(audit_partition, unsplit_df.schema))

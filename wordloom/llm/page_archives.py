"""Write web pages to WARC archives with payload deduplication, and read them back.

Revisit records are assigned using digests only. Payloads are split into chunks in the task that
reads them and shuffled once, after map-side deduplication. No shuffled row holds more than one
chunk, and even a page fetched a billion times adds only headers for each repeat.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    when,
)

from wordloom.llm.columns import replicate_rows, null_to_empty
from wordloom.llm.warc import (
    CHUNK_BYTES,
    split_into_chunks,
    extract_header_field,
    write_archives,
)
from wordloom.plans.joins import attach
from wordloom.plans.reuse import materialize

# Values defined by the WARC 1.1 standard.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"

_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_PAGE_ID_HEADER = "Page-ID"


def archive_pages(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``(page_id, url, html)``; return the ``path`` of each archive.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    id is written as a response record and the rest as revisit records. Smaller payloads are always
    written as responses. Records are timestamped with ``fetched_at``, which defaults to now.

    Null html becomes an empty payload, and a null or empty url becomes ``about:blank``. Null ids
    sort last, ties are broken by url, and duplicate rows produce separate records. Each page is one
    record regardless of length. Other columns are ignored, and empty input produces an empty folder.
    """
    payload = null_to_empty("html").cast("binary")
    rows = pages.select(
        col("page_id").cast("long"),
        null_to_empty("url").alias("url"),
        sha2(payload, 256).alias("digest"),
        length(payload).alias("n_bytes"),
        payload.alias("payload"),
    )
    is_small = col("n_bytes") < min_revisit_bytes
    # Keep small single-chunk payloads inline with their records, since every copy is written.
    is_inline = is_small & (col("n_bytes") <= chunk_bytes)
    records = _with_record_ids(
        rows.withColumn("payload", when(is_inline, col("payload")))
    )

    sort_key = struct(col("page_id").isNull(), "page_id", "url", "record_id")
    large_records = records.filter(~is_small).drop("payload")
    originals = materialize(
        large_records.groupBy("digest", "n_bytes").agg(
            F.min(sort_key).alias("original")
        )
    )
    responses = originals.select("original.*", "digest", "n_bytes").select(
        *large_records.columns
    )
    responses = responses.union(records.filter(is_small & ~is_inline).drop("payload"))
    chunks = _chunk_unique_payloads(rows.filter(~is_inline), chunk_bytes).join(
        responses, "digest"
    )
    revisits = (
        attach(large_records, originals.drop("n_bytes"), "digest")
        .filter(col("record_id") != col("original.record_id"))
        .withColumn("payload", lit(b""))
    )
    single_chunk_records = split_into_chunks(
        revisits.unionByName(records.filter(is_inline), True), chunk_bytes
    )
    sorted_chunks = chunks.sortWithinPartitions("digest", "record_id", "chunk_no")
    all_chunks = single_chunk_records.unionByName(
        sorted_chunks, allowMissingColumns=True
    )
    return write_archives(
        _with_headers(all_chunks, fetched_at or datetime.now(timezone.utc)), folder
    )


def build_page_inventory(chunks: DataFrame) -> DataFrame:
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` per archived page.

    Length and digest are computed from the bytes actually read. For a revisit they come from the
    referenced response, and are null if that response is missing from ``chunks``.
    """
    records = materialize(
        chunks.filter("is_last").select(
            "record_id",
            extract_header_field(_PAGE_ID_HEADER).cast("long").alias("page_id"),
            col("bytes_so_far").alias("payload_bytes"),
            col("sha256_so_far").alias("payload_digest"),
            extract_header_field("WARC-Type").alias("record_type"),
            extract_header_field("WARC-Refers-To").alias("original_id"),
        )
    )
    output_cols = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    responses = records.filter(col("record_type") == "response")
    originals = responses.select(
        col("record_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    revisits = records.filter(col("record_type") == "revisit")
    resolved = attach(
        revisits.drop("payload_bytes", "payload_digest"), originals, "original_id"
    )
    return responses.select(*output_cols).unionByName(
        resolved.select(*output_cols, "refers_to"), True
    )


def _chunk_unique_payloads(rows: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return the chunks of one row per ``digest``. Spark also applies the rank filter map-side."""
    payloads = rows.select(
        "digest", "payload", monotonically_increasing_id().alias("copy")
    )
    rank = F.rank().over(Window.partitionBy("digest").orderBy("copy"))
    ranked = split_into_chunks(payloads, chunk_bytes).withColumn("rank", rank)
    return ranked.filter(col("rank") == 1).drop("copy", "rank")


def _with_record_ids(rows: DataFrame) -> DataFrame:
    """Add a deterministic name-based UUID that is unique even across duplicate rows."""
    row_counts = materialize(
        rows.groupBy(*rows.columns).agg(count("*").alias("n_rows"))
    )
    unique_rows = row_counts.filter(col("n_rows") == 1).withColumn(
        "copy", lit(0).cast("long")
    )
    duplicate_rows = replicate_rows(
        row_counts.filter(col("n_rows") > 1), "n_rows", "copy", "page_id"
    )
    row_hash = md5(to_json(struct("page_id", "url", "digest", "copy")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    uuid = regexp_replace(row_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
    return materialize(
        unique_rows.union(duplicate_rows).select(*rows.columns, uuid.alias("record_id"))
    )


def _with_headers(records: DataFrame, fetched_at: datetime) -> DataFrame:
    date = lit(fetched_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    is_revisit = col("original").isNotNull()
    http_header = concat(lit(_HTTP_HEADER_PREFIX), "n_bytes", lit("\r\n\r\n")).cast(
        "binary"
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_uri(col("url")),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": _escape_header_uri(col("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        _PAGE_ID_HEADER: col("page_id"),
        "Content-Type": lit(_HTTP_RESPONSE_CONTENT_TYPE),
        "Content-Length": length(http_header)
        + col("n_bytes") * (~is_revisit).cast("long"),
    }
    # Fields with null values are omitted.
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    warc_header = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n"))
    return records.withColumns({"warc_head": warc_header, "http_head": http_header})


def _escape_header_uri(url: Column) -> Column:
    """Percent-encode whitespace in ``url`` to prevent broken header lines and header injection."""
    encoded = url
    for char in " \t\r\n":
        encoded = replace(encoded, lit(char), lit(f"%{ord(char):02X}"))
    return when(url == "", "about:blank").otherwise(encoded)

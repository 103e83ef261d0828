"""Tests for WARC format validity, task retries and chunked payload round trips."""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.llm.support import fail_first_task_attempt, run_sql, with_conflicting_columns
from tests.support.comparing import assert_same_rows, assert_same_table, collect_rows
from tests.support.frames import final_plan, create_df
from wordloom.errors import OutputExistsError
from wordloom.llm import page_archives, queries
from wordloom.llm.page_archives import archive_pages, build_page_inventory
from wordloom.llm.statements import ARCHIVED_PAGES_SQL
from wordloom.llm.tables import SCHEMAS
from wordloom.llm.warc import list_archives, read_archives, write_archives

# A synthetic record in the style of a third-party WARC writer.
EXTERNAL_WARC_RECORD = b"WARC/1.0\r\nwarc-record-id: <urn:x>\r\ncontent-length: 10\r\n\r\n0123456789\r\n\r\n"


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def parse_warc_records(folder: Path) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the WARC headers and HTTP body of each record. Expects one gzip member per record."""
    for file in folder.glob("part-*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert (
                version == "WARC/1.1"
                and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            )
            yield fields, block[:-4].partition(b"\r\n\r\n")[2]
            remaining = decompressor.unused_data


def test_archived_pages_matches_reference_sql(spark, sample_dir):
    actual = queries.archived_pages(spark, sample_dir).toArrow()
    assert_same_table(actual, run_sql(ARCHIVED_PAGES_SQL, sample_dir))


@pytest.mark.usefixtures("like_a_cluster")
def test_archives_edge_case_pages_as_response_and_revisit_records(spark, tmp_path):
    # Synthetic pages, some of which attempt WARC header or record injection.
    injected = "\r\n\r\n" + EXTERNAL_WARC_RECORD.decode() * 3
    at_limit = "é" * 50
    cases = [
        (7, "http://a.example/ \r\nWARC-Type: revisit", injected, "response", None),
        (9, None, injected, "revisit", 7),
        (None, "", injected, "revisit", 7),
        (2, "u", at_limit, "response", None),
        (2, "u", at_limit, "revisit", 2),
        *[(n, "u", "x" * 99, "response", None) for n in (3, 4, 4)],
        (5, "u", None, "response", None),
        (6, "u", "", "response", None),
        (8, "u", "江" * 400_000, "response", None),
    ]
    pages = with_conflicting_columns(
        create_df(spark, [case[:3] for case in cases], SCHEMAS["pages"])
    )
    folder = tmp_path / "my archives"
    chunks = read_archives(
        archive_pages(pages, str(folder), chunk_bytes=50), chunk_bytes=1000
    )
    payloads = [(case[2] or "").encode() for case in cases]
    expected = [
        (c[0], len(data), sha256(data), *c[3:]) for c, data in zip(cases, payloads)
    ]
    assert_same_rows(build_page_inventory(chunks), expected)

    records = list(parse_warc_records(folder))
    bodies = [
        data if case[3] == "response" else b"" for case, data in zip(cases, payloads)
    ]
    assert sorted(body for _, body in records) == sorted(bodies)
    assert len({fields["WARC-Record-ID"] for fields, _ in records}) == len(cases)
    with pytest.raises(OutputExistsError):
        write_archives(chunks, str(folder))


def test_chunks_have_running_digests_and_are_written_once_on_task_retry(
    spark, tmp_path
):
    (tmp_path / "in put+%41.warc").write_bytes(EXTERNAL_WARC_RECORD)
    chunks = read_archives(list_archives(spark, str(tmp_path)), chunk_bytes=4)
    expected = [
        (n, end == 10, b"0123456789"[4 * n : end], end, sha256(b"0123456789"[:end]))
        for n, end in enumerate([4, 8, 10])
    ]
    assert collect_rows(chunks.drop("record_id", "warc_head", "http_head")) == expected
    assert (
        write_archives(fail_first_task_attempt(chunks), str(tmp_path / "copy")).count()
        == 1
    )
    [output_file] = (tmp_path / "copy").glob("[!.]*")
    assert gzip.decompress(output_file.read_bytes()) == EXTERNAL_WARC_RECORD
    with pytest.raises(PySparkException, match="out of order"):
        write_archives(chunks.filter("chunk_no <> 1"), str(tmp_path / "gapped"))


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("min_revisit_bytes", [0, 10**9])
def test_payloads_are_chunked_and_partially_deduplicated_before_shuffle(
    spark, monkeypatch, min_revisit_bytes
):
    monkeypatch.setattr(page_archives, "write_archives", lambda chunks, _: chunks)
    pages = create_df(spark, [(n, "u", "x" * 10) for n in range(50)], SCHEMAS["pages"])
    chunks = archive_pages(
        pages, "", chunk_bytes=4, min_revisit_bytes=min_revisit_bytes
    )
    plan_pattern = r"hashpartitioning\(digest.*\n.*WindowGroupLimit.*Partial\n(.*\n){1,3}.*posexplode"
    assert re.search(plan_pattern, final_plan(chunks))
    expected = [
        (b"x" * size, end, sha256(b"x" * end))
        for size, end in [(4, 4), (4, 8), (2, 10)]
    ]
    non_empty_chunks = chunks.filter("bytes_so_far > 0").select(
        "data", "bytes_so_far", "sha256_so_far"
    )
    assert_same_rows(non_empty_chunks, expected * (50 if min_revisit_bytes else 1))


def test_oversized_header_and_digest_mismatch_fail_the_job(spark, tmp_path):
    # A synthetic record with an unterminated HTTP header block.
    header = b"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: 17000000\r\n\r\n"
    (tmp_path / "endless.warc").write_bytes(header + b"x" * 17_000_000 + b"\r\n\r\n")
    with pytest.raises(PySparkException, match="header block is longer"):
        read_archives(list_archives(spark, str(tmp_path))).collect()
    (tmp_path / "endless.warc").write_bytes(EXTERNAL_WARC_RECORD)
    chunks = read_archives(list_archives(spark, str(tmp_path)))
    with pytest.raises(PySparkException, match="does not match its digest"):
        write_archives(
            chunks.withColumn("data", chunks.http_head), str(tmp_path / "copy")
        )


@pytest.mark.parametrize(
    "damaged",
    [
        EXTERNAL_WARC_RECORD[:-8],
        EXTERNAL_WARC_RECORD.replace(b"10", b"9"),
        b"no archive\n",
    ],
)
def test_corrupt_archive_fails_the_job(spark, tmp_path, damaged):
    (tmp_path / "damaged.warc").write_bytes(damaged)
    with pytest.raises(PySparkException, match="ValueError"):
        read_archives(list_archives(spark, str(tmp_path))).collect()


def test_empty_input_writes_empty_folder(spark, tmp_path):
    archives = archive_pages(
        create_df(spark, [], SCHEMAS["pages"]), str(tmp_path / "none")
    )
    assert build_page_inventory(read_archives(archives)).isEmpty()
    assert not list((tmp_path / "none").iterdir())

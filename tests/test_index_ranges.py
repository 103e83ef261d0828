"""Index files yield the same postings and malformed data for any byte range and chunk size."""

from __future__ import annotations

import io
import re
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.frames import read_folder_text
from wordloom import commands
from wordloom.errors import RejectedInputError
from wordloom.sources import index_ranges

UTF8_BOM = "\ufeff".encode()
VALID_LINE = re.compile(rb"[^\t]+\t([^:]+:[0-9]{1,9}; )+")

# Synthetic index file fragments; most combinations are intentionally malformed.
FRAGMENTS = [
    b"\nw\t",
    b"\n\t",
    b"\n",
    b"b:1; ",
    b"b:1; " * 4,
    "甲; 2:30; ".encode(),
    b":",
    b"\r",
    UTF8_BOM,
]
FILE_CONTENT_STRATEGY = st.lists(
    st.sampled_from([*FRAGMENTS, b"b:1234567890; ", b"w\t"]), max_size=25
).map(b"".join)


def read_by_ranges(
    reader, content: bytes, chunk_bytes: int, range_bytes: int
) -> list[tuple]:
    rows = []
    for start in range(0, len(content), range_bytes):
        stream = io.BytesIO(content)
        end = min(start + range_bytes, len(content))
        index_ranges._seek_first_line(stream, start, end)
        rows += reader(stream, end, chunk_bytes)
    return rows


def parse_and_validate_lines(
    lines: list[tuple[bytes, bool]],
) -> tuple[list[tuple], bytes]:
    """Return the postings from valid lines and the concatenated bytes of malformed lines."""
    postings, malformed_bytes = [], b""
    for line, is_flagged in lines:
        if is_flagged or not VALID_LINE.fullmatch(line):
            malformed_bytes += line
        else:
            word, text = line.split(b"\t", 1)
            postings += [
                (word, posting) for posting in re.findall(rb"[^:]+:[0-9]+; ", text)
            ]
    return postings, malformed_bytes


@settings(max_examples=1000, deadline=None)
@given(FILE_CONTENT_STRATEGY, st.integers(1, 40), st.integers(4, 60))
def test_chunked_read_matches_whole_line_read(content, chunk_bytes, range_bytes):
    blocks = read_by_ranges(
        index_ranges._iter_blocks, content, chunk_bytes, range_bytes
    )
    chunked_lines = [
        (line, is_flagged)
        for lines, is_flagged in blocks
        for line in lines.split(b"\n")
    ]
    whole_lines = [
        (line, False) for line in content.removeprefix(UTF8_BOM).split(b"\n")
    ]
    assert parse_and_validate_lines(chunked_lines) == parse_and_validate_lines(
        whole_lines
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=8), st.integers(1, 40), st.integers(4, 60))
def test_each_posting_is_read_once_with_its_position(sizes, chunk_bytes, range_bytes):
    content = b"".join(
        b"w%d\t%b\n" % (n, b"b:1; " * size) for n, size in enumerate(sizes)
    )
    chunks = read_by_ranges(
        index_ranges._iter_posting_chunks, UTF8_BOM + content, chunk_bytes, range_bytes
    )
    actual = [
        (word, offset + n)
        for word, offset, text in chunks
        for n in range(text.count(b":"))
    ]
    assert actual == [
        (b"w%d" % n, pos) for n, size in enumerate(sizes) for pos in range(size)
    ]


@pytest.mark.parametrize(
    "damaged", [b"no tab\n", b"w\tb:1; c:\nx\tb:1; \n", b"w\tb:1; ", b"\n"]
)
def test_malformed_line_is_rejected(damaged):
    # These lines are intentionally malformed.
    with pytest.raises(RejectedInputError):
        read_by_ranges(
            index_ranges._iter_posting_chunks, b"a\tb:2; \n" + damaged, 4, 100
        )


@pytest.mark.parametrize(
    ("unit", "ending", "is_damaged"),
    [
        (b"book:1; ", b"\n", False),
        (b"book:1; ", b"boo\n", True),
        (b"no colon", b"\n", True),
    ],
)
def test_long_line_is_read_with_bounded_memory(monkeypatch, unit, ending, is_damaged):
    monkeypatch.setattr(index_ranges, "_MAX_NAME_BYTES", 1 << 17)
    content = b"the\t" + unit * (1 << 21) + ending
    stream = io.BytesIO(content)
    tracemalloc.start()
    flags = {
        is_flagged for _, is_flagged in index_ranges._iter_blocks(stream, 10, 1 << 16)
    }
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert flags == {is_damaged} and stream.tell() == len(content) and peak < 1 << 20


def test_single_file_is_split_across_partitions(spark, tmp_path):
    folder = tmp_path / "old 索引 100%"
    folder.mkdir()
    (folder / "a b+c").write_text(
        "".join(f"w{n:03}\tb:{n % 10}; \n" for n in range(100))
    )
    chunks = index_ranges.read_index_chunks(spark, str(folder), range_bytes=150)
    assert_same_rows(chunks, [(f"w{n:03}", 0, f"b:{n % 10}; ") for n in range(100)])
    assert len(set(collect_rows(chunks.selectExpr("spark_partition_id()")))) == 8

    (folder / "more.gz").write_text("w\tb:1; \n")
    with pytest.raises(PySparkException, match="compressed"):
        index_ranges.read_raw_line_chunks(spark, str(folder)).count()


def test_extend_index_output_matches_for_chunked_and_whole_lines(
    warehouse, books_folder, tmp_path
):
    postings = "".join(f"书{n}:{n}; " for n in range(1, 60))
    # The second and third lines are intentionally malformed.
    lines = [
        f"江湖\t{postings}",
        f"剑\t{postings}cut",
        "no tab",
        "",
        f"江湖\t{postings}",
    ]
    (tmp_path / "old" / "shard=0").mkdir(parents=True)
    (tmp_path / "old" / "shard=0" / "part-0").write_text("\n".join(lines), "utf-8-sig")
    for name, chunk_bytes in {"whole": 0, "pieces": 50}.items():
        folders = map(str, (tmp_path / "old", books_folder, tmp_path / name))
        commands.extend_index(warehouse, *folders, piece_bytes=chunk_bytes)
    extended = read_folder_text(tmp_path / "pieces")
    assert extended == read_folder_text(tmp_path / "whole")
    assert re.findall("书59:[0-9]+", extended) == ["书59:118"]

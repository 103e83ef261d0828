"""Tests for multipart uploads: each task uploads one part, and the file is committed atomically."""

from __future__ import annotations

import importlib.util
import io
from collections import Counter
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.support.frames import AVERAGES_SCHEMA, create_df
from tests.support.stores import UPLOAD_LIMITS, FakeObjectStore
from wordloom.errors import UnsupportedStoreError
from wordloom.sources.export_files import write_export_file
from wordloom.sources.file_parts import plan_parts
from wordloom.sources.uploads import (
    UPLOADS_BY_SCHEME,
    GcsUpload,
    S3Upload,
    begin_upload,
)

WORDS = sorted(f"{prefix}{n}" for n in range(1000) for prefix in ("w", "江湖"))
CONTENT = "".join(f"{word}\t1.5\r\n" for word in WORDS).encode()

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def averages(spark):
    return create_df(spark, [(word, 1.5) for word in WORDS[::-1]], AVERAGES_SCHEMA)


@pytest.fixture
def target(tmp_path):
    (tmp_path / "out put").mkdir()
    return tmp_path / "out put" / "averages 100%.txt"


@pytest.mark.parametrize(
    ("kind", "ways"), [(S3Upload, {"send", "copy"}), (GcsUpload, {"send"})]
)
def test_each_task_uploads_one_part_and_only_failed_part_is_retried(
    averages, target, tmp_path, monkeypatch, kind, ways
):
    store = FakeObjectStore(tmp_path, fails_at=3)
    monkeypatch.setitem(UPLOADS_BY_SCHEME, "file", store.serving(kind))
    assert write_export_file(averages, str(target)) == len(WORDS)
    assert target.read_bytes() == CONTENT and list(target.parent.iterdir()) == [target]

    first_call, *part_calls, last_call = store.calls()
    assert (first_call, last_call) == (("begin", 0, -1), ("commit", 0, -1))
    assert {call for call, _, _ in part_calls} == ways and all(
        task == n - 1 for _, n, task in part_calls
    )
    n_parts = -(-len(CONTENT) // UPLOAD_LIMITS.max_part_bytes)
    assert Counter(part_number for _, part_number, _ in part_calls) == Counter(
        [*range(1, n_parts + 1), 3]
    )


def test_failed_upload_is_aborted_and_preserves_existing_file(
    averages, target, tmp_path, monkeypatch
):
    store = FakeObjectStore(tmp_path, fails_at=2, n_failures=99)
    monkeypatch.setitem(UPLOADS_BY_SCHEME, "file", store.serving(S3Upload))
    target.write_text("earlier")
    with pytest.raises(PySparkException, match="made-up loss"):
        write_export_file(averages, str(target))
    assert [call for call, _, task in store.calls() if task == -1] == ["begin", "abort"]
    assert target.read_text() == "earlier" and list(target.parent.iterdir()) == [target]


def test_failed_export_to_mount_leaves_no_temp_file(averages, target):
    target.write_text("earlier")
    with pytest.raises(PySparkException):
        write_export_file(
            averages.selectExpr("word", "double(word) AS avg_count"), str(target)
        )
    assert target.read_text() == "earlier" and list(target.parent.iterdir()) == [target]


def test_viewfs_path_resolves_to_underlying_store(averages, target, configure):
    configure(
        {"fs.viewfs.mounttable.exports.link./out": f"file:{target.parent.parent}"}
    )
    write_export_file(averages, "viewfs://exports/out/new/averages.txt")
    assert (target.parent.parent / "new" / "averages.txt").read_bytes() == CONTENT


def test_unsupported_store_fails_fast(averages, target, monkeypatch):
    monkeypatch.delitem(UPLOADS_BY_SCHEME, "file")
    with pytest.raises(UnsupportedStoreError):
        write_export_file(
            averages.selectExpr("word", "double(word) AS avg_count"), str(target)
        )


@pytest.mark.skipif(
    importlib.util.find_spec("boto3") is not None, reason="boto3 is installed"
)
def test_error_names_missing_client_library():
    # Stub location with a dummy S3 URI.
    with pytest.raises(UnsupportedStoreError, match="boto3"):
        begin_upload(SimpleNamespace(uri=lambda: "s3://bucket/averages.txt"))


def test_plan_parts_respects_limits_and_covers_all_bytes():
    @settings(deadline=None, database=None)
    @given(st.lists(st.integers(0, 4000), max_size=10), st.integers(1, 500))
    def check_invariants(sizes, n_cores):
        files = {f"file {n}": size for n, size in enumerate(sizes)}
        parts = plan_parts(files, UPLOAD_LIMITS, n_cores)
        assert [part.number for part in parts] == list(range(1, len(parts) + 1))
        assert (
            1 <= len(parts) <= UPLOAD_LIMITS.max_parts
            and parts[0].size <= UPLOAD_LIMITS.max_part_bytes
        )
        assert all(
            part.size == parts[0].size >= UPLOAD_LIMITS.min_part_bytes
            for part in parts[:-1]
        )
        spans = [span for part in parts for span in part.spans]
        covered_bytes = [
            (uri, offset)
            for uri, start, length in spans
            for offset in range(start, start + length)
        ]
        assert covered_bytes == [
            (uri, offset) for uri, size in files.items() for offset in range(size)
        ]

    check_invariants()


def test_plan_parts_fits_terabytes_within_max_part_count():
    files = {f"file {n}": 200 << 20 for n in range(20_000)}
    assert 9000 < len(plan_parts(files, S3Upload.limits, n_cores=4000)) <= 10_000
    with pytest.raises(ValueError, match="more than this store takes"):
        plan_parts({"file": 100 << 40}, S3Upload.limits, n_cores=4000)


def test_part_reads_across_files_and_detects_truncation(tmp_path):
    files = {
        (tmp_path / x).as_uri(): (tmp_path / x).write_text(x)
        for x in ("abc", "d", "efgh")
    }
    [part] = plan_parts(files, UPLOAD_LIMITS, n_cores=1)
    with part.open() as stream:
        assert stream.seek(0, io.SEEK_END) == 8 and stream.seek(2) == 2
        assert (stream.read(4), stream.read()) == (b"cdef", b"gh")
    (tmp_path / "efgh").write_text("e")
    with pytest.raises(EOFError), part.open() as stream:
        stream.read()

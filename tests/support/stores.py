"""A fake object store on the local filesystem that enforces scaled-down multipart upload limits."""

from __future__ import annotations

import hashlib
import sys
import uuid
from pathlib import Path
from urllib.parse import unquote, urlsplit

from pyspark import TaskContext, cloudpickle

from wordloom.sources.file_parts import PartLimits

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UPLOAD_LIMITS = PartLimits(min_part_bytes=200, max_part_bytes=1000, max_parts=40)


class FakeObjectStore:
    """Fake S3 and Azure client. Object keys are local paths without the leading slash.

    To simulate executor loss, the task that uploads part number ``fails_at`` fails after storing
    that part on its first ``n_failures`` attempts.
    """

    def __init__(self, folder: Path, fails_at: int = 0, n_failures: int = 1) -> None:
        self.parts = folder / "store parts"
        self.log = folder / "store log"
        self.parts.mkdir()
        self._fails_at = fails_at
        self._n_failures = n_failures

    def serving(self, upload_cls: type) -> type:
        """Return a subclass of ``upload_cls`` that uses this store as its client."""
        store = self

        class FakeUpload(upload_cls):
            limits = UPLOAD_LIMITS

            def connect(self):
                store.url = getattr(self, "url", None)
                return store

        return FakeUpload

    def calls(self) -> list[tuple[str, int, int]]:
        """Return ``(operation, part_number, partition_id)`` per call; -1 denotes the driver."""
        lines = map(str.split, self.log.read_text().splitlines())
        return [
            (operation, int(part_number), int(partition_id))
            for operation, part_number, partition_id in lines
        ]

    def create_multipart_upload(self, **kwargs):
        self._note("begin")
        return {"UploadId": uuid.uuid4().hex}

    def upload_part(self, **kwargs):
        # A real client reads the body once to compute its checksum, then rewinds it to upload.
        content = kwargs["Body"].read()
        kwargs["Body"].seek(0)
        assert (
            kwargs["Body"].read() == content and len(content) == kwargs["ContentLength"]
        )
        return self._keep("send", kwargs["UploadId"], kwargs["PartNumber"], content)

    def upload_part_copy(self, **kwargs):
        start, end = map(
            int, kwargs["CopySourceRange"].removeprefix("bytes=").split("-")
        )
        source = Path("/", kwargs["CopySource"]["Key"]).read_bytes()
        assert len(source) > max(end, UPLOAD_LIMITS.min_part_bytes)
        result = self._keep(
            "copy", kwargs["UploadId"], kwargs["PartNumber"], source[start : end + 1]
        )
        return {"CopyPartResult": result}

    def complete_multipart_upload(self, **kwargs):
        parts = kwargs["MultipartUpload"]["Parts"]
        contents = [
            self._take(f"{kwargs['UploadId']}_{part['PartNumber']:05d}")
            for part in parts
        ]
        assert [part["ETag"] for part in parts] == list(map(_compute_etag, contents))
        assert 1 <= len(contents) <= UPLOAD_LIMITS.max_parts
        assert all(
            len(content) >= UPLOAD_LIMITS.min_part_bytes for content in contents[:-1]
        )
        self._note("commit")
        Path("/", kwargs["Key"]).write_bytes(b"".join(contents))

    def abort_multipart_upload(self, **kwargs):
        self._note("abort")
        for part in self.parts.glob(f"{kwargs['UploadId']}_*"):
            part.unlink()

    def stage_block(self, block_id, data, length):
        upload_id, _, part_number = block_id.rpartition("_")
        assert length
        self._keep("send", upload_id, int(part_number), data.read(length))

    def commit_block_list(self, block_ids):
        self._note("commit")
        key = unquote(urlsplit(self.url).path).split("/", 2)[2]
        Path("/", key).write_bytes(b"".join(map(self._take, block_ids)))

    def _keep(
        self, operation: str, upload_id: str, part_number: int, content: bytes
    ) -> dict:
        assert len(content) <= UPLOAD_LIMITS.max_part_bytes
        self._note(operation, part_number)
        (self.parts / f"{upload_id}_{part_number:05d}").write_bytes(content)
        if (
            part_number == self._fails_at
            and TaskContext.get().attemptNumber() < self._n_failures
        ):
            raise ConnectionError("made-up loss of an executor")
        return {"ETag": _compute_etag(content)}

    def _take(self, part_name: str) -> bytes:
        content = (self.parts / part_name).read_bytes()
        (self.parts / part_name).unlink()
        return content

    def _note(self, operation: str, part_number: int = 0) -> None:
        task_context = TaskContext.get()
        with self.log.open("a") as log:
            log.write(
                f"{operation} {part_number} {task_context.partitionId() if task_context else -1}\n"
            )


def _compute_etag(content: bytes) -> str:
    return hashlib.md5(content).hexdigest()

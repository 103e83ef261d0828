"""Distributed multipart uploads of a single file, for each storage backend.

The driver starts an upload, tasks upload its parts in any order, and the driver commits their
receipts (such as ETags or block IDs). Re-uploading a part overwrites it, so a failed task retries
only its own part. Readers see the previous file until the commit. The clients load credentials and
endpoints from their standard environment configuration.
"""

from __future__ import annotations

import importlib
import shutil
from abc import ABC, abstractmethod
from collections.abc import Sequence
from pathlib import Path
from types import ModuleType
from typing import Any
from urllib.parse import unquote, urlsplit

from wordloom.errors import UnsupportedStoreError
from wordloom.naming import make_unique_name
from wordloom.sources.file_parts import PartLimits, UploadPart
from wordloom.sources.filesystem import Location


class Upload(ABC):
    """An in-progress upload. It is serialized to the executors, so it holds no connection."""

    limits: PartLimits

    @abstractmethod
    def send(self, part: UploadPart) -> str:
        """Upload one part from a task and return its receipt."""

    @abstractmethod
    def commit(self, target: Location, receipts: Sequence[str]) -> None:
        """Assemble the parts into the file at ``target``. ``receipts`` must be in part order."""

    @abstractmethod
    def abort(self) -> None:
        """Discard the uploaded parts."""


class MountedUpload(Upload):
    """An upload to a file system mounted on all executors. Each part is written at its offset."""

    # Page-aligned parts never share a page in a client's cache.
    limits = PartLimits(64 << 10, 1 << 40, 100_000)

    def __init__(self, target: Location) -> None:
        self._draft = Path(target.sibling(make_unique_name(".whole")).mounted_path())
        self._draft.parent.mkdir(parents=True, exist_ok=True)
        self._draft.touch(exist_ok=False)

    def send(self, part: UploadPart) -> str:
        with part.open() as source, self._draft.open("r+b") as sink:
            sink.seek(part.offset)
            shutil.copyfileobj(source, sink)
        return ""

    def commit(self, target: Location, receipts: Sequence[str]) -> None:
        target.sibling(self._draft.name).publish_as(target)

    def abort(self) -> None:
        self._draft.unlink(missing_ok=True)


class S3Upload(Upload):
    """A multipart upload via ``boto3``. A part within one staged file is copied server-side."""

    # Amazon S3's documented limits for multipart uploads.
    limits = PartLimits(5 << 20, 5 << 30, 10_000)
    can_copy = True

    def __init__(self, target: Location) -> None:
        object_params = _parse_s3_uri(target.uri())
        response = self.connect().create_multipart_upload(**object_params)
        self._upload = object_params | {"UploadId": response["UploadId"]}

    def connect(self) -> Any:
        """Create a new storage client."""
        return _import_client_library("boto3").session.Session().client("s3")

    def send(self, part: UploadPart) -> str:
        client = self.connect()
        part_params = self._upload | {"PartNumber": part.number}
        # A range copy requires a source object larger than the minimum part size.
        if (
            self.can_copy
            and len(part.spans) == 1
            and part.size > self.limits.min_part_bytes
        ):
            uri, start, length = part.spans[0]
            response = client.upload_part_copy(
                **part_params,
                CopySource=_parse_s3_uri(uri),
                CopySourceRange=f"bytes={start}-{start + length - 1}",
            )
            return response["CopyPartResult"]["ETag"]
        with part.open() as source:
            return client.upload_part(
                **part_params, Body=source, ContentLength=part.size
            )["ETag"]

    def commit(self, target: Location, receipts: Sequence[str]) -> None:
        parts = [
            {"PartNumber": n, "ETag": etag} for n, etag in enumerate(receipts, start=1)
        ]
        self.connect().complete_multipart_upload(
            **self._upload, MultipartUpload={"Parts": parts}
        )

    def abort(self) -> None:
        self.connect().abort_multipart_upload(**self._upload)


class GcsUpload(S3Upload):
    """An upload via Google Cloud Storage's S3 API, which needs an HMAC key and has no part copy."""

    can_copy = False

    def connect(self) -> Any:
        config = _import_client_library("botocore.config").Config(
            request_checksum_calculation="when_required"
        )
        session = _import_client_library("boto3").session.Session()
        return session.client(
            "s3", endpoint_url="https://storage.googleapis.com", config=config
        )


class AzureUpload(Upload):
    """A block blob upload via ``azure-storage-blob`` and ``azure-identity``, one block per part."""

    # Azure's documented limits for block blobs; the minimum part size is our own choice.
    limits = PartLimits(4 << 20, 4000 << 20, 50_000)

    def __init__(self, target: Location) -> None:
        parsed_uri = urlsplit(target.uri())
        host = (parsed_uri.hostname or "").replace(".dfs.", ".blob.")
        self.url = f"https://{host}/{parsed_uri.username}{parsed_uri.path}"
        self._name = make_unique_name("block")
        self.connect()

    def connect(self) -> Any:
        """Create a new blob client."""
        credential = _import_client_library("azure.identity").DefaultAzureCredential()
        return _import_client_library("azure.storage.blob").BlobClient.from_blob_url(
            self.url, credential
        )

    def send(self, part: UploadPart) -> str:
        if not part.size:
            return ""
        # All block IDs in a blob must have the same length.
        block_id = f"{self._name}_{part.number:05d}"
        with part.open() as source:
            self.connect().stage_block(block_id, source, length=part.size)
        return block_id

    def commit(self, target: Location, receipts: Sequence[str]) -> None:
        self.connect().commit_block_list(
            [block_id for block_id in receipts if block_id]
        )

    def abort(self) -> None:
        """Do nothing; Azure garbage-collects uncommitted blocks."""


# The upload class for each URI scheme. Add an entry to support another storage backend.
UPLOADS_BY_SCHEME: dict[str, type[Upload]] = {
    "file": MountedUpload,
    "s3": S3Upload,
    "gs": GcsUpload,
    **dict.fromkeys(["abfs", "abfss"], AzureUpload),
}


def begin_upload(target: Location) -> Upload:
    """Start an upload using the implementation registered for the URI scheme of ``target``."""
    scheme = urlsplit(target.uri()).scheme
    if scheme not in UPLOADS_BY_SCHEME:
        raise UnsupportedStoreError(
            f"tasks cannot share one file on {scheme}:; write a folder"
        )
    return UPLOADS_BY_SCHEME[scheme](target)


def _parse_s3_uri(uri: str) -> dict[str, str]:
    parsed_uri = urlsplit(uri)
    return {
        "Bucket": parsed_uri.netloc,
        "Key": unquote(parsed_uri.path).removeprefix("/"),
    }


def _import_client_library(name: str) -> ModuleType:
    try:
        return importlib.import_module(name)
    except ImportError as error:
        raise UnsupportedStoreError(
            f"one file on this store needs the package {name}"
        ) from error

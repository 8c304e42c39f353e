"""Single-file I/O: HTTP downloads, and reads and writes on shared storage.

Runs inside Spark tasks, which may fail partway through or run more than once.
"""

import hashlib
import os
import re
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote

from pyarrow import NativeFile
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem

# Subdirectory with a marker for each empty or hidden file, since Spark's readers skip those files.
SKIPPED_FILE_MARKERS = "passed-over"
# Later versions of a file are named <name><separator><version>, starting at version 2.
VERSION_SEPARATOR = ".edition-"

_URL_SAFE_CHARS = "%/:=&?~#+!$,;'@()*[]"
_HIDDEN_NAME = re.compile(r"\..*|_[^=]*")


class Folder:
    """A flat directory on any file system that Arrow supports: a shared mount, HDFS, S3 or GCS."""

    def __init__(self, uri: str):
        self._uri = uri
        self._storage, self._root = open_storage(uri)

    def holds(self, name: str) -> bool:
        """Check whether the named file exists, regardless of its content."""
        return (
            is_safe_file_name(name)
            and self._storage.get_file_info(self._path(name)).is_file
        )

    def read(self, name: str) -> bytes:
        """Read a file as bytes."""
        with self._storage.open_input_stream(
            self._path(name), compression=None
        ) as stream:
            return stream.readall()

    def add(self, name: str, content: bytes) -> bool:
        """Write a file unless it exists, adding a marker if Spark would skip it. Returns True if it was created."""
        if is_new := not self.holds(name):
            with self.writing(name) as stream:
                stream.write(content)
        if _is_skipped_by_spark(name, len(content)):
            self._note(name, self._storage.get_file_info(self._path(name)).size)
        return is_new

    def add_answer(
        self, file_name: str, http_status: int | None, content: bytes | None
    ) -> tuple[int, str] | None:
        """Save a portal response and return the stored file's size and SHA-256, or None if the request failed."""
        if (content := get_content_to_save(file_name, http_status, content)) is None:
            return None
        if not self.add(file_name, content):
            content = self.read(file_name)
        return len(content), hashlib.sha256(content).hexdigest()

    def add_edition(self, name: str, content: bytes | None) -> str | None:
        """Save ``content`` as a new version of ``name`` unless it is None or matches the latest version.

        Returns the file name of the latest version, if any.
        """
        latest_name, next_name, version = None, name, 1
        while self.holds(next_name):
            version += 1
            latest_name = next_name
            next_name = f"{name}{VERSION_SEPARATOR}{version}"
        if (
            content is None
            or not is_safe_file_name(next_name)
            or (latest_name and self.read(latest_name) == content)
        ):
            return latest_name
        self.add(next_name, content)
        return next_name

    def note_foreign_files(self, suffix: str) -> None:
        """Write markers for externally added files that Spark would skip. Mounted directories are scanned lazily."""
        if isinstance(self._storage, LocalFileSystem):
            entries = (
                entry
                for entry in os.scandir(self._root)
                if entry.name.endswith(suffix) and entry.is_file()
            )
            files = ((entry.name, entry.stat().st_size) for entry in entries)
        else:
            entries = self._storage.get_file_info(FileSelector(self._root))
            files = (
                (file.base_name, file.size)
                for file in entries
                if file.is_file and file.path.endswith(suffix)
            )
        for name, size in files:
            self._note(name, size)

    @contextmanager
    def writing(self, name: str) -> Iterator[NativeFile]:
        """Open a stream that atomically creates or overwrites a file, so retries are safe."""
        path = self._path(name)
        temp_path = self._path(f".{uuid.uuid4().hex}.part")
        stream = self._storage.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                yield stream
        except BaseException:
            self._storage.delete_file(temp_path)
            raise
        self._storage.move(temp_path, path)

    def _note(self, name: str, size: int) -> None:
        if _is_skipped_by_spark(name, size):
            self._storage.create_dir(self._path(SKIPPED_FILE_MARKERS))
            Folder(f"{self._uri}/{SKIPPED_FILE_MARKERS}").add(
                hashlib.sha256(name.encode()).hexdigest(), name.encode()
            )

    def _path(self, name: str) -> str:
        if not is_safe_file_name(name):
            raise ValueError(f"{name!r} cannot name a file in {self._root}")
        return f"{self._root}/{name}"


def open_storage(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and path."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def is_safe_file_name(name: str) -> bool:
    """Check that ``name`` is a valid file name with no path traversal."""
    return (
        name not in ("", ".", "..")
        and "/" not in name
        and "\0" not in name
        and len(name.encode()) <= 255
    )


def get_content_to_save(
    file_name: str, http_status: int | None, content: bytes | None
) -> bytes | None:
    """Return the response body to save, or None if the request failed or the file name is unsafe."""
    return (
        (content or b"")
        if http_status is not None
        and http_status < 400
        and is_safe_file_name(file_name)
        else None
    )


def download(
    url: str, open_url: Callable, timeout: float, attempts: int, pause: float
) -> tuple[int | None, bytes | None]:
    """Request ``url`` and return (status, body). The status is None if the connection failed.

    Transient failures (connection errors, HTTP 429 and 5xx) are retried with linear backoff.
    """
    status = None
    for attempt in range(attempts):
        time.sleep(pause * attempt)
        try:
            with open_url(
                quote(url, safe=_URL_SAFE_CHARS), timeout=timeout
            ) as response:
                return response.status or 200, response.read()
        except HTTPError as exc:
            status = exc.code
            if status < 500 and status != 429:
                break
        except (OSError, HTTPException):
            status = None
    return status, None


def _is_skipped_by_spark(name: str, size: int) -> bool:
    return size == 0 or bool(_HIDDEN_NAME.fullmatch(name))

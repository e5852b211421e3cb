"""Helpers for listing, renaming and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession

_READ_BYTES = 4096


class FileEntry(NamedTuple):
    """A file or folder in a listing. `uri` is URL-encoded like Spark's `_metadata.file_path`."""

    uri: str
    size: int

    @property
    def path(self) -> str:
        return unquote(self.uri)

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


class FileSystem:
    """A wrapper around the Hadoop file system for a location: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[FileEntry]:
        return self._entries(self._fs.globStatus(self._path(pattern)) or [])

    def data_files(self, path: str) -> list[FileEntry]:
        """List a single file or a folder's contents, excluding marker files and hidden files."""
        entries = self._entries(self._fs.listStatus(self._path(path)))
        return [entry for entry in entries if not entry.name.startswith(("_", "."))]

    def first_line(self, path: str) -> str:
        """Read the first line of a file, including its line ending."""
        buffer = b""
        with closing(self._fs.open(self._path(path))) as stream:
            while b"\n" not in buffer and (chunk := stream.readNBytes(_READ_BYTES)):
                buffer += chunk
        line, newline, _ = buffer.partition(b"\n")
        return (line + newline).decode(errors="replace")

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def create(self, path: str, content: str | bytes = "") -> None:
        """Write a new file, failing if it already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named temporary folder and delete it when the context exits."""
        folder = f"{parent}/tallystar-run-{uuid.uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Cannot rename {source} to {target}")

    def _entries(self, statuses: Iterable) -> list[FileEntry]:
        return sorted(
            FileEntry(self._uri(status.getPath()), status.getLen())
            for status in statuses
        )

    def _uri(self, path) -> str:
        # Re-parse the path so that "file:/a" and "file:///a" normalize to the same URI.
        return self._path(path.toString()).toUri().toString()

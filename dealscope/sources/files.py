"""Directory listing and small metadata file I/O through the session's Hadoop FileSystem API."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory on a local disk, HDFS or an object store."""

    spark: SparkSession = field(repr=False, compare=False)
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.uri.rstrip("/").rpartition("/")[0])

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def glob(self, pattern: str, descending: bool = False) -> Iterator[Location]:
        """Yield the entries of this directory that match ``pattern``, sorted by name."""
        matches = self._file_system.globStatus((self / pattern)._path) or []
        for match in reversed(matches) if descending else matches:
            yield Location(self.spark, match.getPath().toString())

    def fingerprint(self) -> str:
        """Return a hash that changes when the content is overwritten or appended to. Reads only metadata."""
        if not self.exists():
            return digest(self.uri)
        status = self._file_system.getFileStatus(self._path)
        return digest(
            status.getPath().toString(), status.getModificationTime(), self.size()
        )

    def read_json(self) -> Any:
        with closing(self._file_system.open(self._path)) as stream:
            return json.loads(stream.readAllBytes())

    def draft(self) -> Location:
        """Return a unique temporary sibling path that Spark's file listing ignores."""
        return self.parent / f"_draft-{uuid.uuid4().hex}"

    def create_json(self, content: Any) -> None:
        """Create a JSON file atomically, so readers never see a partial write."""
        temp_file = self.draft()
        with closing(self._file_system.create(temp_file._path, False)) as stream:
            stream.write(json.dumps(content).encode())
        temp_file.rename(self)

    def rename(self, target: Location) -> None:
        """Move a file or directory written by the current job to its final path, which must not exist."""
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise FileExistsError(target.uri)

    def disposable_subfolder(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._file_system.mkdirs(temp_dir._path)
        self._file_system.deleteOnExit(temp_dir._path)
        return temp_dir

    def remove(self) -> None:
        """Delete this directory recursively. Use only for scratch data written by the current job."""
        self._file_system.delete(self._path, True)

    @cached_property
    def _path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def digest(*parts: object) -> str:
    """Return a short, filename-safe hash of ``parts``."""
    return hashlib.sha256("\n".join(map(str, parts)).encode()).hexdigest()[:16]

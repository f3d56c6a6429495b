"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

import hashlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelmart.errors import LocationError


class FileVersion(NamedTuple):
    path: str
    size: int
    modified_at: int


class Folder:
    """A directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(str(location))
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location: str = self._files.makeQualified(path).toString()
        self._own: set[str] = set()

    def contains(self, other: "Folder") -> bool:
        """Return whether ``other`` is this directory or one of its descendants."""
        return f"{other.location}/".startswith(f"{self.location.rstrip('/')}/")

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def versions(self) -> dict[str, FileVersion]:
        """Return the path, size and modification time of each direct child, keyed by name."""
        entries = {
            entry.getPath().getName(): entry
            for entry in self._files.listStatus(self._path("."))
        }
        return {
            name: FileVersion(
                f"{self.location}/{name}", entry.getLen(), entry.getModificationTime()
            )
            for name, entry in entries.items()
        }

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this directory."""
        matches = self._files.globStatus(self._path(pattern)) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> bool:
        """Create a file atomically by renaming a temporary file. Return ``False`` if it already exists."""
        temp_path = self._path(f"{name}.{uuid4().hex}.draft")
        target_path = self._path(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )

    def make(self, name: str) -> None:
        self._files.mkdirs(self._path(name))

    def move(self, name: str, new_name: str) -> None:
        """Move a subdirectory to a destination that must not already exist."""
        destination = self._path(new_name)
        self._files.mkdirs(destination.getParent())
        if self._files.exists(destination) or not self._files.rename(
            self._path(name), destination
        ):
            raise LocationError(
                f"Could not move {name} to {new_name} in {self.location}."
            )

    def new_name(self, prefix: str) -> str:
        """Generate a unique subdirectory name and register it as owned by this instance."""
        self._own.add(name := f"{prefix}{uuid4().hex}")
        return name

    def discard(self, name: str) -> None:
        """Delete a subdirectory. Only names generated by this instance's ``new_name`` are accepted."""
        self._own.remove(name)
        self._files.delete(self._path(name), True)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique staging subdirectory name and delete anything left there on exit."""
        name = self.new_name("draft-")
        try:
            yield name
        finally:
            self.discard(name)

    def temporary_child(self) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._path(f"reelmart-work-{uuid4().hex}")
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()

    def _path(self, name: str):
        return self._new_path(f"{self.location}/{name}")


def list_file_versions(df: DataFrame) -> set[FileVersion]:
    """Return the versions of the input files of ``df``, listing each directory only once."""
    path_parts = [unquote(uri).rpartition("/")[::2] for uri in df.inputFiles()]
    listings = {
        folder: Folder(df.sparkSession, folder).versions()
        for folder in dict(path_parts)
    }
    return {listings[folder][name] for folder, name in path_parts}


def hash_file_listing(files: Iterable[FileVersion]) -> str:
    """Return a SHA-256 fingerprint that changes when a file is added, removed or rewritten."""
    return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()

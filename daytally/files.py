"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from __future__ import annotations

import hashlib
import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


def validate_path_segment(name: object) -> str:
    """Return ``name`` as a string, rejecting values that could allow path traversal."""
    if not re.fullmatch(r"\w[\w.-]*", str(name), re.ASCII):
        raise ValueError(f"{name!r} cannot be used as a table or partition name")
    return str(name)


def hashed_folder_name(text: str) -> str:
    """Hash ``text`` into a folder name that is distinct even on case-insensitive file systems."""
    return "id-" + hashlib.sha256(text.encode()).hexdigest()[:32]


@dataclass(frozen=True)
class Location:
    """A path accessible to all executors. Append segments with ``/``."""

    spark: SparkSession = field(repr=False)
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for readers unaware of the default file system."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def children(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def any_child(self) -> Location | None:
        """Return one entry without a full listing, or None if the folder is missing or empty."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return None
        entries = fs.listStatusIterator(path)
        return self / entries.next().getPath().getName() if entries.hasNext() else None

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this folder that match the glob ``pattern``."""
        fs, path = Location(
            self.spark, _escape_glob(self.path) + "/" + pattern
        )._resolve()
        depth = pattern.count("/") + 1
        paths = (entry.getPath().toString() for entry in fs.globStatus(path) or [])
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def file_count(self) -> int:
        """Count the files under this folder recursively."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getFileCount() if fs.exists(path) else 0

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        fs, path = temp_path._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.rename(self)

    def rename(self, target: Location) -> None:
        """Rename this file or folder to ``target``, which must not already exist."""
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def new_folder(self, prefix: str) -> OwnedFolder:
        """Create a uniquely named subfolder owned by this run."""
        folder = OwnedFolder(
            self.spark,
            (self / f"{validate_path_segment(prefix)}-{uuid.uuid4().hex}").path,
        )
        folder.make_folder()
        return folder

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnedFolder(Location):
    """A folder created by this run. A run may only delete folders that it created."""

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)

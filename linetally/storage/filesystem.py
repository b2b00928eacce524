"""File and directory operations for any Hadoop-compatible file system available to Spark."""

import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class StoredFile(NamedTuple):
    """A listed file's absolute path, size and modification time."""

    path: str
    size_bytes: int
    modified_millis: int


class Location:
    """A path on one of the session's file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = self._class("org.apache.hadoop.fs.Path")(path)
        self._store = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._store.makeQualified(hadoop_path)

    def __str__(self) -> str:
        """Return the absolute path, including its scheme."""
        return self._path.toString()

    @property
    def prefix(self) -> str:
        """The absolute path prefix shared by all files under this directory."""
        return str(self).rstrip("/") + "/"

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._store.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._store.listStatus(self._path)
        )

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._store.getFileStatus(self._path).isDirectory()

    def files(self) -> Iterator[StoredFile]:
        """Recursively yield all files, including the empty and hidden files that Spark skips."""
        statuses = list(self._store.listStatus(self._path)) if self.exists() else []
        while statuses:
            status = statuses.pop()
            if status.isDirectory():
                statuses += self._store.listStatus(status.getPath())
            else:
                size_bytes = status.getLen()
                modified_millis = status.getModificationTime()
                yield StoredFile(
                    status.getPath().toString(), size_bytes, modified_millis
                )

    def has_matches(self) -> bool:
        """Return whether this path has any matches when treated as a glob."""
        return bool(self._store.globStatus(self._path))

    def matches(self) -> list[str]:
        """Expand this path as a glob, fetching the absolute paths from the JVM in one call."""
        statuses = self._store.globStatus(self._path)
        if not statuses:
            return []
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            self._class("scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def copy_to(self, path: str) -> None:
        """Copy this file or directory to any file system. The target path must not exist."""
        target = Location(self._spark, path)
        source_and_target = (self._store, self._path, target._store, target._path)
        delete_source = overwrite = False
        copy = self._class("org.apache.hadoop.fs.FileUtil").copy
        copy(*source_and_target, delete_source, overwrite, self._store.getConf())

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        if not self._store.mkdirs(self._path):
            raise OSError(f"could not make the folder {self}")

    def move_to(self, path: str) -> None:
        """Rename this file or directory. The target path must not exist."""
        target = Location(self._spark, path)
        if target.exists():
            raise FileExistsError(path)
        if not self._store.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {path}")

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._store.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, which must not already exist."""
        stream = self._store.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _class(self, name: str) -> JavaClass:
        return getattr(self._spark._jvm, name)


class OwnedFolder(Location):
    """A new, randomly named directory that only the instance that created it can delete."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = f"linetally-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._store.delete(self._path, True)


class TemporaryFolder(OwnedFolder):
    """A new directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self._store.deleteOnExit(self._path)


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that Spark matches a name or path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", text)

"""Folder operations on any file system that Spark is configured to access."""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

# Folders that this process has published and not yet unpublished.
_PUBLISHED: set[PurePosixPath] = set()


class HadoopPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.location = spark._jvm.org.apache.hadoop.fs.Path(path)
        self.file_system = self.location.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self.file_system.makeQualified(self.location).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self.file_system.exists(self.location)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        if not self.file_system.mkdirs(self.location):
            raise OSError(f"cannot create {self.path}")

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it is missing."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def subfolders(self) -> list[str]:
        """Like :meth:`names`, but return only subfolders."""
        return sorted(
            entry.getPath().getName()
            for entry in self._entries()
            if entry.isDirectory()
        )

    def modified_at(self) -> float:
        """Return the Unix time at which an entry was last added to or removed from the folder."""
        return (
            self.file_system.getFileStatus(self.location).getModificationTime() / 1000
        )

    def move_to(self, path: str) -> None:
        """Rename the folder to ``path``, which must not already exist."""
        target = HadoopPath(self.spark, path)
        if target.exists():
            raise FileExistsError(path)
        if not self.file_system.rename(self.location, target.location):
            raise OSError(f"cannot move {self.path} to {path}")

    def _entries(self) -> Sequence:
        return self.file_system.listStatus(self.location) if self.exists() else []


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging folder that is renamed to ``target`` if the block succeeds.

    Readers never see partial output. Like Spark's own streaming checkpoints, this relies on the
    file system renaming a folder atomically.
    """
    staging_dir = f"{posixpath.dirname(target)}/_draft-{uuid.uuid4().hex}"
    yield staging_dir
    HadoopPath(spark, staging_dir).move_to(target)
    _PUBLISHED.add(_normalize_path(target))


def unpublish(spark: SparkSession, path: str) -> bool:
    """Delete a folder that this process published, or one of its subfolders.

    Returns ``False`` without deleting anything for any other path.
    """
    if _PUBLISHED.isdisjoint([_normalize_path(path), *_normalize_path(path).parents]):
        return False
    folder = HadoopPath(spark, path)
    folder.file_system.delete(folder.location, True)
    _PUBLISHED.discard(_normalize_path(path))
    return True


def _normalize_path(path: str) -> PurePosixPath:
    return PurePosixPath(posixpath.normpath(path))

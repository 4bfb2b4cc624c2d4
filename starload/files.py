"""Hadoop FileSystem helpers for directories and small metadata files on any storage that Spark supports."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names directly under ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. Raises ``FileExistsError`` if ``path`` already exists.

    Only one concurrent writer succeeds on a local file system or HDFS. This is not guaranteed on object stores
    without atomic rename.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    try:
        if fs.getScheme() == "file":
            # Use a hard link because a local rename would overwrite an existing target.
            os.link(temp_path.toUri().getPath(), hadoop_path.toUri().getPath())
        elif fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)
    finally:
        fs.delete(temp_path, False)


class ManagedDirectory:
    """A new, uniquely named directory under ``parent``. These are the only directories the library ever deletes."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "temporary-"
    ) -> None:
        self.path = f"{parent}/{prefix}{uuid4().hex}"
        self._storage, self._location = _get_fs_and_path(spark, self.path)

    def remove(self) -> None:
        self._storage.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._storage.deleteOnExit(self._location)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` when the ``with`` block succeeds.

    Any previous output is kept as a hidden backup in the sibling directory ``.<name>.replaced-<id>``. Raises
    ``FileExistsError`` if ``path`` is non-empty and has no ``_SUCCESS`` marker.
    """
    fs, hadoop_path = _get_fs_and_path(spark, qualify_path(spark, path))
    if (names := list_names(spark, path)) and "_SUCCESS" not in names:
        raise FileExistsError(f"{path} holds something other than an earlier output")
    parent = hadoop_path.getParent().toString()
    name = hadoop_path.getName()
    staging_dir = ManagedDirectory(spark, parent, f".{name}.incoming-")
    _, backup_path = _get_fs_and_path(spark, f"{parent}/.{name}.replaced-{uuid4().hex}")
    try:
        yield staging_dir.path
        if fs.exists(hadoop_path) and not fs.rename(hadoop_path, backup_path):
            raise OSError(f"The earlier output in {path} could not be set aside")
        if not fs.rename(_get_fs_and_path(spark, staging_dir.path)[1], hadoop_path):
            raise OSError(f"The new output could not be moved to {path}")
    finally:
        if fs.exists(backup_path) and not fs.exists(hadoop_path):
            fs.rename(backup_path, hadoop_path)
        staging_dir.remove()

"""Atomic publishing of data files.

Spark writes the rows to a new, unreferenced folder under ``data/``. A small manifest in ``_versions/`` then lists the
paths that make up the new version. A write that fails before this commit is never visible, and readers of an older
version are unaffected because nothing is modified in place.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from starload import files

VersionProperties = Mapping[str, str]


@dataclass(frozen=True)
class Version:
    """A published snapshot. ``marks`` are its properties, such as the run that wrote it; later versions inherit them."""

    number: int
    schema: str
    paths: Sequence[str]
    marks: VersionProperties


EMPTY_VERSION = Version(number=0, schema="", paths=(), marks={})


class ConcurrentWriteError(RuntimeError):
    """Another writer published a version since this one read the folder."""


class VersionedFolder:
    """A dataset that is updated only by atomically publishing new versions. Assumes one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self._written: dict[str, files.ManagedDirectory] = {}

    def current(self) -> Version:
        """Return the latest version, or ``EMPTY_VERSION`` if none has been published."""
        manifests = [
            name
            for name in files.list_names(self.spark, f"{self.path}/_versions")
            if name.endswith(".json")
        ]
        if not manifests:
            return EMPTY_VERSION
        return Version(
            **json.loads(
                files.read_text(self.spark, f"{self.path}/_versions/{manifests[-1]}")
            )
        )

    def marks(self) -> VersionProperties:
        return self.current().marks

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the latest, using its declared schema."""
        version = version or self.current()
        if version == EMPTY_VERSION:
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        if not version.paths:
            return self.spark.createDataFrame([], version.schema).limit(0)
        return self.spark.read.schema(version.schema).parquet(*version.paths)

    def create(self, schema: str, initial_paths: Sequence[str] = ()) -> bool:
        """Publish an initial version, empty or from existing files, if none exists. Return whether it was created."""
        if self.current() != EMPTY_VERSION:
            return False
        self.publish(
            EMPTY_VERSION,
            schema,
            [files.qualify_path(self.spark, path) for path in initial_paths],
        )
        return True

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        marks: VersionProperties | None = None,
    ) -> DataFrame:
        """Overwrite the dataset with ``df`` and return the rows read back from the new version."""
        base = self.current()
        published = self.publish(
            base, df.schema.toDDL(), [self.write(df, partition_by)], marks
        )
        return self.read(published).select(*df.columns)

    def append(self, df: DataFrame, marks: VersionProperties | None = None) -> None:
        """Append ``df`` to an unpartitioned dataset."""
        base = self.current()
        self.publish(
            base, base.schema or df.schema.toDDL(), [*base.paths, self.write(df)], marks
        )

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write files without publishing them, and return their folder."""
        folder = files.ManagedDirectory(self.spark, f"{self.path}/data", prefix="")
        self._written[folder.path] = folder
        df.write.partitionBy(*partition_by).parquet(folder.path)
        return folder.path

    def publish(
        self,
        base: Version,
        schema: str,
        paths: Sequence[str],
        marks: VersionProperties | None = None,
    ) -> Version:
        """Commit the version that follows ``base``."""
        version = Version(
            base.number + 1, schema, list(paths), {**base.marks, **(marks or {})}
        )
        manifest_path = f"{self.path}/_versions/{version.number:012d}.json"
        try:
            files.create_text_atomically(
                self.spark, manifest_path, json.dumps(asdict(version), indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Version {version.number} of {self.path} already exists"
            ) from error
        return version

    def unused_folders(self) -> list[str]:
        """List folders from superseded or abandoned writes, for a retention job to expire while no writer is active."""
        in_use = {
            path.removeprefix(f"{self.path}/data/").split("/")[0]
            for path in self.current().paths
        }
        folder_names = files.list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}" for name in folder_names if name not in in_use
        ]

    def remove_own_unused(self) -> None:
        """Delete only the unused folders written by this instance."""
        for path in self._written.keys() & set(self.unused_folders()):
            self._written.pop(path).remove()

"""The target table interface for loads, and its Parquet implementation."""

from __future__ import annotations

import logging
from dataclasses import replace
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    when,
)

from starload.operators.joins import with_keys
from starload.operators.upsert import REPLACES, prepare_upsert_rows
from starload.warehouse.folder import VersionProperties, Version, VersionedFolder
from starload.warehouse.spec import LOADED_AT, TableSpec

logger = logging.getLogger(__name__)

BROADCAST_SUPERSEDED_KEYS = 5_000_000

_COMMIT_COLUMN = "_commit"
# Flags rows that inherit their first load time from an earlier row, so that later loads can skip them.
_INHERITS_COLUMN = "_inherits"
# Internal version properties: the superseded row count, and the index of the first path that supersedes any row.
_SUPERSEDED = "_superseded_rows"
_FIRST_CHANGE = "_first_change"


class Table(Protocol):
    """A keyed table that supports atomic upserts."""

    spec: TableSpec

    def create(self) -> bool:
        """Create the table if it does not exist, and return whether it was created."""

    def read(self) -> DataFrame:
        """Return the committed rows."""

    def marks(self) -> VersionProperties:
        """Return the properties that earlier upserts committed together with their rows."""

    def upsert(self, df: DataFrame, marks: VersionProperties | None = None) -> None:
        """Upsert rows with unique keys and both audit columns. Updated rows retain only their first load time."""


class ParquetTable:
    """A merge-on-read Parquet table in which each upsert appends only the incoming rows.

    Loads never rewrite existing files. Reads filter out rows superseded by a later commit, until :meth:`compact`
    merges all files. ``starting_from`` is the path of existing Parquet data that seeds a new table; it is referenced
    in place and never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        starting_from: str | None = None,
    ) -> None:
        self.spec = spec
        self.folder = VersionedFolder(spark, path)
        self._initial_paths = [starting_from] if starting_from else []

    def create(self) -> bool:
        return self.folder.create(self.spec.ddl, self._initial_paths)

    def read(self) -> DataFrame:
        return read_snapshot(self.folder, self.folder.current())

    def marks(self) -> VersionProperties:
        return {
            name: value
            for name, value in self.folder.marks().items()
            if name not in (_SUPERSEDED, _FIRST_CHANGE)
        }

    def upsert(
        self,
        df: DataFrame,
        marks: VersionProperties | None = None,
        matched_df: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, scanning only stored keys and first load times. Pass :meth:`matching` rows to skip the scan."""
        base = self.folder.current()
        key = self.spec.key.name
        observation = Observation()
        incoming_df = self.spec.conform(df)
        preserved_columns = [LOADED_AT]
        if matched_df is None and _get_superseded_count(base):
            matched_df = self._first_loads(base, df)
            incoming_df = incoming_df.withColumn(_INHERITS_COLUMN, lit(False))
            preserved_columns = [LOADED_AT, _INHERITS_COLUMN]
        elif matched_df is None:
            matched_df = with_keys(self.folder.read(base), df, key)
        upsert_df = prepare_upsert_rows(
            incoming_df, matched_df, key, preserved_columns
        ).withColumn(_COMMIT_COLUMN, lit(base.number + 1))
        path = self.folder.write(
            upsert_df.observe(observation, count_if(REPLACES).alias("rows"))
        )

        superseded_count = _get_superseded_count(base) + observation.get["rows"]
        first_change = (
            base.marks[_FIRST_CHANGE]
            if _get_superseded_count(base)
            else str(len(base.paths))
        )
        internal_properties = {
            _SUPERSEDED: str(superseded_count),
            _FIRST_CHANGE: first_change,
        }
        self.folder.publish(
            base,
            base.schema,
            [*base.paths, path],
            {**(marks or {}), **internal_properties},
        )
        if superseded_count > BROADCAST_SUPERSEDED_KEYS:
            logger.warning(
                "%s: %d superseded rows make reads shuffle; compact the table",
                self.spec.name,
                superseded_count,
            )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the existing rows that an upsert of ``df`` would replace."""
        version = self.folder.current()
        key = self.spec.key.name
        if _get_superseded_count(version) <= BROADCAST_SUPERSEDED_KEYS:
            return with_keys(read_snapshot(self.folder, version), df, key)
        return _drop_superseded_rows(
            with_keys(_read_row_history(self.folder, version), df, key), key
        )

    def insert_missing(self, df: DataFrame) -> DataFrame:
        """Insert and return the rows of ``df`` whose key is not in the table. Existing rows are left unchanged."""
        base = self.folder.current()
        new_path = self.folder.write(
            self.spec.conform(df).join(
                self.folder.read(base), self.spec.key.name, "left_anti"
            )
        )
        published = self.folder.publish(base, base.schema, [*base.paths, new_path])
        return self.folder.read(replace(published, paths=[new_path]))

    def compact(self) -> None:
        """Rewrite the table as new files sorted by key, dropping superseded rows and preserving its properties."""
        base = self.folder.current()
        key = self.spec.key.name
        if len(base.paths) > 1:
            # Range partitioning also co-locates each key's rows, so sorting and deduplication share one shuffle.
            partitioned_df = _read_row_history(self.folder, base).repartitionByRange(
                key
            )
            compacted_path = self.folder.write(
                _drop_superseded_rows(partitioned_df, key).sortWithinPartitions(key)
            )
            self.folder.publish(base, base.schema, [compacted_path], {_SUPERSEDED: "0"})

    def _first_loads(self, version: Version, df: DataFrame) -> DataFrame:
        """Return the first load time of each existing key in ``df``, and whether it is non-null and thus inheritable.

        Rows that inherited their first load time are not shuffled, so repeated loads of a key add no shuffle cost.
        """
        key = self.spec.key.name
        first_loads_df = _read_row_history(self.folder, version).filter(
            ~col(_INHERITS_COLUMN).eqNullSafe(True)
        )
        has_load_time = bool_and(col(LOADED_AT).isNotNull()).over(
            Window.partitionBy(key)
        )
        return _drop_superseded_rows(with_keys(first_loads_df, df, key), key).select(
            key, LOADED_AT, has_load_time.alias(_INHERITS_COLUMN)
        )


def read_snapshot(folder: VersionedFolder, version: Version) -> DataFrame:
    """Read a table version, excluding rows superseded by a later commit. The key must be the first column."""
    if not _get_superseded_count(version):
        return folder.read(version)
    history_df = _read_row_history(folder, version)
    changes_df = _read_row_history(
        folder,
        replace(version, paths=version.paths[int(version.marks[_FIRST_CHANGE]) :]),
    )
    key = history_df.columns[0]
    updated_keys = changes_df.filter(REPLACES).select(
        col(key).alias("_key"), col(_COMMIT_COLUMN).alias("_later")
    )
    if _get_superseded_count(version) <= BROADCAST_SUPERSEDED_KEYS:
        updated_keys = broadcast(updated_keys)
    is_superseded = (col(key) == col("_key")) & (
        coalesce(_COMMIT_COLUMN, lit(0)) < col("_later")
    )
    return history_df.join(updated_keys, is_superseded, "left_anti").drop(
        _COMMIT_COLUMN, REPLACES, _INHERITS_COLUMN
    )


def _read_row_history(folder: VersionedFolder, version: Version) -> DataFrame:
    """Read all rows, including superseded ones, with the upsert metadata columns (null where a file lacks them)."""
    metadata_ddl = (
        f"{_COMMIT_COLUMN} int, {REPLACES} boolean, {_INHERITS_COLUMN} boolean"
    )
    return folder.read(replace(version, schema=f"{version.schema}, {metadata_ddl}"))


def _drop_superseded_rows(history_df: DataFrame, key: str) -> DataFrame:
    """Drop superseded rows from a :func:`_read_row_history` result, using one shuffle and no join."""
    last_update_commit = F.max(
        when(col(REPLACES), col(_COMMIT_COLUMN)).otherwise(0)
    ).over(Window.partitionBy(key))
    flagged_df = history_df.withColumn(
        "_is_latest", coalesce(_COMMIT_COLUMN, lit(0)) >= last_update_commit
    )
    return flagged_df.filter("_is_latest").drop(
        "_is_latest", _COMMIT_COLUMN, REPLACES, _INHERITS_COLUMN
    )


def _get_superseded_count(version: Version) -> int:
    return int(version.marks.get(_SUPERSEDED, 0))

"""Intermediate tables materialized in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the planner accurate
size statistics.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starload.files import ManagedDirectory

LOCAL_SCRATCH_ENV_VAR = "STARLOAD_LOCAL_SCRATCH"

_scope: ContextVar[list[Iteration] | None] = ContextVar("scope", default=None)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then uses the folder named by ``STARLOAD_LOCAL_SCRATCH``, or
    else one inside Spark's warehouse folder.
    """
    sc = spark.sparkContext
    directory = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not directory:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        directory = (
            os.environ.get(LOCAL_SCRATCH_ENV_VAR)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
        )
    return directory.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory, for jobs that have no explicit output path."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. The files are kept until the application or :func:`scope` ends."""
    return Iteration().advance(df)


class Iteration:
    """Checkpointed state of an iterative job. Each checkpoint is deleted as soon as the next one is written."""

    def __init__(self) -> None:
        self._latest: ManagedDirectory | None = None
        if (iterations := _scope.get()) is not None:
            iterations.append(self)

    def advance(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next checkpoint and read it back. ``df`` may depend on the previous checkpoint."""
        directory = ManagedDirectory(df.sparkSession, get_scratch_dir(df.sparkSession))
        try:
            materialized = _write_and_read(df, directory.path)
        finally:
            directory.remove_at_exit()
        self.release()
        self._latest = directory
        return materialized

    def release(self) -> None:
        if self._latest is not None:
            self._latest.remove()


@contextmanager
def scope() -> Iterator[None]:
    """On exit, delete the files of every :func:`materialize` call and :class:`Iteration` started in the block."""
    iterations: list[Iteration] = []
    token = _scope.set(iterations)
    try:
        yield
    finally:
        _scope.reset(token)
        for iteration in iterations:
            iteration.release()


@contextmanager
def staged(df: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize ``df`` for the duration of a ``with`` block and delete the files on exit."""
    directory = ManagedDirectory(df.sparkSession, get_scratch_dir(df.sparkSession))
    try:
        yield _write_and_read(df, directory.path, *partition_by)
    finally:
        directory.remove()


def _write_and_read(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

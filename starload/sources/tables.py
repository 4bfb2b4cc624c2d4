"""A *data folder* holds tables of the retail model as ``<name>.parquet``, each a file or a folder of files.

The folder of a Parquet warehouse is a data folder too, so reports run on it directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.schemas import TABLE_SCHEMAS
from starload.warehouse.folder import EMPTY_VERSION, VersionedFolder
from starload.warehouse.table import read_snapshot


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    folder = VersionedFolder(spark, f"{data_dir}/{name}")
    if (version := folder.current()) != EMPTY_VERSION:
        return read_snapshot(folder, version)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, data_dir, name) for name in names)

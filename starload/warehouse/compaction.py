"""Standalone job that compacts the files accumulated by nightly loads."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starload.functions.aggregates import money_total, total
from starload.functions.dates import month_of
from starload.operators.joins import null_safe_left_join
from starload.warehouse.spec import LOADED_AT, MODIFIED_AT
from starload.warehouse.table import ParquetTable

logger = logging.getLogger(__name__)


class StorageStats(NamedTuple):
    files: int
    bytes: int


def compact_table(table: ParquetTable) -> tuple[StorageStats, StorageStats]:
    """Compact a table and return its storage stats before and after compaction.

    Once the new files are published, unreferenced files written by this run are deleted. Files from earlier runs
    may still have readers, so they are only logged and left for a retention job.
    """
    before = _get_storage_stats(table)
    table.compact()
    table.folder.remove_own_unused()
    after = _get_storage_stats(table)
    unused = table.folder.unused_folders()
    logger.info(
        "%s: compacted from %s to %s; unused and left in place: %s",
        table.spec.name,
        before,
        after,
        unused,
    )
    return before, after


def monthly_control_totals(sales: ParquetTable) -> DataFrame:
    """Return the fact table's monthly totals with ``stored_records``, the physical row count across all its files."""
    month = month_of("date_vente").alias("sale_month")
    totals = (
        sales.read()
        .groupBy(month)
        .agg(
            count("*").alias("sale_count"),
            total("quantite").alias("units"),
            money_total("montant_total").alias("revenue"),
            F.min(LOADED_AT).alias("first_loaded"),
            F.max(MODIFIED_AT).alias("last_modified"),
        )
    )
    stored_counts = (
        _read_data_files(sales, "parquet", sales.spec.ddl)
        .groupBy(month)
        .agg(count("*").alias("stored_records"))
    )
    return null_safe_left_join(totals, stored_counts, ["sale_month"])


def _get_storage_stats(table: ParquetTable) -> StorageStats:
    return StorageStats(
        *_read_data_files(table, "binaryFile").agg(count("*"), total("length")).first()
    )


def _read_data_files(
    table: ParquetTable, file_format: str, schema: str | None = None
) -> DataFrame:
    return table.folder.spark.read.load(
        table.folder.path, file_format, schema, recursiveFileLookup=True
    )

"""The star schema warehouse: the sales fact table and its two dimensions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starload.operators.unions import union_all
from starload.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from starload.scratch import new_scratch_path
from starload.sources.database import Database
from starload.sources.tables import table_path
from starload.warehouse.database import DatabaseTable
from starload.warehouse.spec import AUDIT_COLUMNS
from starload.warehouse.table import ParquetTable, Table

STAR_SPECS = (FACT_SALES, DIM_CUSTOMERS, DIM_PRODUCTS)


class Warehouse(NamedTuple):
    sales: Table
    customers: Table
    products: Table

    def create(self) -> list[str]:
        """Create any missing tables and return their names. Existing tables are left unchanged."""
        return [table.spec.name for table in self if table.create()]

    def rows_by_audit_times(self) -> DataFrame:
        """Count rows by table, first-loaded timestamp and last-modified timestamp."""
        audit_dfs = (
            table.read().select(
                lit(table.spec.name).alias("table_name"), *AUDIT_COLUMNS
            )
            for table in self
        )
        return (
            union_all(audit_dfs)
            .groupBy("table_name", *AUDIT_COLUMNS)
            .agg(count("*").alias("row_count"))
        )


def open_parquet_warehouse(
    spark: SparkSession, path: str, starting_from: str | None = None
) -> Warehouse:
    """Open the warehouse at ``path``. New tables start empty or are seeded from the ``starting_from`` folder."""
    return Warehouse(
        *(
            ParquetTable(
                spark,
                f"{path}/{spec.name}",
                spec,
                starting_from and table_path(starting_from, spec.name),
            )
            for spec in STAR_SPECS
        )
    )


def open_database_warehouse(database: Database) -> Warehouse:
    """Open a warehouse backed by a SQL database."""
    return Warehouse(*(DatabaseTable(database, spec) for spec in STAR_SPECS))


def create_working_copy(spark: SparkSession, data_dir: str) -> Warehouse:
    """Return a new warehouse in the shared scratch folder, seeded from ``data_dir`` without modifying its tables."""
    return open_parquet_warehouse(
        spark, new_scratch_path(spark, "warehouse"), starting_from=data_dir
    )

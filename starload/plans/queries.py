"""Run the batch jobs on a data directory without modifying it. Output goes to a new directory in shared storage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starload.cleaning.feeds import SALES_FEED
from starload.plans.drill import run_until_customer_write
from starload.plans.export import export_star
from starload.plans.refresh import (
    Sources,
    compute_control_totals,
    load_warehouse,
    refresh,
)
from starload.plans.replay import replay_quarantine
from starload.quality.gate import collect_failed_checks
from starload.quality.quarantine import rejected_sales
from starload.schemas import DELIVERED_AT
from starload.scratch import new_scratch_path
from starload.sources.sales_csv import SalesFile
from starload.sources.tables import read_table, read_tables
from starload.warehouse.compaction import compact_table, monthly_control_totals
from starload.warehouse.limits import exclude_batches
from starload.warehouse.star import open_parquet_warehouse, create_working_copy

REFRESH_TIME = datetime(2026, 3, 30, 1, 45)
RESTART_TIME = datetime(2026, 3, 30, 1, 50)
SALES_TIME = datetime(2026, 3, 30, 2, 0)
CUSTOMERS_TIME = datetime(2026, 3, 30, 2, 30)
PRODUCTS_TIME = datetime(2026, 3, 30, 3, 0)
REPLAY_TIME = datetime(2026, 3, 30, 5, 0)


def _sources(spark: SparkSession, data_dir: str) -> Sources:
    return Sources(
        sales_file=lambda: SalesFile(read_table(spark, data_dir, "ventes_csv")),
        customer_responses=lambda: read_table(spark, data_dir, "api_reponses"),
        products_and_stocks=lambda: read_tables(spark, data_dir, "produits", "stocks"),
    )


def refresh_warehouse(
    spark: SparkSession, data_dir: str, load_time: datetime = REFRESH_TIME
) -> DataFrame:
    """Run all three nightly loads and return the quality check results with each load's row counts."""
    return refresh(
        spark,
        _sources(spark, data_dir),
        create_working_copy(spark, data_dir),
        load_time,
    ).checks


def first_warehouse_load(
    spark: SparkSession, data_dir: str, load_time: datetime = REFRESH_TIME
) -> DataFrame:
    """Run the initial load into an empty warehouse and return its control totals."""
    warehouse = open_parquet_warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.create()
    load_warehouse(spark, _sources(spark, data_dir), warehouse, load_time)
    if recreated := warehouse.create():
        raise RuntimeError(f"A second creation replaced these tables: {recreated}")
    return compute_control_totals(warehouse)


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and restart a refresh, then return row counts by table and audit timestamps."""
    path = new_scratch_path(spark, "warehouse")
    sources = _sources(spark, data_dir)
    run_id = f"{REFRESH_TIME:%Y-%m-%d}"
    open_parquet_warehouse(spark, path, starting_from=data_dir).create()
    run_until_customer_write(spark, sources, path, REFRESH_TIME, run_id)

    reopened = open_parquet_warehouse(spark, path)
    collect_failed_checks(
        refresh(spark, sources, reopened, RESTART_TIME, run_id).checks
    )
    return reopened.rows_by_audit_times()


def sales_star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all sales with their product and customer attributes, partitioned by month, and return the result."""
    tables = read_tables(spark, data_dir, "fact_ventes", "dim_clients", "dim_produits")
    return export_star(*tables, new_scratch_path(spark, "star-export"))

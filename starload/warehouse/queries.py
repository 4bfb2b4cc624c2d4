"""Table operations run on a working copy of a data folder's warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from starload.cleaning.feeds import CUSTOMER_FEED, PRODUCT_FEED
from starload.operators.unions import union_labelled
from starload.schemas import DELIVERED_AT
from starload.sources.tables import read_table
from starload.warehouse.loading import load_batches
from starload.warehouse.members import add_missing_members
from starload.warehouse.spec import AUDIT_COLUMNS, LOADED_AT
from starload.warehouse.star import create_working_copy

MAINTENANCE_TIME = datetime(2026, 3, 30, 4, 0)


def infer_missing_members(
    spark: SparkSession, data_dir: str, load_time: datetime = MAINTENANCE_TIME
) -> DataFrame:
    """Return the members of both dimensions after inserting the unknown member and placeholders for orphan keys."""
    warehouse = create_working_copy(spark, data_dir)
    sales = read_table(spark, data_dir, "fact_ventes")
    members_by_table = {
        dimension.spec.name: add_missing_members(dimension, sales, load_time).select(
            col(dimension.spec.key.name).alias("member_id"), "nom", "origin", LOADED_AT
        )
        for dimension in (warehouse.customers, warehouse.products)
    }
    return union_labelled("table_name", members_by_table)


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run warehouse creation twice and report, per table, whether each call created it and its final row count."""
    warehouse = create_working_copy(spark, data_dir)
    created = warehouse.create()
    created_again = warehouse.create()
    results_by_table = {
        table.spec.name: table.read().agg(
            lit(table.spec.name in created).alias("created"),
            lit(table.spec.name in created_again).alias("created_again"),
            count("*").alias("row_count"),
        )
        for table in warehouse
    }
    return union_labelled("table_name", results_by_table)


def upsert_by_key(
    spark: SparkSession, data_dir: str, load_time: datetime = MAINTENANCE_TIME
) -> DataFrame:
    """Upsert all valid product deliveries in one commit, keeping the latest row per key, and return the dimension."""
    target = create_working_copy(spark, data_dir).products
    load_batches(
        target, PRODUCT_FEED.read_clean(spark, data_dir), DELIVERED_AT, load_time
    )
    return target.read()


def audit_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer deliveries and return each customer's first-loaded and last-modified timestamps."""
    target = create_working_copy(spark, data_dir).customers
    load_batches(
        target,
        CUSTOMER_FEED.read_clean(spark, data_dir),
        DELIVERED_AT,
        col(DELIVERED_AT),
    )
    return target.read().select("client_id", *AUDIT_COLUMNS)
